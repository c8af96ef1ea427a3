"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bondtape.sources.stage import checkpoint_root


def new_path(spark: SparkSession) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Writes ``df`` once under ``spark.checkpoint.dir`` and returns the written table.

    Later steps start from the table: a lost executor costs no recomputation, and steps that are not
    repeatable to the row run once.
    """
    path = new_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
