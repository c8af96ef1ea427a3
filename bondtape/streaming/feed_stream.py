"""Continuous loading of the Academic delivery files as they arrive.

Delivery lines arrive as files of rows ``(file_name, line_no, line)``, each delivery file's lines
together. Every micro-batch is parsed against its own files' headers, exactly as the batch load
does, and written under its batch id; a replayed batch overwrites its own output, so a restart
neither loses nor repeats lines. A file name already loaded by an earlier batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.sources import feed
from bondtape.sources.stage import found_paths

LINE_SCHEMA = "file_name string, line_no int, line string"

# Columns both eras share, typed as the batch loads type them.
STREAM_COLUMNS = {
    "rec_ct_nb": "bigint", "cusip_id": "string", "trd_exctn_dt": "date", "trd_rpt_dt": "date",
    "rptd_pr": "double", "entrd_vol_qt": "double",
}


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not found_paths(spark, f"{path}/batch_id=*/_SUCCESS"):  # a stopped first batch leaves a folder without data
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") < batch_id)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def load_batch(lines: DataFrame, out_dir: str, batch_id: int) -> None:
    """Parse one micro-batch of delivery lines and write its rows, quarantine and file names."""
    spark = lines.sparkSession
    lines = lines.dropDuplicates(["file_name", "line_no"])
    seen = _earlier(spark, f"{out_dir}/loaded_files", batch_id)
    if seen is not None:
        lines = lines.join(seen.select("file_name"), "file_name", "left_anti")
    files = feed.dated_files(lines)
    rows = feed.load_rows(lines, STREAM_COLUMNS, None)
    _write_batch(rows.select("file_name", "line_no", "era", "file_date", *STREAM_COLUMNS), f"{out_dir}/rows", batch_id)
    _write_batch(feed.quarantined_lines(lines), f"{out_dir}/quarantine", batch_id)
    _write_batch(files.select("file_name"), f"{out_dir}/loaded_files", batch_id)


def run_feed_load(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Load every delivery file now in ``source_dir`` and stop; call again as files arrive."""
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: load_batch(df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def loaded_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows loaded so far, one per well-formed data line."""
    return spark.read.parquet(f"{out_dir}/rows").drop("batch_id")
