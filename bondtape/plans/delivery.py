"""Jobs that start from the files as they are delivered, without any table made from them before.

The Academic delivery is a folder of daily pipe-delimited files, the Enhanced one a single comma-separated
file. Both are loaded into typed stages first, and the reconciliation runs on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondtape.operators.academic import TRANSACTION_COLUMNS
from bondtape.plans import academic, enhanced
from bondtape.sources import delivery
from bondtape.sources.csv_files import read_enhanced_csv
from bondtape.sources.feed import BOND_FILE_COLUMNS, BOND_STEM
from bondtape.sources.stage import ensure_stage, files_state, job_folder, load_stage
from bondtape.sources.tables import ENHANCED, TRADING_CALENDAR, read_table, table_path


def _folder(spark: SparkSession, root: str) -> str:
    """The folder for the stages of the delivery in ``root``; new or changed files give another one."""
    files = delivery.delivered_files(spark, root).unionByName(delivery.delivered_files(spark, root, BOND_STEM))
    return job_folder(spark, root, "delivery", files_state(files))


def load_delivery(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The well-formed rows of the trade files of both eras, each read once and saved.

    Lines that don't fit their file's header are saved as the table ``quarantine`` beside them.
    """
    folder = _folder(spark, root)
    pre = ensure_stage(spark, f"{folder}/lines_pre", lambda: delivery.read_academic_pre(spark, root))
    post = ensure_stage(spark, f"{folder}/lines_post", lambda: delivery.read_academic_post(spark, root))
    ensure_stage(spark, f"{folder}/quarantine", lambda: delivery.malformed_lines(pre).unionByName(delivery.malformed_lines(post)))
    return tuple(rows.where("malformed IS NULL").drop("malformed", "n_header_fields") for rows in (pre, post))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the trade files in ``root`` that don't fit their file's header."""
    load_delivery(spark, root)
    return load_stage(spark, f"{_folder(spark, root)}/quarantine")


def load_bond_master(spark: SparkSession, root: str) -> DataFrame:
    """The bond master files with each file's date, saved as one output per year."""

    def build() -> DataFrame:
        return delivery.read_bond_master(spark, root).where("malformed IS NULL").selectExpr("*", "year(date) AS year")

    return ensure_stage(spark, f"{_folder(spark, root)}/bond_master", build, ["year"]).select("file_name", "date", *BOND_FILE_COLUMNS)


def delivered_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The reconciled Academic transactions of the daily files below the folder ``root`` (saved)."""
    load_bond_master(spark, root)
    pre, post = load_delivery(spark, root)
    inp = academic.inputs_from_frames(pre, post, None, _folder(spark, root))
    return academic.transactions_stage(spark, inp).select(*TRANSACTION_COLUMNS)


def panel_from_csv(spark: SparkSession, path: str, tables: str) -> DataFrame:
    """The whole Enhanced job: from the feed's one comma-separated file to the daily panel as such a file.

    The trading calendar is that in the folder ``tables``. The loaded reports and the calendar are saved as
    tables of their own, on which the job runs as on any others. Returns the written panel's rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    root = job_folder(spark, path, "enhanced_tables", files_state(files))
    ensure_stage(spark, table_path(root, ENHANCED), lambda: read_enhanced_csv(spark, path))
    ensure_stage(spark, table_path(root, TRADING_CALENDAR), lambda: read_table(spark, tables, TRADING_CALENDAR))
    return enhanced.panel_csv_export(spark, root)
