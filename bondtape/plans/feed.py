"""Jobs over the raw delivery files and the bond master.

The Academic delivery is a folder tree of daily pipe-delimited files. These jobs pick the trade
files by name and date, report header drift, quarantine malformed lines, stage each era as a typed
table, load the bond master files, write bond snapshots per year, and run the whole Academic job
from the raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.operators.bonds import latest_terms, terms_history
from bondtape.plans import academic
from bondtape.sources import feed
from bondtape.sources.calendar import trading_calendar
from bondtape.sources.stage import ensure_stage, job_folder
from bondtape.sources.tables import BOND_SNAPSHOTS, FEED_LINES, read_table

JOB = "feed"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_LINES)


def dated_file_selection(spark: SparkSession, root: str) -> DataFrame:
    """Academic trade files picked by name and date, each assigned to its era."""
    return feed.dated_files(_lines(spark, root))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which columns each era's files carry, and in how many of its files."""
    return feed.schema_drift(_lines(spark, root))


def quarantine_stage(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines of the selected files, written as a table."""
    folder = job_folder(spark, root, JOB)
    return ensure_stage(spark, f"{folder}/quarantine", lambda: feed.quarantined_lines(_lines(spark, root)))


def feed_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    return quarantine_stage(spark, root)


def era_stage(spark: SparkSession, root: str, era: str) -> DataFrame:
    """One era's typed rows from the files, staged as a table; the quarantine is written too."""
    quarantine_stage(spark, root)
    folder = job_folder(spark, root, JOB)
    load = feed.load_pre if era == "pre" else feed.load_post
    return ensure_stage(spark, f"{folder}/rows_{era}", lambda: load(_lines(spark, root)))


def academic_feed_load_pre(spark: SparkSession, root: str) -> DataFrame:
    """Typed pre-cutover rows loaded from the raw daily files across drifting headers."""
    return era_stage(spark, root, "pre").select("file_name", "line_no", "file_date", *feed.PRE_FILE_COLUMNS)


def academic_feed_load_post(spark: SparkSession, root: str) -> DataFrame:
    """Typed post-cutover rows loaded from the raw daily files across drifting headers."""
    return era_stage(spark, root, "post").select("file_name", "line_no", "file_date", *feed.POST_FILE_COLUMNS)


def bond_master_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Bond master files with each file's date, written as one output per calendar year."""
    folder = job_folder(spark, root, JOB)
    written = ensure_stage(
        spark,
        f"{folder}/bond_master",
        lambda: feed.load_bond_master(_lines(spark, root)).withColumn("year", F.year("date")),
        partition_by=["year"],
    )
    return written.select("file_name", "line_no", "date", *feed.BOND_FILE_COLUMNS)


def bond_master_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Bond snapshots written as one output per year; the rows read back with their year."""
    folder = job_folder(spark, root, JOB)
    written = ensure_stage(
        spark,
        f"{folder}/bond_snapshots_by_year",
        lambda: read_table(spark, root, BOND_SNAPSHOTS).withColumn("year", F.year("snapshot_dt")),
        partition_by=["year"],
    )
    cols = [c for c in written.columns if c != "year"]
    return written.select(*cols, F.col("year").cast("int").alias("year"))


def bond_master_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each bond's terms in its latest snapshot."""
    return latest_terms(read_table(spark, root, BOND_SNAPSHOTS))


def bond_terms_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each bond had which terms."""
    return terms_history(read_table(spark, root, BOND_SNAPSHOTS))


def academic_feed_to_panels(spark: SparkSession, root: str) -> DataFrame:
    """The whole Academic job from raw files: load both eras, reconcile, screen, eight samples."""
    pre = era_stage(spark, root, "pre")
    post = era_stage(spark, root, "post")
    inp = academic.inputs_from_frames(
        pre, post, trading_calendar(spark, root), job_folder(spark, root, "academic_from_files")
    )
    return academic.daily_panels(spark, inp)
