"""The bond master: month-end snapshots, looked up as of a day or by their latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_terms(snapshots: DataFrame) -> DataFrame:
    """One whole row per bond: that of its latest snapshot."""
    latest = F.max_by(F.struct(*snapshots.columns), "snapshot_dt").alias("_latest")
    return snapshots.groupBy("cusip_id").agg(latest).select("_latest.*")


def with_terms_as_of(panel: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Adds the bond's latest snapshot on or before ``trd_exctn_dt``, NULL where there is none.

    Snapshots are laid between the panel's days and each day looks back to the last one, so no pairs of
    days and snapshots arise. A window holds one bond's days and snapshots, never its trades.
    """
    terms = [c for c in snapshots.columns if c != "cusip_id"]
    marks = snapshots.select("cusip_id", F.col("snapshot_dt").alias("trd_exctn_dt"), F.struct(*terms).alias("_terms"))
    rows = panel.withColumn("_is_day", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    so_far = Window.partitionBy("cusip_id").orderBy("trd_exctn_dt", F.col("_is_day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_terms", F.last("_terms", ignorenulls=True).over(so_far)).filter("_is_day")
    return found.select(*panel.columns, *(F.col("_terms")[c].alias(c) for c in terms))


def terms_history(snapshots: DataFrame) -> DataFrame:
    """The snapshots as intervals: one row for each longest run of snapshot days on which a bond's terms stay the same.

    Snapshot days are all that occur in the table, so a bond that one of them leaves out starts a new interval
    after it. Terms are all other columns, as stored; NULL equals NULL. Repeated rows count once.
    """
    terms = [c for c in snapshots.columns if c != "snapshot_dt"]
    days = snapshots.select("snapshot_dt").distinct()
    days = days.withColumn("_day", F.row_number().over(Window.orderBy("snapshot_dt")))  # one row a snapshot day
    rows = snapshots.distinct().join(days, "snapshot_dt")
    # Within a run the day's number and the row's number rise together.
    run = F.col("_day") - F.row_number().over(Window.partitionBy(*terms).orderBy("_day"))
    spans = rows.withColumn("_run", run).groupBy(*terms, "_run").agg(
        F.min("snapshot_dt").alias("valid_from"), F.max("snapshot_dt").alias("valid_to"), F.count("*").cast("int").alias("n_snapshots")
    )
    return spans.select("cusip_id", "valid_from", "valid_to", "n_snapshots", *(c for c in terms if c != "cusip_id"))
