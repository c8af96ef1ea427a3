"""Continuous Enhanced processing: post-cutover reconciliation and a daily panel kept current.

Reports arrive in report order, and a cancel or reversal may come days after its trade, so a
trade can never be emitted as final. Both streams keep what they have seen in tables written
per micro-batch (a replayed batch overwrites its own output) and derive results from them:

* reconciliation logs post-cutover trades (the pending trades) and the match keys of cancels
  and reversals; the reconciled trades are those with no matching key, one window over both;
* the panel reconciles only the bond-days that a batch has reports for, and revises only
  the bond-days that these can change through the price screens, updating them in place and
  dropping vanished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondtape.operators import enhanced as ops
from bondtape.operators import prices
from bondtape.operators.daily import PANEL_COLUMNS
from bondtape.operators.prices import BOND_DAY
from bondtape.plans.enhanced import panel_from_filtered, tiebreak, transactions_from_reports
from bondtape.sources.calendar import day_places
from bondtape.sources.stage import checkpoint_root, found_paths, path_exists
from bondtape.sources.tables import CUTOVER, ENHANCED_SCHEMA, typed_reports

TIME_COLUMNS = ("trd_exctn_tm", "trd_rpt_tm")

# What the price screens and the panel look at in a trade.
SCREENED_COLUMNS = [*BOND_DAY, "trd_exctn_tm", "msg_seq_nb", "rptd_pr", "entrd_vol_qt", "wis_fl", "spcl_trd_fl", "trdg_mkt_cd"]


def report_schema() -> str:
    return ", ".join(f"{name} {kind}" for name, kind in ENHANCED_SCHEMA.items())


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(report_schema()).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- reconciliation


def reconcile_batch(raw: DataFrame, out_dir: str, batch_id: int) -> None:
    """Log a batch's post-cutover trades and the match keys of its cancels and reversals."""
    reports = typed_reports(raw, ENHANCED_SCHEMA, TIME_COLUMNS)
    post = reports.filter((F.col("cusip_id") != "") & (F.col("trd_rpt_dt") >= F.lit(CUTOVER)))
    st = F.col("trc_st")
    _write_batch(post.filter(st.isin("T", "R")).select(*ops.TRANSACTION_COLUMNS), f"{out_dir}/pending", batch_id)
    _write_batch(post.filter(st.isin("X", "C", "Y")).select(*ops.POST_MATCH_KEYS), f"{out_dir}/voids", batch_id)


def run_post_reconcile(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Process every report file now in ``source_dir`` and stop; call again as files arrive."""
    stream = _stream(spark, source_dir, files_per_batch)
    _run(stream, lambda df, batch_id: reconcile_batch(df, out_dir, batch_id), checkpoint_dir)


def reconciled_trades(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pending trades with no cancel or reversal equal on the eight match keys."""
    trades = spark.read.parquet(f"{out_dir}/pending").drop("batch_id").withColumn("_void", F.lit(False))
    if path_exists(spark, f"{out_dir}/voids"):
        voids = spark.read.parquet(f"{out_dir}/voids").drop("batch_id").withColumn("_void", F.lit(True))
        trades = trades.unionByName(voids, allowMissingColumns=True)
    voided = F.max("_void").over(Window.partitionBy(*ops.POST_MATCH_KEYS))
    return trades.withColumn("_voided", voided).filter(~F.col("_void") & ~F.col("_voided")).select(*ops.TRANSACTION_COLUMNS)


# ---------------------------------------------------------------- daily panel


def _write_dated(df: DataFrame, path: str, dynamic: bool = False, parts: tuple[str, ...] = ()) -> None:
    """One file for each execution date. ``dynamic`` replaces the dates, or their ``parts``, that ``df`` has, else the whole folder goes."""
    writer = df.repartition("trd_exctn_dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.partitionBy("trd_exctn_dt", *parts).parquet(path)


def _replace_dates(df: DataFrame, path: str, dates: DataFrame) -> None:
    """Writes ``df`` as all that ``path`` has for ``dates``. A row without a bond keeps the place of an emptied date."""
    _write_dated(df.unionByName(dates, allowMissingColumns=True), path, dynamic=True)


def _on_dates(df: DataFrame, bond_days: DataFrame) -> DataFrame:
    """The rows of ``df`` on the dates of ``bond_days``; at most every day of the calendar reaches the driver."""
    return df.filter(F.col("trd_exctn_dt").isin([r[0] for r in bond_days.select("trd_exctn_dt").distinct().collect()]))


def reached_days(days: DataFrame, calendar: DataFrame, half_width: int = 4) -> DataFrame:
    """The bond-days needed to revise all that the ``_changed`` ones among ``days`` can change.

    ``_revised`` marks those whose panel row can change: the price screens look at the bond's trades right
    before and after, then at all within ``half_width`` trading days. ``_around`` marks those whose prices the
    medians of the revised ones are made of; the spike filter needs the days next to these as well. A bond has
    one row a date, and all steps run on one partitioning by bond.
    """
    by_date, by_place = Window.partitionBy("cusip_id").orderBy("trd_exctn_dt"), Window.partitionBy("cusip_id").orderBy("_at")
    beside = lambda flag: F.col(flag) | F.lag(flag, 1, False).over(by_date) | F.lead(flag, 1, False).over(by_date)
    within = lambda flag: F.col(flag) | F.max(flag).over(by_place.rangeBetween(-2 * half_width, 2 * half_width))
    placed = days.join(F.broadcast(day_places(calendar, half_width).drop("_has_window")), "trd_exctn_dt", "left").repartition("cusip_id")
    marked = placed.withColumn("_moved", beside("_changed")).withColumn("_revised", within("_moved")).withColumn("_around", within("_revised"))
    return marked.withColumn("_needed", beside("_around")).filter("_needed").drop("_at", "_changed", "_moved", "_needed")


def panel_batch(raw: DataFrame, out_dir: str, batch_id: int, calendar: DataFrame) -> None:
    """Logs a batch's reports and revises the bond-days of the panel that they can change.

    All reconciliation stays within a bond's execution date, so only the bond-days that the batch names are
    reconciled anew. Their trades are logged too, and a bond-day's latest ones count. The spike filter looks at
    the trades before and after, which can lie on the bond's neighbouring days, and the medians reach over some
    trading days more. Everything is derived from the logs of reports, trades and revisions, where a repeated
    batch replaces its own part, so it may stop at any point.
    """
    spark = raw.sparkSession
    read = lambda name: spark.read.parquet(f"{out_dir}/{name}")
    _write_dated(raw.filter("cusip_id <> '' AND trd_exctn_dt IS NOT NULL"), f"{out_dir}/reports/batch_id={batch_id}")
    if not found_paths(spark, f"{out_dir}/reports/batch_id={batch_id}/trd_exctn_dt=*"):
        return

    reports = read(f"reports/batch_id={batch_id}")
    changed = reports.select(*BOND_DAY).distinct().checkpoint()
    earlier = _on_dates(read("reports").filter(F.col("batch_id") < batch_id).drop("batch_id"), changed)
    reports = reports.unionByName(earlier.join(changed, BOND_DAY, "left_semi").checkpoint())
    trades = transactions_from_reports(typed_reports(reports, ENHANCED_SCHEMA, TIME_COLUMNS)).withColumn("_traded", F.lit(True))
    # A changed bond-day left without trades is logged with one row that is none.
    trades = changed.join(trades, BOND_DAY, "left").withColumns({"_traded": F.col("_traded").isNotNull(), "batch_id": F.lit(batch_id)})
    _write_dated(trades, f"{out_dir}/trades", dynamic=True, parts=("batch_id",))

    logged = read("trades").filter(F.col("batch_id") <= batch_id).select("batch_id", "_traded", *SCREENED_COLUMNS)
    days = logged.groupBy(*BOND_DAY).agg(F.max(F.struct("batch_id", "_traded")).alias("_last")).select(*BOND_DAY, "_last.*")
    days = days.withColumn("_changed", F.col("batch_id") == batch_id).filter("_traded OR _changed").drop("_traded")
    reached = reached_days(days, calendar).checkpoint()
    revised = reached.filter("_revised").select(*BOND_DAY)

    latest = _on_dates(logged.filter("_traded"), reached).join(reached, [*BOND_DAY, "batch_id"]).drop("batch_id", "_traded", "_revised")
    kept = prices.drop_price_spikes(latest, tiebreak()).filter("_around").drop("_around").checkpoint()
    panel = panel_from_filtered(prices.drop_median_outliers(kept, calendar)).select(*PANEL_COLUMNS)
    # A revised bond-day without trades is logged with no count.
    _write_dated(revised.join(panel, BOND_DAY, "left"), f"{out_dir}/revisions/batch_id={batch_id}")

    log = _on_dates(read("revisions").filter(F.col("batch_id") <= batch_id), revised)
    values = F.struct(*(c for c in PANEL_COLUMNS if c not in BOND_DAY))
    rows = log.groupBy(*BOND_DAY).agg(F.max_by(values, "batch_id").alias("_latest")).select(*BOND_DAY, "_latest.*")
    _replace_dates(rows.filter("transaction_number IS NOT NULL"), f"{out_dir}/panel", revised.select("trd_exctn_dt").distinct())


def run_panel(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, calendar: DataFrame, files_per_batch: int = 1) -> None:
    """Process every report file now in ``source_dir`` and stop; call again as files arrive."""
    checkpoint_root(spark)
    stream = _stream(spark, source_dir, files_per_batch)
    _run(stream, lambda df, batch_id: panel_batch(df, out_dir, batch_id, calendar), checkpoint_dir)


def current_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/panel").filter("cusip_id IS NOT NULL").select(*PANEL_COLUMNS)
