"""The Enhanced job and its queries, each a function of ``(spark, root)``.

``root`` is the folder holding the report tables. The job runs in two halves joined by a saved
stage: reconciliation (cancels, corrections, reversals, interdealer doubles) writes the
transactions; price screening and the daily panel start from that stage, so a stopped run
resumes there. Every query that reads transactions reads the stage, which is built once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.operators import enhanced as ops
from bondtape.operators import prices
from bondtape.operators.daily import PANEL_COLUMNS, eligible, with_daily_returns
from bondtape.operators.daily import daily_vwap as vwap_panel
from bondtape.operators.parties import drop_agency_without_commission
from bondtape.sources.calendar import day_offsets, trading_calendar, within_settlement_lag
from bondtape.sources.csv_files import read_panel_csv, write_csv_files
from bondtape.sources.stage import checkpoint_root, ensure_stage, job_folder, load_stage, restart_folder
from bondtape.sources.tables import ENHANCED, enhanced_reports, read_table

JOB = "enhanced"


def tiebreak() -> list:
    """Order of one bond's trades after date and time: message number."""
    return [F.col("msg_seq_nb").asc_nulls_last()]


def _folder(spark: SparkSession, root: str) -> str:
    return job_folder(spark, root, JOB)


# ---------------------------------------------------------------- message log


def enhanced_message_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Reports by era of report date and message kind."""
    return ops.message_kinds(enhanced_reports(spark, root))


def status_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each raw status code, before any cleaning."""
    return ops.status_counts(read_table(spark, root, ENHANCED))


def enhanced_post_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Post-cutover trades left after cancels and reversals matched on terms and number."""
    return _stacked(spark, root).filter("era = 'post'").select(*ops.TRANSACTION_COLUMNS)


def enhanced_pre_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Pre-cutover trades left after same-day cancellations."""
    return _live(spark, root).select(*ops.PRE_COLUMNS)


def enhanced_cancel_match_count(spark: SparkSession, root: str) -> DataFrame:
    """How many pre-cutover cancellations find their trade."""
    return ops.cancel_match_count(enhanced_reports(spark, root))


def enhanced_unmatched_cancels(spark: SparkSession, root: str) -> DataFrame:
    """Pre-cutover cancellations that cancel nothing, with the reason."""
    return ops.unmatched_cancels(enhanced_reports(spark, root))


def enhanced_correction_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Correction chains collapsed to (last correction, original replaced)."""
    return _resolved(spark, root).select(*ops.PRE_COLUMNS)


def enhanced_corrections_multi_pair(spark: SparkSession, root: str) -> DataFrame:
    """As the chain resolution, also resolving several chains sharing one execution time."""
    return ops.resolve_corrections(enhanced_reports(spark, root), multi_pair=True).select(*ops.PRE_COLUMNS)


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    """The last correction of each resolved chain, saved, as it replaces trades and joins them too."""
    return ensure_stage(spark, f"{_folder(spark, root)}/corrections", lambda: ops.resolve_corrections(enhanced_reports(spark, root)))


def _live(spark: SparkSession, root: str) -> DataFrame:
    """Pre-cutover trades that no cancel removes, marked where a correction replaces them (saved)."""
    return ensure_stage(spark, f"{_folder(spark, root)}/pre_cancelled", lambda: ops.live_trades(enhanced_reports(spark, root), _resolved(spark, root)))


def _applied(spark: SparkSession, root: str) -> DataFrame:
    """Pre-cutover trades with corrections applied, saved: reversals are matched and counted on them."""
    return ensure_stage(spark, f"{_folder(spark, root)}/corrected", lambda: ops.corrected(_live(spark, root), _resolved(spark, root)))


def enhanced_corrections_applied(spark: SparkSession, root: str) -> DataFrame:
    """Corrected trades replaced by their last correction; orphan corrections kept."""
    return _applied(spark, root).select(*ops.PRE_COLUMNS)


def enhanced_corrections_matched_only(spark: SparkSession, root: str) -> DataFrame:
    """Corrections applied, keeping only those that replace a trade present."""
    return ops.corrected(_live(spark, root), _resolved(spark, root), keep_orphans=False).select(*ops.PRE_COLUMNS)


def enhanced_pre_reversals_removed(spark: SparkSession, root: str) -> DataFrame:
    """Pre-cutover trades left after one-to-one removal of as-of reversals."""
    return ops.remove_pre_reversals(_applied(spark, root)).select(*ops.PRE_COLUMNS)


def enhanced_reversal_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of pre-cutover as-of reversals that pair with a trade."""
    return ops.reversal_match_rate(_applied(spark, root))


def _reconciled(reports: DataFrame, applied: DataFrame) -> DataFrame:
    """Reconciled post-cutover trades stacked with reconciled pre-cutover trades, given with corrections applied."""
    post = ops.post_reconciled(reports).select(F.lit("post").alias("era"), *ops.TRANSACTION_COLUMNS)
    pre = ops.remove_pre_reversals(applied).select(F.lit("pre").alias("era"), *ops.TRANSACTION_COLUMNS)
    return post.unionByName(pre)


def _stacked(spark: SparkSession, root: str) -> DataFrame:
    """The reconciled trades of both eras, saved once, as the interdealer step reads them twice."""
    return ensure_stage(spark, f"{_folder(spark, root)}/reconciled", lambda: _reconciled(enhanced_reports(spark, root), _applied(spark, root)))


def pre_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """The rows of ``enhanced_pre_reversals_removed`` as they were saved, with the columns of transactions."""
    return _stacked(spark, root).filter("era = 'pre'")


def enhanced_interdealer_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled trades with dealer buys that double a dealer sell removed."""
    return ops.dedup_interdealer(_stacked(spark, root)).select(*ops.TRANSACTION_COLUMNS)


def enhanced_interdealer_removed(spark: SparkSession, root: str) -> DataFrame:
    """The rows interdealer deduplication drops, with the reason."""
    return ops.interdealer_removed(_stacked(spark, root)).select(*ops.TRANSACTION_COLUMNS, "reason")


def enhanced_interdealer_terms(spark: SparkSession, root: str) -> DataFrame:
    """Trade terms present among both dealer buys and dealer sells."""
    return ops.interdealer_terms(_stacked(spark, root))


# ---------------------------------------------------------------- stages


def transactions_stage(spark: SparkSession, root: str) -> DataFrame:
    """The reconciled transactions, saved once; a stopped run's partial stage is rebuilt.

    Writing the stage also writes the raw status-code frequencies next to it.
    """
    folder = _folder(spark, root)
    ensure_stage(spark, f"{folder}/status_counts", lambda: status_code_counts(spark, root).coalesce(1))
    return ensure_stage(spark, f"{folder}/transactions", lambda: enhanced_interdealer_dedup(spark, root))


def enhanced_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled, deduplicated Enhanced transactions of both eras (read from the saved stage)."""
    return transactions_stage(spark, root).select(*ops.TRANSACTION_COLUMNS)


# ---------------------------------------------------------------- price screens


def price_change_series(spark: SparkSession, root: str) -> DataFrame:
    """Trade-to-trade price change per bond across days, with its lag and lead."""
    changed = prices.price_changes(transactions_stage(spark, root), tiebreak())
    return changed.select(
        "msg_seq_nb", "cusip_id", "trd_exctn_dt", "trd_exctn_tm", "rptd_pr",
        "price_change", "price_change_lag", "price_change_lead",
    )


def _spike_kept(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The spike-filtered transactions; the medians run on the same partitioning of the trades, so these aren't saved.

    ``folder``, here and in the steps below, holds saved transactions to go on from.
    """
    transactions = load_stage(spark, f"{folder}/transactions") if folder else transactions_stage(spark, root)
    return prices.drop_price_spikes(transactions, tiebreak())


def price_spike_filter(spark: SparkSession, root: str) -> DataFrame:
    """Transactions without the price spikes that jump away and straight back."""
    return _spike_kept(spark, root).select(*ops.TRANSACTION_COLUMNS)


def daily_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Median price of each bond-day after the spike filter."""
    hist = prices.price_histogram(_spike_kept(spark, root))
    return prices.daily_medians(hist)


def rolling_median_nine_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of a bond's prices within four trading days either side of each bond-day."""
    hist = prices.price_histogram(_spike_kept(spark, root))
    return prices.rolling_medians(hist, trading_calendar(spark, root))


def approx_rolling_median(spark: SparkSession, root: str) -> DataFrame:
    """Nine-day median from mergeable sketches: bounded rank error, exact count."""
    return prices.approx_rolling_medians(_spike_kept(spark, root), trading_calendar(spark, root))


def median_band_filter(spark: SparkSession, root: str) -> DataFrame:
    """Spike-filtered transactions within 10% of both their daily and nine-day medians (saved)."""
    return price_filtered_stage(spark, root).select(*ops.TRANSACTION_COLUMNS, "median_price", "median_9")


def price_filtered_stage(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The price-screened transactions with their medians, saved once."""

    def build() -> DataFrame:
        return prices.drop_median_outliers(_spike_kept(spark, root, folder), trading_calendar(spark, root))

    return ensure_stage(spark, f"{folder or _folder(spark, root)}/price_filtered", build)


def enhanced_clean_base_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trades behind the daily panel: price-screened and eligible."""
    return price_filtered_stage(spark, root).filter(eligible("wis_fl", "spcl_trd_fl")).select(*ops.TRANSACTION_COLUMNS)


def price_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, rows each price filter removes, rows out."""
    stages = {"input": transactions_stage, "spike_kept": _spike_kept, "output": price_filtered_stage}
    counts = [stage(spark, root).agg(F.count(F.lit(1)).alias(name)) for name, stage in stages.items()]
    both = counts[0].unionByName(counts[1], allowMissingColumns=True).unionByName(counts[2], allowMissingColumns=True)
    both = both.agg(*(F.max(name).alias(name) for name in stages)).withColumns(
        {"spike_removed": F.col("input") - F.col("spike_kept"), "median_removed": F.col("spike_kept") - F.col("output")}
    )
    return both.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n_rows"))
                    for s in ("input", "spike_removed", "median_removed", "output")
                ]
            )
        )
    )


def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted price, volume and count per bond-day of the price-screened trades."""
    return vwap_panel(price_filtered_stage(spark, root))


def daily_panel_stage(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The Enhanced daily panel, written once from the saved price-screened trades."""

    def build() -> DataFrame:
        return panel_from_filtered(price_filtered_stage(spark, root, folder))

    return ensure_stage(spark, f"{folder or _folder(spark, root)}/daily_panel", build)


def panel_from_filtered(filtered: DataFrame) -> DataFrame:
    """Eligible trades only (no notional floor), then the daily volume-weighted panel."""
    return vwap_panel(filtered.filter(eligible("wis_fl", "spcl_trd_fl")))


def enhanced_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily clean price, volume and trade count per bond from the reconciled, screened feed."""
    return daily_panel_stage(spark, root).select(*PANEL_COLUMNS)


def enhanced_restart_from_stage(spark: SparkSession, root: str) -> DataFrame:
    """Finish the job from the saved transactions stage, without the report table.

    The table is read only if the stage was left incomplete or the table has changed since.
    """
    folder = restart_folder(spark, root, JOB, "transactions", (ENHANCED,))
    return daily_panel_stage(spark, root, folder).select(*PANEL_COLUMNS)


def bond_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Day-to-day return of each bond's clean price, with the trading-day gap between the days."""
    with_prev = with_daily_returns(enhanced_daily_panel(spark, root))
    idx = trading_calendar(spark, root).select("cal_date", "trading_index")
    cur = idx.select(F.col("cal_date").alias("trd_exctn_dt"), F.col("trading_index").alias("_i_cur"))
    prv = idx.select(F.col("cal_date").alias("prev_date"), F.col("trading_index").alias("_i_prev"))
    out = with_prev.join(cur, "trd_exctn_dt", "left").join(prv, "prev_date", "left")
    return out.select(
        "cusip_id", "trd_exctn_dt", "clean_price", "prev_date", "daily_return",
        (F.col("_i_cur") - F.col("_i_prev")).cast("int").alias("trading_days_gap"),
    )


# ---------------------------------------------------------------- optional steps


def agency_without_commission_filter(spark: SparkSession, root: str) -> DataFrame:
    """Transactions without customer agency trades reported with no commission."""
    return drop_agency_without_commission(enhanced_transactions(spark, root), "cntra_mp_id", "cmsn_trd")


def settlement_lag_filter(spark: SparkSession, root: str) -> DataFrame:
    """Transactions settling 0 to 2 trading days after the regular settlement day."""
    kept = within_settlement_lag(enhanced_transactions(spark, root), trading_calendar(spark, root))
    return kept.drop("days_to_sttl_ct", "stlmnt_dt", "wis_fl", "lckd_in_ind", "spcl_trd_fl")


def trading_day_offsets(spark: SparkSession, root: str) -> DataFrame:
    """For every calendar date, the fourth trading day before and after it."""
    return day_offsets(trading_calendar(spark, root), 4)


def correction_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each pre-cutover correction traced back to the message its chain finally replaces."""
    checkpoint_root(spark)
    return ops.chain_roots(enhanced_reports(spark, root), lambda df: df.checkpoint(eager=True))


def panel_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The daily panel as one comma-separated file with a header, sorted by bond and date, read back."""
    return export_panel(enhanced_daily_panel(spark, root), _folder(spark, root))


def export_panel(panel: DataFrame, folder: str) -> DataFrame:
    """Writes the panel to ``<folder>/enhanced_daily_panel.csv`` and returns the file's rows."""
    name = "enhanced_daily_panel"
    write_csv_files(panel.withColumn("sample", F.lit(name)), folder, "sample", [name], ["cusip_id", "trd_exctn_dt"])
    return read_panel_csv(panel.sparkSession, f"{folder}/{name}.csv").select(*PANEL_COLUMNS)


def transactions_from_reports(reports: DataFrame) -> DataFrame:
    """The transactions of typed reports, without saved stages; a checkpoint keeps the reconciliation from running twice."""
    return ops.dedup_interdealer(_reconciled(reports, ops.apply_corrections(reports)).checkpoint()).select(*ops.TRANSACTION_COLUMNS)
