"""The Academic job and its queries, each a function of ``(spark, root)``.

The job reconciles both eras, removes wash trades, adds the second side of locked-in trades and
saves the result as the transactions stage. From that stage it removes interdealer double reports
(saved as a second stage), screens prices (a third) and writes eight daily samples. The pipeline itself
takes DataFrames, so the same steps run on the report tables or on rows loaded from the raw
delivery files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.operators import academic as ops
from bondtape.operators import parties, prices
from bondtape.operators.bonds import with_terms_as_of
from bondtape.operators.daily import academic_sample_flags, academic_samples, notional
from bondtape.operators.outcomes import report_outcomes
from bondtape.sources.calendar import trading_calendar, within_settlement_lag
from bondtape.sources.csv_files import read_panel_csv, write_csv_files
from bondtape.sources.stage import ensure_stage, job_folder, restart_folder
from bondtape.sources.tables import (
    academic_post_reports,
    academic_post_reports_from,
    academic_pre_reports,
    academic_pre_reports_from,
    read_table,
    ACADEMIC_POST,
    ACADEMIC_PRE,
    BOND_SNAPSHOTS,
)
from bondtape.functions import parse_time_seconds, timestamp_at

JOB = "academic"
STAGE_COLUMNS = [*ops.TRANSACTION_COLUMNS, *ops.DETAIL_COLUMNS, "is_mirror"]
# Of the details, only those that the optional steps after deduplication look at go through it.
DEDUP_COLUMNS = [
    *ops.TRANSACTION_COLUMNS, "cmsn_trd_fl", "buy_cpcty_cd", "sell_cpcty_cd", "stlmnt_dt", "days_to_sttl_ct", "is_mirror",
]


@dataclass(frozen=True)
class AcademicInputs:
    """Typed report tables of both eras, the calendar, and the folder for this job's stages."""

    pre: DataFrame | None  # None in a restart from saved transactions
    post: DataFrame | None
    calendar: DataFrame | None  # only the price screens need it
    folder: str


def inputs_from_tables(spark: SparkSession, root: str) -> AcademicInputs:
    return AcademicInputs(
        pre=academic_pre_reports(spark, root),
        post=academic_post_reports(spark, root),
        calendar=trading_calendar(spark, root),
        folder=job_folder(spark, root, JOB),
    )


def inputs_from_frames(pre_rows: DataFrame, post_rows: DataFrame, calendar: DataFrame | None, folder: str) -> AcademicInputs:
    """Typed inputs from loaded rows whose columns may be a subset of the report tables."""
    return AcademicInputs(academic_pre_reports_from(pre_rows), academic_post_reports_from(post_rows), calendar, folder)


# ---------------------------------------------------------------- pipeline steps


def post_stage(spark: SparkSession, inp: AcademicInputs) -> DataFrame:
    """The reconciled post-cutover trades, saved: listings and counts start from them."""
    return ensure_stage(spark, f"{inp.folder}/post_reconciled", lambda: ops.post_reconciled(inp.post))


def matched_stage(spark: SparkSession, inp: AcademicInputs) -> DataFrame:
    """Pre-cutover trades and reversals with their matches, saved: all that depends on the matches starts from them."""
    return ensure_stage(spark, f"{inp.folder}/pre_matched", lambda: ops.matched_reports(inp.pre, inp.post))


def reconciled(spark: SparkSession, inp: AcademicInputs) -> DataFrame:
    """Both eras reconciled and stacked, before the party steps."""
    return post_stage(spark, inp).unionByName(ops.pre_reconciled(matched_stage(spark, inp)))


def transactions_stage(spark: SparkSession, inp: AcademicInputs) -> DataFrame:
    """Reconciled transactions with mirrors, saved as the stage later steps restart from."""
    return ensure_stage(
        spark, f"{inp.folder}/transactions", lambda: parties.with_mirrors(reconciled(spark, inp)).select(*STAGE_COLUMNS)
    )


def dedup_stage(spark: SparkSession, inp: AcademicInputs) -> DataFrame:
    """Transactions without interdealer double reports, saved before any price screen."""
    return ensure_stage(
        spark,
        f"{inp.folder}/interdealer_dedup",
        lambda: parties.dedup_interdealer(transactions_stage(spark, inp).select(*DEDUP_COLUMNS)),
    )


def spike_filtered(spark: SparkSession, inp: AcademicInputs) -> DataFrame:
    """Deduplicated trades without price spikes, with the columns that later steps use."""
    trades = dedup_stage(spark, inp).select(*ops.TRANSACTION_COLUMNS, "is_mirror")
    return prices.drop_price_spikes(trades, parties.academic_tiebreak())


def price_filtered(spark: SparkSession, inp: AcademicInputs) -> DataFrame:
    """Deduplicated trades after the spike filter and both median bands, with the medians (saved).

    Both filters run on one partitioning of the trades, so those between them aren't saved.
    """
    return ensure_stage(
        spark, f"{inp.folder}/price_filtered", lambda: prices.drop_median_outliers(spike_filtered(spark, inp), inp.calendar)
    )


def panels_stage(spark: SparkSession, inp: AcademicInputs) -> DataFrame:
    """The eight daily samples, written as one output folder per sample."""
    return ensure_stage(
        spark,
        f"{inp.folder}/daily_panels",
        lambda: academic_samples(price_filtered(spark, inp)),
        partition_by=["sample"],
    )


def daily_panels(spark: SparkSession, inp: AcademicInputs) -> DataFrame:
    return panels_stage(spark, inp).select(
        "sample", "cusip_id", "trd_exctn_dt", "clean_price", "volume", "transaction_number"
    )


# ---------------------------------------------------------------- queries


def academic_post_message_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Post-cutover reports counted by message kind."""
    return ops.post_message_kinds(academic_post_reports(spark, root))


def academic_pre_message_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Pre-cutover reports counted by message kind."""
    return ops.pre_message_kinds(academic_pre_reports(spark, root))


def academic_post_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Post-cutover trades surviving cancels, corrections and reversals by control number."""
    return post_stage(spark, inputs_from_tables(spark, root)).select(*ops.TRANSACTION_COLUMNS)


def academic_pre_reversal_set(spark: SparkSession, root: str) -> DataFrame:
    """Reversals of pre-cutover trades from both files, deduplicated."""
    return ops.reversals(matched_stage(spark, inputs_from_tables(spark, root)))


def academic_reversal_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pre-cutover trades matched one to one with a later reversal of the same terms."""
    return ops.reversal_pairs(matched_stage(spark, inputs_from_tables(spark, root)))


def academic_unmatched_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Reversals that reverse no trade, and why."""
    return ops.unmatched_reversals(matched_stage(spark, inputs_from_tables(spark, root)))


def academic_reversal_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Reversed trades over pre-cutover reversals."""
    matched = matched_stage(spark, inputs_from_tables(spark, root))
    return ops.reversal_match_rate(ops.reversal_pairs(matched), ops.reversals(matched))


def academic_pre_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Pre-cutover trades after dropped reports and reversed trades are removed."""
    return ops.pre_reconciled(matched_stage(spark, inputs_from_tables(spark, root))).select(*ops.TRANSACTION_COLUMNS)


def academic_pre_reconciled_dealer_match(spark: SparkSession, root: str) -> DataFrame:
    """As the pre-cutover reconciliation, a reversal removing only its own dealer's trades."""
    matched = ops.matched_reports(academic_pre_reports(spark, root), academic_post_reports(spark, root), match_dealer=True)
    return ops.pre_reconciled(matched).select(*ops.TRANSACTION_COLUMNS)


def wash_trade_listing(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled trades whose reporting dealer is also the counterparty."""
    return parties.wash_trades(reconciled(spark, inputs_from_tables(spark, root))).select(*ops.TRANSACTION_COLUMNS)


def locked_in_mirrors(spark: SparkSession, root: str) -> DataFrame:
    """The missing second side of each locked-in trade."""
    return parties.locked_in_mirrors(reconciled(spark, inputs_from_tables(spark, root))).select(*ops.TRANSACTION_COLUMNS)


def academic_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled transactions of both eras, wash trades out, locked-in trades doubled (saved)."""
    return transactions_stage(spark, inputs_from_tables(spark, root)).select(*ops.TRANSACTION_COLUMNS)


def academic_transactions_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """The saved transactions with all they keep of their reports: capacity, commission, yield, settlement."""
    return transactions_stage(spark, inputs_from_tables(spark, root)).select(*ops.TRANSACTION_COLUMNS, *ops.DETAIL_COLUMNS)


def academic_settlement_lag_filter(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trades settling 0 to 2 trading days after the regular settlement day."""
    inp = inputs_from_tables(spark, root)
    return within_settlement_lag(dedup_stage(spark, inp), inp.calendar).select(*ops.TRANSACTION_COLUMNS)


def academic_agency_without_commission_filter(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trades without customer agency trades reported with no commission."""
    kept = parties.drop_agency_without_commission(dedup_stage(spark, inputs_from_tables(spark, root)), "cntra_party_id", "cmsn_trd_fl")
    return kept.select(*ops.TRANSACTION_COLUMNS, "buy_cpcty_cd", "sell_cpcty_cd", "cmsn_trd_fl")


def dealer_bond_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each dealer's daily buys, sells and running position in each bond."""
    return parties.dealer_positions(transactions_stage(spark, inputs_from_tables(spark, root)))


def academic_panels_with_bond_terms(spark: SparkSession, root: str) -> DataFrame:
    """The daily samples with the bond's terms as last known on the trading day."""
    return with_terms_as_of(academic_daily_panels(spark, root), read_table(spark, root, BOND_SNAPSHOTS))


def academic_interdealer_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with the second report of each interdealer trade removed (saved)."""
    return dedup_stage(spark, inputs_from_tables(spark, root)).select(*ops.TRANSACTION_COLUMNS)


def academic_interdealer_removed(spark: SparkSession, root: str) -> DataFrame:
    """Rows interdealer deduplication drops, with the reason."""
    tx = transactions_stage(spark, inputs_from_tables(spark, root))
    return parties.interdealer_removed(tx).select(*ops.TRANSACTION_COLUMNS, "reason")


def academic_price_filtered_trades(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trades screened by the spike filter and both median bands."""
    return price_filtered(spark, inputs_from_tables(spark, root)).select(
        *ops.TRANSACTION_COLUMNS, "median_price", "median_9"
    )


def academic_report_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every report: the step that removed it, or its place in the clean sample."""
    inp = inputs_from_tables(spark, root)
    both, screened = reconciled(spark, inp), price_filtered(spark, inp)
    steps = {
        "transactions": transactions_stage(spark, inp), "interdealer_dedup": dedup_stage(spark, inp), "spike_filtered": spike_filtered(spark, inp),
        "price_filtered": screened, "clean": screened.filter(academic_sample_flags()["clean"]),
    }
    return report_outcomes(ops.reports_by_kind(inp.pre, inp.post), both, parties.wash_trades(both), steps)


def academic_clean_base_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade-level clean sample: screened, eligible, at least 10,000 in market value."""
    screened = price_filtered(spark, inputs_from_tables(spark, root))
    return screened.filter(academic_sample_flags()["clean"]).select(
        *ops.TRANSACTION_COLUMNS, notional().alias("notional")
    )


def academic_daily_panels(spark: SparkSession, root: str) -> DataFrame:
    """Eight daily samples of clean price, volume and trade count per bond-day (saved)."""
    return daily_panels(spark, inputs_from_tables(spark, root))


def academic_restart_from_stage(spark: SparkSession, root: str) -> DataFrame:
    """Finish the job from the saved transactions stage, without the report tables.

    The tables are read only if the stage was left incomplete or they have changed since.
    """
    folder = restart_folder(spark, root, JOB, "transactions", (ACADEMIC_PRE, ACADEMIC_POST))
    if folder is None:
        return academic_daily_panels(spark, root)
    return daily_panels(spark, AcademicInputs(None, None, trading_calendar(spark, root), folder))


def academic_panels_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The eight daily samples as eight comma-separated files sorted by bond and date, read back."""
    inp = inputs_from_tables(spark, root)
    return export_samples(daily_panels(spark, inp), f"{inp.folder}/csv")


def export_samples(panels: DataFrame, folder: str) -> DataFrame:
    """Writes each daily sample to ``<folder>/<sample>.csv`` and returns the files' rows."""
    names = list(academic_sample_flags())
    write_csv_files(panels, folder, "sample", names, ["cusip_id", "trd_exctn_dt"])
    return read_panel_csv(panels.sparkSession, *(f"{folder}/{name}.csv" for name in names)).select(*panels.columns)


def customer_side_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Daily customer buy price minus customer sell price per bond: a bid-ask proxy."""
    panels = academic_daily_panels(spark, root)
    ask = panels.filter(F.col("sample") == "clean_buy_customer").select(
        "cusip_id", "trd_exctn_dt", F.col("clean_price").alias("ask_price")
    )
    bid = panels.filter(F.col("sample") == "clean_sell_customer").select(
        "cusip_id", "trd_exctn_dt", F.col("clean_price").alias("bid_price")
    )
    both = ask.join(bid, ["cusip_id", "trd_exctn_dt"])
    spread = F.col("ask_price") - F.col("bid_price")
    mid = (F.col("ask_price") + F.col("bid_price")) / 2
    return both.select(
        "cusip_id", "trd_exctn_dt", "ask_price", "bid_price",
        spread.alias("spread"),
        F.when(mid != 0, spread / mid).alias("rel_spread"),
    )


def trade_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Report and execution timestamps of each pre-cutover report from its date and time text."""
    raw = read_table(spark, root, ACADEMIC_PRE)
    return raw.select(
        "rec_ct_nb",
        timestamp_at("trd_rpt_dt", parse_time_seconds("trd_rpt_tm")).alias("trd_rpt_ts"),
        timestamp_at("trd_exctn_dt", parse_time_seconds("exctn_tm")).alias("trd_exctn_ts"),
    )
