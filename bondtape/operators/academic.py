"""Reconciliation of the Academic feed, which names the reporting dealer and the counterparty.

After the cutover every amending report carries its trade's control number: a cancel or
correction (``X``/``C``) removes the trade that shares (bond, execution date, control number), and
so does a reversal (status ``Y`` or as-of ``R``) unless it was cancelled itself. Reversals of trades
executed before the cutover apply to the pre-cutover reports instead.

Before the cutover cancelled and replaced reports (``C``, ``N``) are simply dropped, and reversals
are as-of ``R`` reports that repeat the trade's terms. Look-alike trades and reversals are numbered
in report-time order; the k-th reversal removes the k-th trade of the same terms if it was filed
no earlier. All of it runs on one hash partitioning by the six match terms: the numbering, the
pairing and the removal are windows clustered by it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondtape.functions import resolve_give_up, timestamp_at
from bondtape.operators.matching import terms_key
from bondtape.sources.tables import CUTOVER

# Columns of a reconciled Academic transaction, both eras.
TRANSACTION_COLUMNS = [
    "era", "rec_ct_nb", "cusip_id", "bond_sym_id", "trd_exctn_dt", "trd_exctn_tm", "trd_rpt_dt",
    "trd_rpt_tm", "trc_st", "asof_cd", "rptd_pr", "entrd_vol_qt", "rpt_side_cd", "rptg_party_id",
    "cntra_party_id", "lckd_in_fl", "wis_cd", "spcl_pr_fl", "trdg_mkt_cd",
]

# What a transaction also keeps of its report: give-ups, commission, yield, capacity, settlement.
DETAIL_COLUMNS = [
    "rptg_party_gvp_id", "cntra_party_gvp_id", "cmsn_trd_fl", "yld_sign_cd", "yld_pt", "sale_cndtn_cd",
    "buy_cmsn_rt", "buy_cpcty_cd", "sell_cmsn_rt", "sell_cpcty_cd", "dissem_fl", "prdct_sbtp_cd",
    "stlmnt_dt", "days_to_sttl_ct",
]
# The details that a report of either era has under another name.
POST_DETAIL_NAMES = {
    "cmsn_trd_fl": "no_rmnrn_cd", "yld_sign_cd": "yld_drctn_cd", "yld_pt": "calcd_yld_pt",
    "sale_cndtn_cd": "trd_mdfr_late_cd", "buy_cmsn_rt": "buyer_cmsn_amt", "buy_cpcty_cd": "buyer_cpcty_cd",
    "sell_cmsn_rt": "sllr_cmsn_amt", "sell_cpcty_cd": "sllr_cpcty_cd", "dissem_fl": "pblsh_fl",
}
PRE_DETAIL_NAMES = {
    "rptg_party_gvp_id": "rptg_side_gvp_mp_id", "cntra_party_gvp_id": "cntra_gvp_id", "prdct_sbtp_cd": "scrty_type_cd",
}

# Columns of a pre-cutover reversal, in the pre-cutover names.
REVERSAL_COLUMNS = [
    "rec_ct_nb", "cusip_id", "bond_sym_id", "trd_exctn_dt", "exctn_tm", "trd_rpt_dt", "trd_rpt_tm",
    "entrd_vol_qt", "rptd_pr", "rpt_side_cd", "cntra_mp_id", "rptg_mkt_mp_id",
]
REVERSAL_IDENTITY = [c for c in REVERSAL_COLUMNS if c != "bond_sym_id"]

# Post-cutover reports amend the trade that shares this key.
CONTROL_KEY = ["cusip_id", "trd_exctn_dt", "systm_cntrl_nb"]

# Look-alike pre-cutover trades and reversals match on these terms...
MATCH_TERMS = ["cusip_id", "trd_exctn_dt", "rptd_pr", "entrd_vol_qt", "rpt_side_cd", "cntra_mp_id"]
# ...are numbered per reporting dealer...
NUMBER_GROUP = [*MATCH_TERMS, "rptg_mkt_mp_id"]
# ...and a reversed trade removes every trade equal to it on these.
REMOVAL_KEYS = [*MATCH_TERMS, "rec_ct_nb", "trd_rpt_dt"]

# Trade columns the reversal frame carries so the kept trades need no join back.
TRADE_ONLY_COLUMNS = [
    "trc_st", "asof_cd", "agu_trd_id", "wis_cd", "spcl_pr_fl", "trdg_mkt_cd",
    *(PRE_DETAIL_NAMES.get(c, c) for c in DETAIL_COLUMNS),
]

PAIR_COLUMNS = ["rec_ct_nb", "cusip_id", "trd_exctn_dt", "trd_rpt_dt", "rptd_pr", "entrd_vol_qt", "rpt_side_cd", "cntra_mp_id"]


def _details(names: dict[str, str]) -> list[Column]:
    return [F.col(names.get(c, c)).alias(c) for c in DETAIL_COLUMNS]


# ---------------------------------------------------------------- post-cutover


def resolve_post_give_ups(post: DataFrame) -> DataFrame:
    """The reporting party and counterparty become their give-up ids where those are given."""
    return post.withColumns(
        {
            "rptg_party_id": resolve_give_up("rptg_party_id", "rptg_party_gvp_id"),
            "cntra_party_id": resolve_give_up("cntra_party_id", "cntra_party_gvp_id"),
        }
    )


def _post_kinds(cutover: dt.date) -> dict[str, Column]:
    st, asof = F.col("trd_st_cd"), F.col("asof_cd")
    reversal = (st == "Y") | (asof == "R")
    before = F.col("trd_exctn_dt") < F.lit(cutover)
    return {
        "cancel": st.isin("X", "C"),
        "reversal": reversal & ~before,
        "reversal_of_pre": reversal & before,
        "trade": st.isin("T", "R") & (asof != "R"),
    }


def post_kind(cutover: dt.date = CUTOVER) -> Column:
    """The kind of a post-cutover report; status ``R`` is a trade, as-of ``R`` a reversal."""
    k = _post_kinds(cutover)
    return (
        F.when(F.col("cusip_id") == "", "no_cusip")
        .when(k["cancel"], "cancel")
        .when(k["reversal"], "reversal")
        .when(k["reversal_of_pre"], "reversal_of_pre")
        .when(F.col("trd_st_cd").isin("T", "R"), "trade")
        .otherwise("other")
    )


def post_message_kinds(post: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """Post-cutover reports counted by kind."""
    return post.groupBy(post_kind(cutover).alias("msg_kind")).agg(F.count(F.lit(1)).alias("n_reports"))


def reports_by_kind(pre: DataFrame, post: DataFrame) -> DataFrame:
    """Every report's record number, bond, day and kind, and whether a cancel names its control number."""
    columns = ["rec_ct_nb", "cusip_id", "trd_exctn_dt", "msg_kind"]
    kinds = post.withColumn("msg_kind", post_kind())
    cancelled = F.max(F.col("msg_kind") == "cancel").over(Window.partitionBy(*CONTROL_KEY))
    before = pre.withColumn("msg_kind", pre_kind()).select(F.lit("pre").alias("era"), *columns, F.lit(False).alias("is_cancelled"))
    return before.unionByName(kinds.select(F.lit("post").alias("era"), *columns, cancelled.alias("is_cancelled")))


def _post_frame(post: DataFrame, cutover: dt.date) -> DataFrame:
    """Post-cutover reports with, per control key, whether it holds a cancel or a reversal."""
    k = _post_kinds(cutover)
    key = Window.partitionBy(*CONTROL_KEY)
    return (
        resolve_post_give_ups(post)
        .filter((F.col("cusip_id") != "") & (k["cancel"] | k["reversal"] | k["reversal_of_pre"] | k["trade"]))
        .repartition(*CONTROL_KEY)
        .withColumns({f"_is_{name}": flag for name, flag in k.items()})
        .withColumns(
            {
                "_cancelled": F.max("_is_cancel").over(key),
                "_reversed": F.max("_is_reversal").over(key),
            }
        )
    )


def post_reconciled(post: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """Post-cutover trades whose control key holds no cancel and no (surviving) reversal.

    A cancelled reversal is void, but the cancel removes its trade anyway, so a trade survives
    exactly when its key has neither. One window over the control key; repeated records kept.
    """
    frame = _post_frame(post, cutover)
    trades = frame.filter(F.col("_is_trade") & ~F.col("_cancelled") & ~F.col("_reversed"))
    return trades.select(
        F.lit("post").alias("era"),
        "rec_ct_nb", "cusip_id",
        F.col("issue_sym_id").alias("bond_sym_id"),
        "trd_exctn_dt",
        F.col("exctn_tm").alias("trd_exctn_tm"),
        "trd_rpt_dt", "trd_rpt_tm",
        F.col("trd_st_cd").alias("trc_st"),
        "asof_cd", "rptd_pr", "entrd_vol_qt", "rpt_side_cd", "rptg_party_id", "cntra_party_id",
        "lckd_in_fl",
        F.col("wis_dstrd_cd").alias("wis_cd"),
        "spcl_pr_fl", "trdg_mkt_cd", *_details(POST_DETAIL_NAMES),
    )


def post_reversals_of_pre(post: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """Uncancelled post-cutover reversals of trades executed before the cutover, in pre names.

    Only they and the cancels of such trades are shuffled: the execution date is part of the key.
    """
    k = _post_kinds(cutover)
    late = post.filter((F.col("trd_exctn_dt") < F.lit(cutover)) & (k["cancel"] | k["reversal_of_pre"]))
    frame = _post_frame(late, cutover).filter(F.col("_is_reversal_of_pre") & ~F.col("_cancelled"))
    return frame.select(
        "rec_ct_nb", "cusip_id",
        F.col("issue_sym_id").alias("bond_sym_id"),
        "trd_exctn_dt", "exctn_tm", "trd_rpt_dt", "trd_rpt_tm", "entrd_vol_qt", "rptd_pr",
        "rpt_side_cd",
        F.col("cntra_party_id").alias("cntra_mp_id"),
        F.col("rptg_party_id").alias("rptg_mkt_mp_id"),
    )


# ---------------------------------------------------------------- pre-cutover


def prepare_pre(pre: DataFrame) -> DataFrame:
    """Sale condition from its second column when blank; parties become their give-up ids."""
    return pre.withColumns(
        {
            "sale_cndtn_cd": F.when(F.col("sale_cndtn_cd") == "", F.col("sale_cndtn2_cd")).otherwise(F.col("sale_cndtn_cd")),
            "rptg_mkt_mp_id": resolve_give_up("rptg_mkt_mp_id", "rptg_side_gvp_mp_id"),
            "cntra_mp_id": resolve_give_up("cntra_mp_id", "cntra_gvp_id"),
        }
    ).drop("sale_cndtn2_cd")


def pre_kind() -> Column:
    """The kind of a pre-cutover report: dropped (``C``/``N``), reversal, no CUSIP, trade."""
    return (
        F.when(F.col("trc_st").isin("C", "N"), "dropped")
        .when(F.col("asof_cd") == "R", "reversal")
        .when(F.col("cusip_id") == "", "no_cusip")
        .otherwise("trade")
    )


def pre_message_kinds(pre: DataFrame) -> DataFrame:
    """Pre-cutover reports counted by kind."""
    return pre.groupBy(pre_kind().alias("msg_kind")).agg(F.count(F.lit(1)).alias("n_reports"))


def pre_trades(pre: DataFrame) -> DataFrame:
    """Live pre-cutover trades: a CUSIP, not cancelled or replaced, not a reversal."""
    return prepare_pre(pre).filter(
        (F.col("cusip_id") != "") & ~F.col("trc_st").isin("C", "N") & (F.col("asof_cd") != "R")
    )


def pre_reversal_set(pre: DataFrame, post: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """Reversals of pre-cutover trades from both files, one per distinct identity.

    The identity is every reversal column but the bond symbol, which takes the least value of
    its group.
    """
    own = prepare_pre(pre).filter(~F.col("trc_st").isin("C", "N") & (F.col("asof_cd") == "R"))
    stacked = own.select(*REVERSAL_COLUMNS).unionByName(post_reversals_of_pre(post, cutover))
    return stacked.groupBy(*REVERSAL_IDENTITY).agg(F.min("bond_sym_id").alias("bond_sym_id")).select(*REVERSAL_COLUMNS)


def matched_reports(pre: DataFrame, post: DataFrame, cutover: dt.date = CUTOVER, match_dealer: bool = False) -> DataFrame:
    """Pre-cutover trades and reversals, numbered and paired; the steps below pick their rows by the flags.

    Every flag is a window on one partitioning.

    ``_seq`` numbers rows of one kind within (terms, dealer) by report time, execution time and
    record number. A trade is paired when a reversal of the same terms (and dealer, with
    ``match_dealer``) carries its number and was reported no earlier: that is, when the latest
    such reversal's timestamp is at or after the trade's.
    """
    trades = pre_trades(pre).select(*REVERSAL_COLUMNS, *TRADE_ONLY_COLUMNS).withColumn("_is_rev", F.lit(False))
    revs = pre_reversal_set(pre, post, cutover).withColumn("_is_rev", F.lit(True))
    ts = timestamp_at("trd_rpt_dt", "trd_rpt_tm")
    frame = (
        trades.unionByName(revs, allowMissingColumns=True)
        .repartition(terms_key(MATCH_TERMS))
        .withColumns({"_ts": ts, "_tk": terms_key(MATCH_TERMS)})
    )
    is_rev = F.col("_is_rev")
    order = [F.col(c).asc_nulls_last() for c in ("_ts", "exctn_tm", "rec_ct_nb")]
    frame = frame.withColumn(
        "_seq", F.row_number().over(Window.partitionBy("_tk", *NUMBER_GROUP, "_is_rev").orderBy(*order))
    )
    pair_key = ["_tk", *MATCH_TERMS, *(["rptg_mkt_mp_id"] if match_dealer else []), "_seq"]
    pair = Window.partitionBy(*pair_key)
    frame = frame.withColumns(
        {
            "_latest_rev_ts": F.max(F.when(is_rev, F.col("_ts"))).over(pair),
            "_earliest_trade_ts": F.min(F.when(~is_rev, F.col("_ts"))).over(pair),
            "_kth_trades": F.count_if(~is_rev).over(pair),
            "_term_trades": F.count_if(~is_rev).over(Window.partitionBy("_tk", *MATCH_TERMS)),
        }
    )
    paired = ~is_rev & F.coalesce(F.col("_latest_rev_ts") >= F.col("_ts"), F.lit(False))
    frame = frame.withColumn("_paired", paired)
    return frame.withColumn("_removed", F.max("_paired").over(Window.partitionBy("_tk", *REMOVAL_KEYS))).drop("_tk")


def reversals(matched: DataFrame) -> DataFrame:
    """The reversals that took part, as ``pre_reversal_set`` gives them."""
    return matched.filter("_is_rev").select(*REVERSAL_COLUMNS)


def reversal_pairs(matched: DataFrame) -> DataFrame:
    """Pre-cutover trades paired one to one with a later reversal, one row per record."""
    return matched.filter(F.col("_paired")).select(*PAIR_COLUMNS).dropDuplicates(["rec_ct_nb", "trd_exctn_dt", "cusip_id"])


def unmatched_reversals(matched: DataFrame) -> DataFrame:
    """Reversals that reverse no trade, with the first reason that applies."""
    passes = F.coalesce(F.col("_earliest_trade_ts") <= F.col("_ts"), F.lit(False))
    reason = (
        F.when(F.col("_term_trades") == 0, "no_terms")
        .when(F.col("_kth_trades") == 0, "no_kth_trade")
        .otherwise("reported_before")
    )
    return matched.filter("_is_rev").filter(~passes).select(*REVERSAL_COLUMNS, reason.alias("reason"))


def pre_reconciled(matched: DataFrame) -> DataFrame:
    """Pre-cutover trades minus every trade equal on the removal keys to a reversed trade.

    Removal keys contain the match terms, so the removal is one more window on the same
    partitioning: no join back to the trades.
    """
    kept = matched.filter(~F.col("_is_rev") & ~F.col("_removed"))
    return kept.select(
        F.lit("pre").alias("era"),
        "rec_ct_nb", "cusip_id", "bond_sym_id", "trd_exctn_dt",
        F.col("exctn_tm").alias("trd_exctn_tm"),
        "trd_rpt_dt", "trd_rpt_tm", "trc_st", "asof_cd", "rptd_pr", "entrd_vol_qt", "rpt_side_cd",
        F.col("rptg_mkt_mp_id").alias("rptg_party_id"),
        F.col("cntra_mp_id").alias("cntra_party_id"),
        F.col("agu_trd_id").alias("lckd_in_fl"),
        "wis_cd", "spcl_pr_fl", "trdg_mkt_cd", *_details(PRE_DETAIL_NAMES),
    )


def reversal_match_rate(pairs: DataFrame, reversals: DataFrame) -> DataFrame:
    """Reversed trades over reversals; above 1 when one reversal pairs with several dealers."""
    marks = pairs.select(F.lit(1).alias("_m"), F.lit(0).alias("_r")).unionByName(
        reversals.select(F.lit(0).alias("_m"), F.lit(1).alias("_r"))
    )
    counts = marks.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("n_matched"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("n_reversals"),
    )
    return counts.withColumn("match_rate", F.try_divide(F.col("n_matched"), F.col("n_reversals")).cast("double"))
