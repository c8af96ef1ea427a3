"""Reconciliation of the Enhanced feed: cancels, corrections, reversals and interdealer doubles.

The feed is one message log for both eras. The report date decides the era; the rules differ:

* after the cutover a cancel (``X``/``C``) or reversal (``Y``) repeats its trade's terms and
  message number, so a trade goes when such a message equals it on eight keys;
* before the cutover a cancel (``C``) points at its trade through ``orig_msg_seq_nb`` and must be
  filed on the trade's report day; a correction (``W``) replaces the message it points at and may
  itself be corrected (a chain); a reversal is an as-of ``R`` copy of the trade's terms, matched one
  to one with look-alike trades.

Every key starts with ``cusip_id``; where a step needs several windows over one table, the table is
hash-partitioned once on the finest key set they share, so the windows add no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondtape.operators.matching import nulls_last, semi_join, terms_key
from bondtape.sources.tables import CUTOVER

# Columns of a pre-cutover message as the pre-era steps report them.
PRE_COLUMNS = [
    "msg_seq_nb", "orig_msg_seq_nb", "cusip_id", "bond_sym_id", "trd_exctn_dt", "trd_exctn_tm",
    "trd_rpt_dt", "trd_rpt_tm", "trc_st", "asof_cd", "rptd_pr", "entrd_vol_qt", "rpt_side_cd",
    "cntra_mp_id",
]

# Columns of a reconciled Enhanced transaction.
TRANSACTION_COLUMNS = [
    "msg_seq_nb", "cusip_id", "trd_exctn_dt", "trd_exctn_tm", "trc_st", "wis_fl", "cmsn_trd",
    "entrd_vol_qt", "rptd_pr", "days_to_sttl_ct", "rpt_side_cd", "buy_cpcty_cd", "sell_cpcty_cd",
    "cntra_mp_id", "spcl_trd_fl", "trdg_mkt_cd", "lckd_in_ind", "rptg_party_type", "stlmnt_dt",
    "yld_sign_cd", "yld_pt",
]

# Terms on which a post-cutover cancel or reversal must equal its trade.
POST_MATCH_KEYS = [
    "cusip_id", "entrd_vol_qt", "rptd_pr", "trd_exctn_dt", "trd_exctn_tm", "rpt_side_cd",
    "cntra_mp_id", "msg_seq_nb",
]

# Terms on which a pre-cutover cancel must equal its trade, besides the message link.
PRE_CANCEL_KEYS = ["cusip_id", "trd_rpt_dt", "rptd_pr", "entrd_vol_qt", "trd_exctn_dt", "trd_exctn_tm"]

# A correction chain lives within one bond and execution time.
CHAIN_KEY = ["cusip_id", "trd_exctn_dt", "trd_exctn_tm"]

# Look-alike trades and reversals are numbered within these terms...
REVERSAL_GROUP = [
    "cusip_id", "bond_sym_id", "trd_exctn_dt", "entrd_vol_qt", "rptd_pr", "rpt_side_cd", "cntra_mp_id",
]
# ...and matched on these, so the bond symbol is not compared.
REVERSAL_MATCH = ["cusip_id", "trd_exctn_dt", "entrd_vol_qt", "rptd_pr", "rpt_side_cd", "cntra_mp_id"]
REVERSAL_ORDER = ["trd_exctn_tm", "trd_rpt_dt", "trd_rpt_tm", "msg_seq_nb"]

# Dealer-to-dealer double reports share these terms.
INTERDEALER_TERMS = ["cusip_id", "entrd_vol_qt", "rptd_pr", "trd_exctn_dt"]


def _post(reports: DataFrame, cutover: dt.date) -> DataFrame:
    return reports.filter((F.col("cusip_id") != "") & (F.col("trd_rpt_dt") >= F.lit(cutover)))


def _pre(reports: DataFrame, cutover: dt.date) -> DataFrame:
    return reports.filter((F.col("cusip_id") != "") & (F.col("trd_rpt_dt") < F.lit(cutover)))


def message_kinds(reports: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """Count reports by era (of the report date) and message kind, blank CUSIPs included."""
    st = F.col("trc_st")
    post = F.col("trd_rpt_dt") >= F.lit(cutover)
    kind = (
        F.when(F.col("cusip_id") == "", "no_cusip")
        .when(post & st.isin("T", "R"), "trade")
        .when(post & st.isin("X", "C"), "cancel")
        .when(post & (st == "Y"), "reversal")
        .when(~post & (st == "T"), "trade")
        .when(~post & (st == "C"), "cancel")
        .when(~post & (st == "W"), "correction")
        .otherwise("other")
    )
    return (
        reports.select(F.when(post, "post").otherwise("pre").alias("era"), kind.alias("msg_kind"))
        .groupBy("era", "msg_kind")
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )


def status_counts(raw_reports: DataFrame) -> DataFrame:
    """Frequency of each raw status code, NULL counted as a value of its own."""
    return raw_reports.groupBy("trc_st").agg(F.count(F.lit(1)).alias("n_reports"))


def post_reconciled(reports: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """Post-cutover trades with no cancel or reversal equal on all eight match keys.

    One window over the trades and amending messages replaces an anti-join: the table is scanned
    once and shuffled once on the match keys, and NULL terms group together as they must.
    """
    st = F.col("trc_st")
    msgs = _post(reports, cutover).filter(st.isin("T", "R", "X", "C", "Y"))
    voided = F.max(st.isin("X", "C", "Y")).over(Window.partitionBy(*POST_MATCH_KEYS))
    return (
        msgs.withColumn("_voided", voided)
        .filter(st.isin("T", "R") & ~F.col("_voided"))
        .drop("_voided")
    )


def _pre_cancel_frame(reports: DataFrame, cutover: dt.date, corrections: DataFrame | None = None) -> DataFrame:
    """Pre-cutover trades and cancels with their shared link and match flags.

    ``_link`` is a trade's own number and a cancel's ``orig_msg_seq_nb``. Per (link, terms):
    ``_has_cancel`` and ``_has_trade``. With ``corrections``, ``_replaced`` tells whether one of them
    names the message and execution date; they join the frame as rows of three columns. All windows
    share one shuffle on (bond, link).
    """
    st = F.col("trc_st")
    frame = (
        _pre(reports, cutover)
        .filter(st.isin("T", "C"))
        .withColumns({"_link": F.when(st == "T", F.col("msg_seq_nb")).otherwise(F.col("orig_msg_seq_nb")), "_replaces": F.lit(False)})
    )
    if corrections is not None:
        marks = corrections.select("cusip_id", "trd_exctn_dt", F.col("orig_msg_seq_nb").alias("_link"), F.lit(True).alias("_replaces"))
        frame = frame.unionByName(marks, allowMissingColumns=True)
    frame = frame.repartition("cusip_id", "_link")
    terms = Window.partitionBy("cusip_id", "_link", *PRE_CANCEL_KEYS[1:])
    by_message = Window.partitionBy("cusip_id", "_link")
    return frame.withColumns(
        {
            "_has_cancel": F.max(st == "C").over(terms),
            "_has_trade": F.max(st == "T").over(terms),
            "_message_exists": F.max(st == "T").over(by_message),
            "_replaced": F.max("_replaces").over(Window.partitionBy("cusip_id", "_link", "trd_exctn_dt")),
        }
    )


def pre_cancelled(reports: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """Pre-cutover trades left after removing those cancelled on their own report day.

    A cancel applies when its ``orig_msg_seq_nb`` is the trade's number and bond, report date,
    price, volume, execution date and time are equal. Side is not compared, and a cancel of a
    correction never applies here.
    """
    frame = _pre_cancel_frame(reports, cutover)
    return (
        frame.filter((F.col("trc_st") == "T") & ~F.col("_has_cancel"))
        .select(*reports.columns)
    )


def cancel_match_count(reports: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """How many pre-cutover cancels find the trade they cancel, repeats counted."""
    cancels = _pre_cancel_frame(reports, cutover).filter(F.col("trc_st") == "C")
    return cancels.agg(
        F.count(F.lit(1)).alias("n_cancels"),
        F.count_if(F.col("_has_trade")).alias("n_matched"),
    )


def unmatched_cancels(reports: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """Pre-cutover cancels that cancel nothing: the message is absent, or its terms differ."""
    cancels = _pre_cancel_frame(reports, cutover).filter(
        (F.col("trc_st") == "C") & ~F.col("_has_trade")
    )
    reason = F.when(F.col("_message_exists"), "terms_differ").otherwise("no_such_message")
    return cancels.select(*PRE_COLUMNS, reason.alias("reason"))


def resolve_corrections(reports: DataFrame, cutover: dt.date = CUTOVER, multi_pair: bool = False) -> DataFrame:
    """Collapse each pre-cutover correction chain to its last correction and the original it replaces.

    Within one bond and execution time (the chain key), each correction contributes its own
    number (flag ``msg``) and the number it amends (flag ``omsg``). A number seen under one flag
    only is a chain end. With exactly one end of each flag the key holds one chain: its last
    correction replaces its first original. A correction number that is an end and appears more
    than once is paired with the number it amends directly; with ``multi_pair`` that rule
    instead applies to every ``msg`` end of a key holding several chains. Other shapes stay
    unresolved. No chain is walked: the ends come from counts per key, so the work is two
    aggregations and a join, whatever the chain length.

    Returns the distinct corrections that end a resolved chain, ``orig_msg_seq_nb`` set to the
    original they replace.
    """
    w = _pre(reports, cutover).filter(F.col("trc_st") == "W")
    links = w.select(
        *CHAIN_KEY,
        F.explode(
            F.array(
                F.struct(F.col("msg_seq_nb").alias("number"), F.lit("msg").alias("flag")),
                F.struct(F.col("orig_msg_seq_nb").alias("number"), F.lit("omsg").alias("flag")),
            )
        ).alias("link"),
    ).select(*CHAIN_KEY, "link.number", "link.flag")
    per_number = links.groupBy(*CHAIN_KEY, "number").agg(
        F.count(F.lit(1)).alias("napp"),
        F.count_distinct("flag").alias("ntype"),
        F.max("flag").alias("flag"),
    )
    ends = per_number.filter(F.col("ntype") == 1)
    per_key = Window.partitionBy(*CHAIN_KEY)
    ends = ends.withColumns(
        {
            "n_ends": F.count(F.lit(1)).over(per_key),
            "n_msg": F.count_if(F.col("flag") == "msg").over(per_key),
        }
    )
    single = (
        ends.filter((F.col("n_ends") == 2) & (F.col("n_msg") == 1))
        .groupBy(*CHAIN_KEY)
        .agg(
            F.max(F.when(F.col("flag") == "msg", F.col("number"))).alias("last_nb"),
            F.max(F.when(F.col("flag") == "omsg", F.col("number"))).alias("root_nb"),
        )
        .withColumn("direct", F.lit(False))
    )
    direct_rule = (F.col("n_ends") > 2) if multi_pair else (F.col("napp") > 1)
    direct = ends.filter((F.col("flag") == "msg") & direct_rule).select(
        *CHAIN_KEY,
        F.col("number").alias("last_nb"),
        F.lit(None).cast("bigint").alias("root_nb"),
        F.lit(True).alias("direct"),
    )
    pairs = single.unionByName(direct)
    p = pairs.select(
        F.col("cusip_id").alias("_p_cusip"),
        F.col("trd_exctn_dt").alias("_p_dt"),
        F.col("trd_exctn_tm").alias("_p_tm"),
        F.col("last_nb").alias("_p_last"),
        F.col("root_nb").alias("_p_root"),
        F.col("direct").alias("_p_direct"),
    )
    cond = (
        (w["cusip_id"] == p["_p_cusip"])
        & (w["trd_exctn_dt"] == p["_p_dt"])
        & w["trd_exctn_tm"].eqNullSafe(p["_p_tm"])
        & (w["msg_seq_nb"] == p["_p_last"])
    )
    resolved = w.join(p, cond, "inner").withColumn(
        "orig_msg_seq_nb", F.when(F.col("_p_direct"), F.col("orig_msg_seq_nb")).otherwise(F.col("_p_root"))
    )
    return resolved.select(*w.columns).distinct()


def apply_corrections(
    reports: DataFrame, cutover: dt.date = CUTOVER, keep_orphans: bool = True, multi_pair: bool = False
) -> DataFrame:
    """Pre-cutover trades after same-day cancels, corrected ones replaced by their last correction.

    See ``corrected`` for the rules.
    """
    resolved = resolve_corrections(reports, cutover, multi_pair)
    return corrected(live_trades(reports, resolved, cutover), resolved, keep_orphans)


def live_trades(reports: DataFrame, resolved: DataFrame, cutover: dt.date = CUTOVER) -> DataFrame:
    """The rows of ``pre_cancelled``, with two flags.

    ``_replaced`` tells whether one of the resolved corrections replaces the trade, ``_repeat`` whether an equal
    row comes before it. Cancels, replacements and repeats are found on one partitioning of the trades.
    """
    frame = _pre_cancel_frame(reports, cutover, resolved)
    equal = Window.partitionBy("_link", *reports.columns).orderBy("_link")
    live = frame.filter((F.col("trc_st") == "T") & ~F.col("_has_cancel")).withColumn("_repeat", F.row_number().over(equal) > 1)
    return live.select(*reports.columns, "_replaced", "_repeat")


def corrected(live: DataFrame, resolved: DataFrame, keep_orphans: bool = True) -> DataFrame:
    """Drops the distinct trades whose (bond, execution date, number) is a resolved original, then appends the corrections.

    These are all the resolved ones, or with ``keep_orphans=False`` only those whose original trade is present.
    """
    kept = live.filter(~F.col("_replaced") & ~F.col("_repeat")).drop("_replaced", "_repeat")
    if not keep_orphans:
        resolved = semi_join(resolved, live, ["cusip_id", "trd_exctn_dt", ("orig_msg_seq_nb", "msg_seq_nb")])
    return kept.unionByName(resolved)


def _numbered_reversals(applied: DataFrame) -> DataFrame:
    """Trades and as-of reversals numbered 1..n within their look-alike group.

    Rows with as-of ``X`` or ``D`` take no part; any other code than ``R`` is a trade. The table is hash-partitioned once on the match
    terms; the numbering window (match terms + symbol + kind) and the matching window
    (match terms + number) are both clustered by it, so neither shuffles again.
    """
    asof = F.col("asof_cd")
    frame = (
        applied.filter(~asof.isin("X", "D"))
        .repartition(terms_key(REVERSAL_MATCH))
        .withColumns({"_is_rev": asof == "R", "_tk": terms_key(REVERSAL_MATCH)})
    )
    numbering = Window.partitionBy("_tk", *REVERSAL_GROUP, "_is_rev").orderBy(*nulls_last(*REVERSAL_ORDER))
    frame = frame.withColumn("_seq", F.row_number().over(numbering))
    matching = Window.partitionBy("_tk", *REVERSAL_MATCH, "_seq")
    return frame.withColumns(
        {
            "_n_rev": F.count_if(F.col("_is_rev")).over(matching),
            "_n_trade": F.count_if(~F.col("_is_rev")).over(matching),
        }
    )


def remove_pre_reversals(applied: DataFrame) -> DataFrame:
    """Drop the k-th look-alike trade when a reversal of the same terms is numbered k.

    Times are not compared, so the earliest trades go first. Each surviving trade appears once.
    """
    numbered = _numbered_reversals(applied)
    return (
        numbered.filter(~F.col("_is_rev") & (F.col("_n_rev") == 0))
        .drop("_is_rev", "_tk", "_seq", "_n_rev", "_n_trade")
    )


def reversal_match_rate(applied: DataFrame) -> DataFrame:
    """Pairs of equally numbered look-alike trade and reversal, against all reversals."""
    numbered = _numbered_reversals(applied)
    return numbered.agg(
        F.coalesce(F.sum(F.when(F.col("_is_rev"), F.col("_n_trade"))), F.lit(0)).cast("bigint").alias("n_matched"),
        F.count_if(F.col("_is_rev")).alias("n_reversals"),
    ).withColumn("match_rate", F.try_divide(F.col("n_matched"), F.col("n_reversals")).cast("double"))


def _interdealer_frame(dealer_rows: DataFrame) -> DataFrame:
    """Flags each dealer row whose terms occur among dealer sells."""
    has_sell = F.max(F.col("rpt_side_cd") == "S").over(Window.partitionBy(*INTERDEALER_TERMS))
    return dealer_rows.withColumn("_sell_exists", has_sell)


def dedup_interdealer(stacked: DataFrame) -> DataFrame:
    """Drop dealer buys whose terms match any dealer sell; keep all sells and non-dealer rows.

    Both dealers report an interdealer trade. One window on (bond, volume, price, date) marks the
    buys to drop; dealer rows with another side vanish. Other trades never enter the window.
    """
    dealer = F.col("cntra_mp_id") == "D"
    side = F.col("rpt_side_cd")
    keep = (side == "S") | ((side == "B") & ~F.col("_sell_exists"))
    dealers = _interdealer_frame(stacked.filter(dealer)).filter(keep).drop("_sell_exists")
    return stacked.filter(~dealer).unionByName(dealers)


def interdealer_removed(stacked: DataFrame) -> DataFrame:
    """The rows interdealer deduplication drops, with the reason."""
    side = F.col("rpt_side_cd")
    reason = (
        F.when((side == "B") & F.col("_sell_exists"), "matched_buy")
        .when(~side.isin("B", "S"), "other_side")
    )
    return (
        _interdealer_frame(stacked.filter(F.col("cntra_mp_id") == "D"))
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("_sell_exists")
    )


def interdealer_terms(stacked: DataFrame) -> DataFrame:
    """Distinct (bond, volume, price, date) found among both dealer buys and dealer sells."""
    dealer = F.col("cntra_mp_id") == "D"
    side = F.col("rpt_side_cd")
    return (
        stacked.filter(dealer & side.isin("B", "S"))
        .groupBy(*INTERDEALER_TERMS)
        .agg(F.max(side == "B").alias("_b"), F.max(side == "S").alias("_s"))
        .filter(F.col("_b") & F.col("_s"))
        .select(*INTERDEALER_TERMS)
    )


def chain_roots(reports: DataFrame, checkpoint, cutover: dt.date = CUTOVER) -> DataFrame:
    """Follow each correction back through earlier corrections to the message it finally replaces.

    Links are the distinct (bond, number, amended number) of pre-cutover corrections, whatever
    their execution time. A number that heads two different links is ambiguous, and a walk that
    meets one, or comes back to a number, gives NULL root and depth. The walk uses pointer
    jumping: each round replaces every open pointer by its target's pointer, doubling the
    distance covered, so a chain of length L needs about log2(L) rounds of one join each. A walk
    longer than the bond's number of links must have looped. ``checkpoint`` cuts the lineage
    after each round (``DataFrame.checkpoint`` on the shared folder).
    """
    w = _pre(reports, cutover).filter(F.col("trc_st") == "W")
    links = w.select("cusip_id", "msg_seq_nb", "orig_msg_seq_nb").distinct()
    heads = links.groupBy("cusip_id", "msg_seq_nb").agg(
        F.count(F.lit(1)).alias("_n_targets"), F.max("orig_msg_seq_nb").alias("_target")
    )
    n_links = links.groupBy("cusip_id").agg(F.count(F.lit(1)).alias("_n_links"))
    head_keys = heads.select(
        "cusip_id", F.col("msg_seq_nb").alias("_target"), (F.col("_n_targets") > 1).alias("_ambiguous")
    )
    state = (
        heads.join(head_keys, ["cusip_id", "_target"], "left")
        .join(n_links, "cusip_id")
        .select(
            "cusip_id", "msg_seq_nb", "_target", "_n_links",
            F.lit(1).alias("_depth"),
            F.when(F.col("_n_targets") > 1, "null")
            .when(F.col("_ambiguous"), "null")
            .when(F.col("_ambiguous").isNull(), "done")
            .otherwise("open")
            .alias("_status"),
        )
    )
    state = checkpoint(state)
    while state.filter(F.col("_status") == "open").limit(1).count() > 0:
        nxt = state.select(
            "cusip_id",
            F.col("msg_seq_nb").alias("_target"),
            F.col("_target").alias("_t2"),
            F.col("_depth").alias("_d2"),
            F.col("_status").alias("_s2"),
        )
        jumped = state.join(nxt, ["cusip_id", "_target"], "left")
        is_open = F.col("_status") == "open"
        depth = F.when(is_open, F.col("_depth") + F.col("_d2")).otherwise(F.col("_depth"))
        status = (
            F.when(~is_open, F.col("_status"))
            .when(F.col("_s2") == "null", "null")
            .when(depth > F.col("_n_links"), "null")
            .otherwise(F.col("_s2"))
        )
        state = checkpoint(
            jumped.select(
                "cusip_id", "msg_seq_nb",
                F.when(is_open, F.col("_t2")).otherwise(F.col("_target")).alias("_target"),
                "_n_links", depth.alias("_depth"), status.alias("_status"),
            )
        )
    done = F.col("_status") == "done"
    roots = state.select(
        "cusip_id", "msg_seq_nb",
        F.when(done, F.col("_target")).alias("root_msg_seq_nb"),
        F.when(done, F.col("_depth")).cast("int").alias("depth"),
    )
    trades = _pre(reports, cutover).filter(F.col("trc_st") == "T").select(
        "cusip_id", F.col("msg_seq_nb").alias("root_msg_seq_nb"), F.lit(True).alias("_is_trade")
    ).distinct()
    return roots.join(trades, ["cusip_id", "root_msg_seq_nb"], "left").select(
        "cusip_id", "msg_seq_nb", "root_msg_seq_nb", "depth",
        F.coalesce(F.col("_is_trade"), F.lit(False)).alias("root_is_trade"),
    )
