"""Hand-traced cases for each reconciliation, party and price step, on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bondtape.operators import academic as acad
from bondtape.operators import enhanced as enh
from bondtape.operators import parties, prices
from bondtape.operators.daily import daily_vwap
from bondtape.sources.calendar import day_offsets, trading_calendar
from bondtape.sources.tables import (
    ACADEMIC_POST_SCHEMA,
    ACADEMIC_PRE_SCHEMA,
    ENHANCED_SCHEMA,
    academic_post_reports_from,
    academic_pre_reports_from,
    typed_reports,
)

D = dt.date


def _frame(spark, schema, rows, defaults):
    full = [{**defaults, **r} for r in rows]
    ddl = ", ".join(f"{k} {v}" for k, v in schema.items())
    return spark.createDataFrame([tuple(r.get(k) for k in schema) for r in full], ddl)


ENH_DEFAULTS = {
    "cusip_id": "B00000001", "bond_sym_id": "SYM", "trd_exctn_dt": D(2011, 10, 3), "trd_exctn_tm": "100000",
    "trd_rpt_dt": D(2011, 10, 3), "trd_rpt_tm": "100500", "trc_st": "T", "asof_cd": "", "rptd_pr": 100.0,
    "entrd_vol_qt": 10000.0, "rpt_side_cd": "B", "cntra_mp_id": "C", "wis_fl": "N", "spcl_trd_fl": "",
    "trdg_mkt_cd": "S1",
}


def enh_reports(spark, rows):
    raw = _frame(spark, ENHANCED_SCHEMA, rows, ENH_DEFAULTS)
    return typed_reports(raw, ENHANCED_SCHEMA, ("trd_exctn_tm", "trd_rpt_tm"))


def nums(df, col="msg_seq_nb"):
    return sorted(r[0] for r in df.select(col).collect())


POST = {"trd_rpt_dt": D(2012, 3, 1), "trd_exctn_dt": D(2012, 3, 1)}


def test_post_cancel_must_match_all_terms(spark):
    rows = [{**POST, "msg_seq_nb": 10}, {**POST, "msg_seq_nb": 10, "trc_st": "X", "rptd_pr": 99.0}]
    assert nums(enh.post_reconciled(enh_reports(spark, rows))) == [10]


def test_post_cancel_matches_missing_volume(spark):
    rows = [{**POST, "msg_seq_nb": 10, "entrd_vol_qt": None}, {**POST, "msg_seq_nb": 10, "trc_st": "X", "entrd_vol_qt": None}]
    assert nums(enh.post_reconciled(enh_reports(spark, rows))) == []


def test_post_reversal_matches_its_own_number(spark):
    rows = [{**POST, "msg_seq_nb": 10}, {**POST, "msg_seq_nb": 11, "orig_msg_seq_nb": 10, "trc_st": "Y"}]
    assert nums(enh.post_reconciled(enh_reports(spark, rows))) == [10]


def test_pre_cancel_reported_next_day_does_not_apply(spark):
    rows = [
        {"msg_seq_nb": 10},
        {"msg_seq_nb": 11, "orig_msg_seq_nb": 10, "trc_st": "C", "trd_rpt_dt": D(2011, 10, 4)},
    ]
    reports = enh_reports(spark, rows)
    assert nums(enh.pre_cancelled(reports)) == [10]
    reasons = [r["reason"] for r in enh.unmatched_cancels(reports).collect()]
    assert reasons == ["terms_differ"]


def _applied(spark, rows, **kw):
    return enh.apply_corrections(enh_reports(spark, rows), **kw)


def W(n, orig, **kw):
    return {"msg_seq_nb": n, "orig_msg_seq_nb": orig, "trc_st": "W", **kw}


def test_single_correction_replaces_trade(spark):
    assert nums(_applied(spark, [{"msg_seq_nb": 10}, W(11, 10)])) == [11]


def test_chain_resolves_to_last_and_first(spark):
    out = _applied(spark, [{"msg_seq_nb": 10}, W(11, 10), W(12, 11)]).collect()
    assert [(r["msg_seq_nb"], r["orig_msg_seq_nb"]) for r in out] == [(12, 10)]


def test_two_chains_at_one_time(spark):
    rows = [{"msg_seq_nb": 10}, {"msg_seq_nb": 20}, W(11, 10), W(21, 20)]
    assert nums(_applied(spark, rows)) == [10, 20]
    assert nums(_applied(spark, rows, multi_pair=True)) == [11, 21]


def test_fork_stays_unresolved(spark):
    assert nums(_applied(spark, [{"msg_seq_nb": 10}, W(11, 10), W(12, 10)])) == [10]


def test_corrections_keep_one_of_equal_trades_without_a_shuffle(spark, tmp_path, capsys):
    rows = [
        {"msg_seq_nb": 1}, {"msg_seq_nb": 1}, {"msg_seq_nb": 1, "rpt_side_cd": "S"},
        {"msg_seq_nb": 2, "entrd_vol_qt": None}, {"msg_seq_nb": 2, "entrd_vol_qt": None},
        {"msg_seq_nb": 3}, {"msg_seq_nb": 3}, {"msg_seq_nb": 4, "orig_msg_seq_nb": 3, "trc_st": "W", "rptd_pr": 101.0},
    ]
    reports = enh_reports(spark, rows)
    resolved = enh.resolve_corrections(reports)
    resolved.write.parquet(f"{tmp_path}/resolved")
    enh.live_trades(reports, resolved).write.parquet(f"{tmp_path}/live")
    live = spark.read.parquet(f"{tmp_path}/live")
    assert nums(live) == [1, 1, 1, 2, 2, 3, 3]
    applied = enh.corrected(live, spark.read.parquet(f"{tmp_path}/resolved"))
    assert nums(applied) == [1, 1, 2, 4]
    capsys.readouterr()
    applied.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_orphan_correction_is_kept_or_dropped(spark):
    assert nums(_applied(spark, [W(31, 30)])) == [31]
    assert nums(_applied(spark, [W(31, 30, trd_exctn_tm="110000"), {"msg_seq_nb": 10}, W(11, 10)], keep_orphans=False)) == [11]


def test_chain_with_new_execution_time_keeps_both(spark):
    rows = [{"msg_seq_nb": 10}, W(11, 10), W(12, 11, trd_exctn_tm="110000")]
    assert nums(_applied(spark, rows)) == [11, 12]


def test_chain_roots(spark):
    rows = [{"msg_seq_nb": 10}, W(11, 10), W(12, 11), W(13, 12), W(40, 41), W(41, 40), W(50, 51), W(50, 52)]
    out = {r["msg_seq_nb"]: (r["root_msg_seq_nb"], r["depth"], r["root_is_trade"])
           for r in enh.chain_roots(enh_reports(spark, rows), lambda df: df.checkpoint()).collect()}
    assert out[11] == (10, 1, True)
    assert out[13] == (10, 3, True)
    assert out[40] == (None, None, False)
    assert out[50] == (None, None, False)


def test_trades_with_any_as_of_code_but_two_stay(spark):
    rows = [{"msg_seq_nb": n, "asof_cd": code} for n, code in enumerate(["", "A", "L", None, "X", "D"])]
    assert nums(enh.remove_pre_reversals(enh_reports(spark, rows))) == [0, 1, 2, 3]


def test_pre_reversal_removes_earliest_lookalike(spark):
    rows = [
        {"msg_seq_nb": 1, "trd_exctn_tm": "100000"},
        {"msg_seq_nb": 2, "trd_exctn_tm": "110000"},
        {"msg_seq_nb": 3, "trd_exctn_tm": "120000", "asof_cd": "R"},
        {"msg_seq_nb": 4, "trd_exctn_tm": "090000", "asof_cd": "D"},
    ]
    reports = enh_reports(spark, rows)
    assert nums(enh.remove_pre_reversals(reports)) == [2]


def test_enhanced_interdealer_one_sell_removes_all_buys(spark):
    rows = [
        {"msg_seq_nb": 1, "cntra_mp_id": "D", "rpt_side_cd": "B"},
        {"msg_seq_nb": 2, "cntra_mp_id": "D", "rpt_side_cd": "B"},
        {"msg_seq_nb": 3, "cntra_mp_id": "D", "rpt_side_cd": "S"},
    ]
    assert nums(enh.dedup_interdealer(enh_reports(spark, rows))) == [3]


# ---------------------------------------------------------------- Academic

PRE_DEFAULTS = {
    "cusip_id": "B00000001", "bond_sym_id": "SYM", "trd_exctn_dt": D(2011, 11, 1), "exctn_tm": "100000",
    "trd_rpt_dt": D(2011, 11, 1), "trd_rpt_tm": "100500", "trc_st": "T", "asof_cd": "", "rptd_pr": 100.0,
    "entrd_vol_qt": 10000.0, "rpt_side_cd": "B", "rptg_mkt_mp_id": "D1", "cntra_mp_id": "C",
}


def acad_pre(spark, rows):
    return academic_pre_reports_from(_frame(spark, ACADEMIC_PRE_SCHEMA, rows, PRE_DEFAULTS))


def acad_post(spark, rows):
    defaults = {"cusip_id": "B00000001", "trd_exctn_dt": D(2012, 3, 1), "trd_rpt_dt": D(2012, 3, 1),
                "exctn_tm": "100000", "trd_rpt_tm": "100000", "trd_st_cd": "T", "asof_cd": "",
                "systm_cntrl_nb": 1, "rptg_party_id": "D1", "cntra_party_id": "C", "rptd_pr": 100.0,
                "entrd_vol_qt": 10000.0, "rpt_side_cd": "B"}
    return academic_post_reports_from(_frame(spark, ACADEMIC_POST_SCHEMA, rows, defaults))


def test_academic_control_number_cancel_and_reversal(spark):
    post = acad_post(spark, [
        {"rec_ct_nb": 1, "systm_cntrl_nb": 1}, {"rec_ct_nb": 2, "systm_cntrl_nb": 2},
        {"rec_ct_nb": 3, "systm_cntrl_nb": 3}, {"rec_ct_nb": 4, "systm_cntrl_nb": 1, "trd_st_cd": "X"},
        {"rec_ct_nb": 5, "systm_cntrl_nb": 3, "trd_st_cd": "Y"},
    ])
    assert nums(acad.post_reconciled(post), "rec_ct_nb") == [2]


def test_late_reversal_removes_pre_cutover_trade(spark):
    pre = acad_pre(spark, [{"rec_ct_nb": 1, "trd_exctn_dt": D(2012, 2, 1), "trd_rpt_dt": D(2012, 2, 1)}])
    post = acad_post(spark, [{"rec_ct_nb": 9, "trd_exctn_dt": D(2012, 2, 1), "trd_rpt_dt": D(2012, 2, 8),
                              "trd_st_cd": "Y", "exctn_tm": "100000"}])
    assert acad.pre_reconciled(acad.matched_reports(pre, post)).count() == 0


def test_reversal_removes_earlier_lookalike_only_if_reported_later(spark):
    pre = acad_pre(spark, [
        {"rec_ct_nb": 1, "trd_rpt_tm": "100500"},
        {"rec_ct_nb": 2, "trd_rpt_tm": "120000"},
        {"rec_ct_nb": 3, "trd_rpt_tm": "130000", "asof_cd": "R"},
    ])
    post = acad_post(spark, [])
    assert nums(acad.pre_reconciled(acad.matched_reports(pre, post)), "rec_ct_nb") == [2]
    early = acad_pre(spark, [{"rec_ct_nb": 1, "trd_rpt_tm": "120000"}, {"rec_ct_nb": 3, "trd_rpt_tm": "090000", "asof_cd": "R"}])
    assert nums(acad.pre_reconciled(acad.matched_reports(early, post)), "rec_ct_nb") == [1]
    assert [r["reason"] for r in acad.unmatched_reversals(acad.matched_reports(early, post)).collect()] == ["reported_before"]


def test_reversal_ignores_dealer_unless_asked(spark):
    pre = acad_pre(spark, [
        {"rec_ct_nb": 1, "rptg_mkt_mp_id": "D1"},
        {"rec_ct_nb": 2, "rptg_mkt_mp_id": "D2"},
        {"rec_ct_nb": 3, "rptg_mkt_mp_id": "D1", "asof_cd": "R", "trd_rpt_tm": "150000"},
    ])
    post = acad_post(spark, [])
    assert nums(acad.pre_reconciled(acad.matched_reports(pre, post)), "rec_ct_nb") == []
    assert nums(acad.pre_reconciled(acad.matched_reports(pre, post, match_dealer=True)), "rec_ct_nb") == [2]


def _tx(spark, rows):
    pre = acad_pre(spark, rows)
    return parties.with_mirrors(acad.pre_reconciled(acad.matched_reports(pre, acad_post(spark, []))))


def test_give_up_to_counterparty_is_a_wash_trade(spark):
    assert _tx(spark, [{"rec_ct_nb": 1, "cntra_mp_id": "D2", "rptg_side_gvp_mp_id": "D2"}]).count() == 0


def test_locked_in_sell_gets_buy_side_and_dedup_keeps_it(spark):
    tx = _tx(spark, [{"rec_ct_nb": 1, "rpt_side_cd": "S", "cntra_mp_id": "D2", "agu_trd_id": "Y"}])
    assert tx.count() == 2
    kept = parties.dedup_interdealer(tx).collect()
    assert [(r["rptg_party_id"], r["rpt_side_cd"]) for r in kept] == [("D2", "B")]


def test_locked_in_customer_trade_keeps_both(spark):
    tx = _tx(spark, [{"rec_ct_nb": 1, "rpt_side_cd": "S", "cntra_mp_id": "C", "agu_trd_id": "Y"}])
    assert parties.dedup_interdealer(tx).count() == 2


def test_interdealer_one_to_one(spark):
    two_buys = _tx(spark, [
        {"rec_ct_nb": 1, "rptg_mkt_mp_id": "D1", "cntra_mp_id": "D2", "rpt_side_cd": "B"},
        {"rec_ct_nb": 2, "rptg_mkt_mp_id": "D1", "cntra_mp_id": "D2", "rpt_side_cd": "B"},
        {"rec_ct_nb": 3, "rptg_mkt_mp_id": "D2", "cntra_mp_id": "D1", "rpt_side_cd": "S"},
    ])
    assert nums(parties.dedup_interdealer(two_buys), "rec_ct_nb") == [1, 2]
    two_sells = _tx(spark, [
        {"rec_ct_nb": 1, "rptg_mkt_mp_id": "D1", "cntra_mp_id": "D2", "rpt_side_cd": "B"},
        {"rec_ct_nb": 2, "rptg_mkt_mp_id": "D2", "cntra_mp_id": "D1", "rpt_side_cd": "S", "exctn_tm": "100000"},
        {"rec_ct_nb": 3, "rptg_mkt_mp_id": "D2", "cntra_mp_id": "D1", "rpt_side_cd": "S", "exctn_tm": "110000"},
    ])
    assert nums(parties.dedup_interdealer(two_sells), "rec_ct_nb") == [1, 3]


# ---------------------------------------------------------------- prices


def _series(spark, prices_by_day):
    rows, n = [], 0
    for day, ps in prices_by_day:
        for p in ps:
            n += 1
            rows.append(("B1", day, 36000 + n, None if p is None else float(p), n))
    return spark.createDataFrame(rows, "cusip_id string, trd_exctn_dt date, trd_exctn_tm int, rptd_pr double, msg_seq_nb bigint")


def _kept_prices(df):
    kept = prices.drop_price_spikes(df, [F.col("msg_seq_nb")])
    return [r[0] for r in kept.orderBy("msg_seq_nb").select("rptd_pr").collect()]


@pytest.mark.parametrize(
    "series,expected",
    [
        ([100, 150, 100], [100, 100]),
        ([100, 150, 150], [100, 150, 150]),
        ([100, 150, 100, 150, 100], [100, 100]),
        ([100, 0, 100], [100, 0, 100]),
    ],
)
def test_spike_filter_within_and_across_days(spark, series, expected):
    one_day = _series(spark, [(D(2012, 2, 6), series)])
    assert _kept_prices(one_day) == expected
    per_day = _series(spark, [(D(2012, 2, 6) + dt.timedelta(days=i), [p]) for i, p in enumerate(series)])
    assert _kept_prices(per_day) == expected


def test_price_changes_match_a_plain_sequence(spark):
    # Made-up prices over days with one to four trades, NULL and zero prices included.
    rng = random.Random(7)
    days = []
    for i in range(40):
        ps = [rng.choice([None, 0.0, 99.0, 100.0, 101.5, 120.0, 130.0]) for _ in range(rng.randint(1, 4))]
        days.append((D(2012, 1, 2) + dt.timedelta(days=i), ps))
    df = _series(spark, days)
    got = prices.price_changes(df, [F.col("msg_seq_nb")]).orderBy("msg_seq_nb").collect()
    seq = [p for _, ps in days for p in ps]

    def change(a, b):
        return None if a is None or b is None or b == 0 else a / b - 1

    for i, row in enumerate(got):
        p1 = seq[i - 1] if i >= 1 else None
        p2 = seq[i - 2] if i >= 2 else None
        nx = seq[i + 1] if i + 1 < len(seq) else None
        assert row["price_change"] == change(seq[i], p1)
        assert row["price_change_lag"] == (change(p1, p2) if i >= 1 else None)
        assert row["price_change_lead"] == (change(nx, seq[i]) if nx is not None or i + 1 < len(seq) else None)


def test_daily_band_drops_only_far_price(spark, data_dir):
    df = _series(spark, [(D(2012, 2, 6), [90, 100, 100, 100, 110])])
    cal = trading_calendar(spark, f"{data_dir}/sf0.001")
    kept = prices.drop_median_outliers(df, cal)
    assert sorted(r[0] for r in kept.select("rptd_pr").collect()) == [90, 100, 100, 100]


def test_nine_day_median_spans_trading_days(spark, data_dir):
    df = _series(spark, [(D(2012, 2, 6), [100, 100, 100]), (D(2012, 2, 10), [130]), (D(2012, 2, 13), [130])])
    cal = trading_calendar(spark, f"{data_dir}/sf0.001")
    med = prices.rolling_medians(prices.price_histogram(df), cal)
    got = {r["trd_exctn_dt"]: r["median_9"] for r in med.collect()}
    assert got == {D(2012, 2, 6): 100, D(2012, 2, 10): 100, D(2012, 2, 13): 130}
    kept = prices.drop_median_outliers(df, cal)
    assert D(2012, 2, 10) not in {r[0] for r in kept.select("trd_exctn_dt").collect()}
    approx = {r["trd_exctn_dt"]: r["median_9"] for r in prices.approx_rolling_medians(df, cal).collect()}
    assert approx == got


def test_trading_day_offsets(spark, data_dir):
    off = {r["cal_date"]: (r["prev_4"], r["next_4"]) for r in day_offsets(trading_calendar(spark, f"{data_dir}/sf0.001")).collect()}
    assert off[D(2012, 2, 15)] == (D(2012, 2, 9), D(2012, 2, 22))
    assert off[D(2012, 2, 11)] == (D(2012, 2, 7), D(2012, 2, 16))


def test_vwap_and_missing_volume(spark):
    rows = [("B1", D(2012, 2, 6), 100.0, 10000.0), ("B1", D(2012, 2, 6), 102.0, 30000.0)]
    schema = "cusip_id string, trd_exctn_dt date, rptd_pr double, entrd_vol_qt double"
    r = daily_vwap(spark.createDataFrame(rows, schema)).first()
    assert (r["clean_price"], r["volume"], r["transaction_number"]) == (101.5, 40000.0, 2)
    r = daily_vwap(spark.createDataFrame(rows + [("B1", D(2012, 2, 6), 101.0, None)], schema)).first()
    assert (r["clean_price"], r["volume"], r["transaction_number"]) == (None, None, 3)


def _shuffled_rows(plan) -> int:
    """Rows written by the exchanges of an executed plan."""
    own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.metrics().contains("shuffleRecordsWritten") else 0
    return own + sum(_shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_nine_day_median_shuffles_no_copies_of_prices(spark, data_dir):
    cal = trading_calendar(spark, data_dir + "/sf0.001").filter("cal_date BETWEEN '2011-01-01' AND '2011-05-15'").localCheckpoint()
    open_days = [r[0] for r in cal.filter("is_trading_day AND cal_date >= '2011-02-01'").orderBy("cal_date").limit(40).collect()]
    rows = [("B1", day, 100.0 + n * 7 % 20, 1 + n % 3) for day in open_days for n in range(20)]
    hist = spark.createDataFrame(rows, "cusip_id string, trd_exctn_dt date, rptd_pr double, _cnt bigint").localCheckpoint()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        medians = prices.rolling_medians(hist, cal)
        got = {r["trd_exctn_dt"]: (r["median_9"], r["n_prices"]) for r in medians.collect()}
        assert _shuffled_rows(medians._jdf.queryExecution().executedPlan()) < 3 * len(rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for i, day in enumerate(open_days):
        near = sorted(p for _, d, p, n in rows if d in open_days[max(0, i - 4) : i + 5] for _ in range(n))
        assert got[day] == ((near[(len(near) - 1) // 2] + near[len(near) // 2]) / 2, len(near))
