"""Whole jobs over small tables that the tests write; all trades and bonds are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bondtape.operators import academic as acad
from bondtape.operators import enhanced as enh
from bondtape.operators import parties
from bondtape.operators.bonds import latest_terms, terms_history, with_terms_as_of
from bondtape.sources import feed
from bondtape.sources.calendar import within_settlement_lag
from test_cases import acad_post, acad_pre, enh_reports

D = dt.date


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_message_kinds(spark):
    late = {"trd_rpt_dt": D(2012, 3, 1)}
    reports = enh_reports(spark, [{}, {"trc_st": "C"}, {"trc_st": "W"}, {"cusip_id": None}, late, {**late, "trc_st": "Y"}, {**late, "trc_st": "X"}])
    assert values(enh.message_kinds(reports), "era", "msg_kind", "n_reports") == [
        ("post", "cancel", 1), ("post", "reversal", 1), ("post", "trade", 1),
        ("pre", "cancel", 1), ("pre", "correction", 1), ("pre", "no_cusip", 1), ("pre", "trade", 1),
    ]
    post = acad_post(spark, [{}, {"trd_st_cd": "R"}, {"trd_st_cd": "X"}, {"asof_cd": "R"}, {"trd_st_cd": "Y", "trd_exctn_dt": D(2012, 2, 1)}, {"asof_cd": "R", "trd_exctn_dt": None}])
    assert values(acad.post_message_kinds(post), "msg_kind", "n_reports") == [("cancel", 1), ("reversal", 1), ("reversal_of_pre", 1), ("trade", 3)]
    pre = acad_pre(spark, [{}, {"trc_st": "N"}, {"asof_cd": "R"}, {"cusip_id": ""}])
    assert values(acad.pre_message_kinds(pre), "msg_kind", "n_reports") == [("dropped", 1), ("no_cusip", 1), ("reversal", 1), ("trade", 1)]


def test_reversal_match_rates(spark):
    rows = [{"msg_seq_nb": 1}, {"msg_seq_nb": 2, "asof_cd": "R"}, {"msg_seq_nb": 3, "asof_cd": "R"}]
    assert values(enh.reversal_match_rate(enh_reports(spark, rows)), "n_matched", "n_reversals", "match_rate") == [(1, 2, 0.5)]
    pre = acad_pre(spark, [{"rec_ct_nb": 1}, {"rec_ct_nb": 2, "asof_cd": "R", "trd_rpt_tm": "160000"}, {"rec_ct_nb": 3, "asof_cd": "R", "rptd_pr": 7.0}])
    post = acad_post(spark, [])
    rate = acad.reversal_match_rate(acad.reversal_pairs(acad.matched_reports(pre, post)), acad.pre_reversal_set(pre, post))
    assert values(rate, "n_matched", "n_reversals", "match_rate") == [(1, 2, 0.5)]


def test_enhanced_interdealer_listings(spark):
    rows = [
        {"msg_seq_nb": 1, "cntra_mp_id": "D", "rpt_side_cd": "B"}, {"msg_seq_nb": 2, "cntra_mp_id": "D", "rpt_side_cd": "S"},
        {"msg_seq_nb": 3, "cntra_mp_id": "D", "rpt_side_cd": "X"}, {"msg_seq_nb": 4, "rpt_side_cd": "B"},
        {"msg_seq_nb": 5, "cntra_mp_id": "D", "rpt_side_cd": "B", "rptd_pr": 99.0},
    ]
    reports = enh_reports(spark, rows)
    assert values(enh.interdealer_removed(reports), "msg_seq_nb", "reason") == [(1, "matched_buy"), (3, "other_side")]
    assert values(enh.dedup_interdealer(reports), "msg_seq_nb") == [(2,), (4,), (5,)]
    assert values(enh.interdealer_terms(reports), "rptd_pr") == [(100.0,)]


@pytest.fixture
def transactions(spark):
    """A locked-in dealer trade with its mirror, a customer trade a day later, and a wash trade."""
    pre = acad_pre(spark, [
        {"rec_ct_nb": 1, "cntra_mp_id": "D2", "agu_trd_id": "Y", "buy_cpcty_cd": "A", "stlmnt_dt": D(2011, 11, 4)},
        {"rec_ct_nb": 2, "trd_exctn_dt": D(2011, 11, 2), "rpt_side_cd": "S", "entrd_vol_qt": 4000.0, "sell_cpcty_cd": "A", "cmsn_trd_fl": "N", "sale_cndtn2_cd": "W"},
        {"rec_ct_nb": 3, "cntra_mp_id": "D1"},
    ])
    reconciled = acad.pre_reconciled(acad.matched_reports(pre, acad_post(spark, [])))
    assert values(parties.wash_trades(reconciled), "rec_ct_nb") == [(3,)]
    return parties.with_mirrors(reconciled)


def test_transactions_keep_details_of_their_reports(transactions):
    assert values(transactions, "rec_ct_nb", "rptg_party_id", "rpt_side_cd", "buy_cpcty_cd", "stlmnt_dt", "sale_cndtn_cd") == [
        (1, "D1", "B", "A", D(2011, 11, 4), ""), (1, "D2", "S", "A", D(2011, 11, 4), ""), (2, "D1", "S", "", None, "W"),
    ]
    assert values(parties.interdealer_removed(transactions), "rec_ct_nb", "rptg_party_id", "reason") == [(1, "D2", "matched_sell")]
    assert values(parties.drop_agency_without_commission(transactions, "cntra_party_id", "cmsn_trd_fl"), "rec_ct_nb") == [(1,), (1,)]


def test_dealer_positions_run_on(transactions):
    assert values(parties.dealer_positions(transactions), "dealer_id", "trd_exctn_dt", "buy_volume", "sell_volume", "transaction_number", "position") == [
        ("D1", D(2011, 11, 1), 10000.0, 0.0, 1, 10000.0), ("D1", D(2011, 11, 2), 0.0, 4000.0, 1, 6000.0), ("D2", D(2011, 11, 1), 0.0, 10000.0, 1, -10000.0),
    ]


def test_settlement_lag(spark):
    week = [(D(2012, 3, 5) + dt.timedelta(days=n), n + 1) for n in range(5)]
    calendar = spark.createDataFrame(week, "cal_date date, trading_index int")
    monday = D(2012, 3, 5)
    trades = [(1, monday, D(2012, 3, 8), 9), (2, monday, monday, 1), (3, monday, D(2012, 3, 9), 1), (4, monday, None, 2), (5, monday, None, None), (6, D(2000, 1, 1), D(2012, 3, 8), 1)]
    kept = within_settlement_lag(spark.createDataFrame(trades, "id int, trd_exctn_dt date, stlmnt_dt date, days_to_sttl_ct int"), calendar)
    assert values(kept, "id") == [(1,), (4,)]


def test_bond_terms_as_of_the_day(spark):
    snapshots = spark.createDataFrame(
        [("B1", D(2012, 1, 31), "old", 5.0), ("B1", D(2012, 2, 29), "new", None), ("B1", D(2012, 2, 29), "new", None), ("B2", D(2012, 3, 31), "late", 1.0)],
        "cusip_id string, snapshot_dt date, issuer_nm string, cpn_rt double",
    )
    days = [("B1", D(2012, 1, 30)), ("B1", D(2012, 1, 31)), ("B1", D(2012, 2, 28)), ("B1", D(2012, 3, 1)), ("B2", D(2012, 3, 1)), ("B3", D(2012, 3, 1))]
    panel = spark.createDataFrame(days, "cusip_id string, trd_exctn_dt date")
    found = with_terms_as_of(panel, snapshots).orderBy("cusip_id", "trd_exctn_dt").select("issuer_nm", "cpn_rt").collect()
    assert list(map(tuple, found)) == [(None, None), ("old", 5.0), ("old", 5.0), ("new", None), (None, None), (None, None)]
    assert values(latest_terms(snapshots), "cusip_id", "issuer_nm", "cpn_rt") == [("B1", "new", None), ("B2", "late", 1.0)]


def test_terms_history_lists_the_snapshots(spark):
    rng, days = random.Random(3), [D(2012, m, 28) for m in range(1, 11)]
    rows = [(f"B{b}", day, rng.choice(["Name", "Name ", "NAME", None]), rng.choice([5.0, None])) for b in range(12) for day in days if rng.random() < 0.8]
    rows += [("C", day, "same", None) for day in days if day.month != 4] + rows[:7]
    snapshots = spark.createDataFrame(rows, "cusip_id string, snapshot_dt date, issuer_nm string, cpn_rt double")
    spans = [tuple(r) for r in terms_history(snapshots).collect()]
    inside = lambda span: [day for day in days if span[1] <= day <= span[2]]
    assert sorted(((s[0], day, *s[4:]) for s in spans for day in inside(s)), key=str) == sorted(set(rows), key=str)
    assert all(s[3] == len(inside(s)) for s in spans)
    # No interval could be longer: the next snapshot day has other terms or none.
    following = {(s[0], day, *s[4:]) for s in spans for day in days[days.index(s[2]) + 1 :][:1]}
    assert not following & set(rows)
    assert sorted(s[1:4] for s in spans if s[0] == "C") == [(days[0], days[2], 3), (days[4], days[9], 6)]


def test_delivery_lines_load_or_are_quarantined(spark):
    name = "a/2012/0044-CORP-academic-data-2012-01-{}.txt".format
    lines = [
        (name("03"), 0, "CUSIP_ID|REC_CT_NB|RPTD_PR\r"), (name("03"), 1, "00123|7|99.5\r"), (name("03"), 2, "00123|7"), (name("03"), 3, ""),
        (name("04"), 0, "REC_CT_NB|CUSIP_ID"), (name("04"), 1, "8|0A"), (name("05"), 1, "9|without a header"), ("notes-2012-01-03.txt", 1, "x|y"),
    ]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert values(feed.load_pre(table), "cusip_id", "rec_ct_nb", "rptd_pr") == [("00123", 7, 99.5), ("0A", 8, None)]
    assert values(feed.quarantined_lines(table), "file_name", "line_no", "n_fields", "n_header_fields") == [(name("03"), 2, 2, 3), (name("05"), 1, 2, 0)]
    assert values(feed.dated_files(table), F.day("file_date"), "era", "n_lines") == [(3, "pre", 4), (4, "pre", 2), (5, "pre", 1)]
    assert ("pre", "rptd_pr", 1, 3) in values(feed.schema_drift(table), "era", "column_name", "n_files", "era_files")
