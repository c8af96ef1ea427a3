"""Market measures against plain loops over rows that the tests make up."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from bondtape.operators import market
from bondtape.operators.outcomes import report_outcomes

D = dt.date
TRADES = "era string, rec_ct_nb long, cusip_id string, trd_exctn_dt date, trd_exctn_tm int, rpt_side_cd string, rptg_party_id string, cntra_party_id string, rptd_pr double, entrd_vol_qt double"


def made_up_trades(n, seed):
    """Trades with equal seconds, missing times and volumes, non-dealers and repeated rows."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["pre", "post"]), k, rng.choice(["B1", "B1", "B2"]), D(2012, rng.randint(1, 3), rng.randint(1, 5)), rng.choice([None, 1, 2, 3, 4]),
            rng.choice("BSBSX"), rng.choice(["D1", "D2", "D3", "", "C"]), rng.choice(["D1", "D4", "C", "C", "A", None]),
            float(rng.randint(90, 110)), rng.choice([None, 0.0, 0.1, 5.0, 20.0, 35.0]),
        )
        for k in range(n)
    ]
    return rows + rows[: n // 10]


def test_customer_costs(spark):
    rows = made_up_trades(400, 1)
    dealer = lambda party: party not in (None, "", "C", "A")
    expected = []
    for era, k, bond, day, second, side, one, two, price, volume in rows:
        if two != "C" or side not in "BS" or not dealer(one):
            continue
        prices = defaultdict(list)
        for r in rows:
            if r[2] == bond and dealer(r[6]) and dealer(r[7]) and None not in (r[4], second) and (r[3], r[4]) < (day, second):
                prices[r[3], r[4]].append(r[8])
        last = max(prices, default=(None, None))
        mark = np.mean(prices[last]) if prices else None
        cost = None if mark is None else round((price / mark - 1) * (1 if side == "S" else -1), 9)
        expected.append((k, *last, cost))
    got = market.customer_costs(spark.createDataFrame(rows, TRADES)).select("rec_ct_nb", "benchmark_dt", "benchmark_tm", "cost").collect()
    assert sorted(((*r[:3], r.cost if r.cost is None else round(r.cost, 9)) for r in got), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("stretch", [market.STRETCH, 50, 7])
def test_round_trips(spark, monkeypatch, stretch):
    monkeypatch.setattr(market, "STRETCH", stretch)
    rows = made_up_trades(300, 2)
    queues = defaultdict(lambda: {"B": [], "S": []})
    for r in sorted(rows, key=lambda r: (r[3], r[4] is None, r[4] or 0, r[0] != "pre", r[1])):
        if r[5] in "BS" and r[6] not in ("", "C") and r[9]:
            queues[r[6], r[2]][r[5]].append([r[1], round(10 * r[9])])  # in tenths, so that sums are exact
    expected = Counter()
    for (dealer, bond), sides in queues.items():
        bought, sold = sides["B"], sides["S"]
        while bought and sold:
            both = min(bought[0][1], sold[0][1])
            expected[dealer, bond, bought[0][0], sold[0][0], both] += 1
            for queue in (bought, sold):
                queue[0][1] -= both
                if not queue[0][1]:
                    queue.pop(0)
    got = market.round_trips(spark.createDataFrame(rows, TRADES)).collect()
    assert Counter((r.dealer_id, r.cusip_id, r.buy_rec_ct_nb, r.sell_rec_ct_nb, round(10 * r.volume)) for r in got) == expected
    price, day = {r[1]: r[8] for r in rows}, {r[1]: r[3] for r in rows}
    for r in got:
        assert r.markup == pytest.approx(price[r.sell_rec_ct_nb] / price[r.buy_rec_ct_nb] - 1)
        assert r.holding_days == (day[r.sell_rec_ct_nb] - day[r.buy_rec_ct_nb]).days


def test_dealer_centrality_solves_its_equations(spark):
    rows = made_up_trades(200, 3)
    got = {(r.month, r.dealer_id): r for r in market.dealer_centrality(spark.createDataFrame(rows, TRADES)).collect()}
    dealers = ["D1", "D2", "D3", "D4"]
    for month in (D(2012, m, 1) for m in (1, 2, 3)):
        w = np.zeros((4, 4))
        for r in rows:
            if r[3].month == month.month and r[6] in dealers and r[7] in dealers:
                one, two = dealers.index(r[6]), dealers.index(r[7])
                w[one, two] += 1
                w[two, one] += one != two
        score = np.linalg.solve(np.eye(4) - 0.85 * w / w.sum(0), np.full(4, 0.15 / 4))
        for k, dealer in enumerate(dealers):
            found = got[month, dealer]
            assert (found.n_partners, found.n_trades) == ((w[k] > 0).sum(), w[k].sum())
            assert found.centrality == pytest.approx(score[k], rel=1e-8)


PANEL = "cusip_id string, trd_exctn_dt date, clean_price double, volume double"


def test_monthly_liquidity(spark):
    calendar = [(D(2012, 1, 1) + dt.timedelta(days=k), k % 7 not in (0, 6)) for k in range(31)]  # January starts on a Sunday
    panel = [("B", D(2012, 1, d), p, v) for d, p, v in [(2, 100.0, 1e6), (3, 110.0, 2e6), (4, 99.0, 0.0), (7, 108.9, 5e5), (9, None, None)]]
    panel += [("B", D(2012, 2, 1), 100.0, 1e6), ("E", D(2012, 1, 2), 100.0, 1.0)]
    got = market.monthly_liquidity(spark.createDataFrame(panel, PANEL), spark.createDataFrame(calendar, "cal_date date, is_trading_day boolean"))
    january, february, lone = got.orderBy("cusip_id", "month").collect()
    assert january[2:4] == (22, 4) and january.zero_days == pytest.approx(1 - 4 / 22)
    assert january.price_impact == pytest.approx((0.1 / 2 + 0.1 / 0.5) / 2)
    assert january.price_reversal == pytest.approx(-np.cov([0.1, -0.1], [-0.1, 0.1])[0, 1])
    assert february[2:] == (0, 0, None, None, None)
    assert lone[2:4] == (22, 1) and lone[5:] == (None, None)


def test_monthly_returns(spark):
    days = [(D(2012, 1, 10), 90.0), (D(2012, 1, 31), 100.0), (D(2012, 2, 1), None), (D(2012, 2, 29), 101.0), (D(2012, 4, 2), 102.0), (D(2012, 5, 2), 51.0)]
    panel = [(bond, day, price, 1.0) for bond in ("coupon", "zero", "unknown", "undated") for day, price in days]
    terms = [("coupon", 6.0, "F", D(2020, 3, 15)), ("zero", None, "Z", None), ("undated", 6.0, "F", None)]
    snapshots = spark.createDataFrame([(b, D(2011, 12, 31), *t) for b, *t in terms], "cusip_id string, snapshot_dt date, cpn_rt double, cpn_type_cd string, mtrty_dt date")
    got = {(r.cusip_id, r.month.month): r for r in market.monthly_returns(spark.createDataFrame(panel, PANEL), snapshots).collect()}
    assert len(got) == 16 and got["zero", 1].price_dt == D(2012, 1, 31) and got["zero", 1].month_price == 100
    assert [got["zero", m].total_return for m in (1, 2, 4, 5)] == [None, pytest.approx(0.01), None, pytest.approx(-0.5)]
    # From 30 January to 29 February there are 29 days of coupon; the last coupon was 135 days before.
    assert got["coupon", 2].total_return == pytest.approx((1 + 6 * 29 / 360) / (100 + 6 * 135 / 360))
    assert {got[b, m].total_return for b in ("unknown", "undated") for m in (2, 5)} == {None}


def test_each_report_has_one_outcome(spark):
    day = D(2012, 3, 1)
    kinds = [(1, "cancel", False), (2, "trade", True), (3, "trade", False), (4, "trade", False), (5, "trade", False), (5, "trade", False), (6, "trade", False)]
    reports = spark.createDataFrame([("post", k, "B", day, *rest) for k, *rest in kinds], "era string, rec_ct_nb long, cusip_id string, trd_exctn_dt date, msg_kind string, is_cancelled boolean")
    rows = lambda *records: spark.createDataFrame([("post", k, "B", day, mirror) for k, mirror in records], "era string, rec_ct_nb long, cusip_id string, trd_exctn_dt date, is_mirror int")
    left = [(5, 0), (5, 0), (6, 0), (6, 1)]
    steps = {"transactions": rows(*left), "interdealer_dedup": rows(*left[1:]), "spike_filtered": rows(*left[1:]), "price_filtered": rows((5, 0), (6, 1)), "clean": rows((6, 1))}
    got = report_outcomes(reports, rows((4, 0), (5, 0), (5, 0), (6, 0)), rows((4, 0)), steps)
    assert sorted((r.rec_ct_nb, r.is_mirror, r.outcome, r.n_rows) for r in got.collect()) == [
        (1, False, "cancel", 1), (2, False, "cancelled", 1), (3, False, "reversed", 1), (4, False, "wash", 1),
        (5, False, "ineligible", 1), (5, False, "interdealer", 1), (6, False, "median", 1), (6, True, "clean", 1),
    ]


def test_outcomes_take_a_records_bond_and_day_once(spark):
    day = D(2012, 3, 1)
    reports = spark.createDataFrame([("post", 1, "B", day, "trade", False)], "era string, rec_ct_nb long, cusip_id string, trd_exctn_dt date, msg_kind string, is_cancelled boolean")
    trades = spark.createDataFrame([("post", 1, "B", day, mirror) for mirror in (0, 1)], "era string, rec_ct_nb long, cusip_id string, trd_exctn_dt date, is_mirror int")
    later = trades.drop("cusip_id", "trd_exctn_dt")
    steps = {"transactions": trades} | {name: later for name in ("interdealer_dedup", "spike_filtered", "price_filtered", "clean")}
    got = report_outcomes(reports, later.where("is_mirror = 0"), later.limit(0), steps)
    assert sorted(map(tuple, got.collect())) == [("post", 1, mirror, "clean", "B", day, 1) for mirror in (False, True)]


def test_round_trips_look_at_each_trade_once(spark):
    """A window that runs to its end is read anew for every row, so a busy dealer's bond would take the square of its trades."""
    schema = "era string, rec_ct_nb bigint, cusip_id string, trd_exctn_dt date, trd_exctn_tm int, rptd_pr double, entrd_vol_qt double, rpt_side_cd string, rptg_party_id string"
    plan = market.round_trips(spark.createDataFrame([], schema))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
