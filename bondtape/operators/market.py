"""Measures of the bond market that start from clean trades and daily prices.

Monthly returns and illiquidity of bonds, what customers pay above interdealer prices, how dealers pass
bonds on, and how central each dealer is. One bond can hold a large share of all trades, so windows over
trades cover a bond's day or a stretch of par; only rows of days or stretches are carried on from there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondtape.operators.bonds import with_terms_as_of
from bondtape.operators.daily import with_daily_returns
from bondtape.operators.parties import NON_DEALER

PAR = "decimal(28,6)"  # sums of par are exact, so neighbouring trades meet without gaps
STRETCH = 1_000_000_000  # par that one window of matched purchases and sales covers


def is_dealer(party: str) -> Column:
    return ~F.coalesce(F.col(party), F.lit("")).isin("", *NON_DEALER)


def _month(day: str) -> Column:
    return F.trunc(day, "month").alias("month")


def monthly_liquidity(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per bond and month: share of trading days without trades, price impact of volume, price reversal.

    The impact is the mean size of a day's return per million of par. The reversal is minus the covariance
    of each return with the bond's next one, over neighbours within the month; it takes two such pairs.
    """
    by_bond = Window.partitionBy("cusip_id").orderBy("trd_exctn_dt")
    days = with_daily_returns(panel).select("*", _month("trd_exctn_dt"))
    following = F.when(F.lead("month").over(by_bond) == F.col("month"), F.lead("daily_return").over(by_bond))
    days = days.withColumn("_next", following).join(
        calendar.select(F.col("cal_date").alias("trd_exctn_dt"), "is_trading_day"), "trd_exctn_dt", "left"
    )
    pair = F.col("daily_return").isNotNull() & F.col("_next").isNotNull()
    months = days.groupBy("cusip_id", "month").agg(
        F.count_if("is_trading_day").cast("int").alias("days_traded"),
        F.avg(F.when(F.col("volume") > 0, F.abs("daily_return") / (F.col("volume") / 1e6))).alias("price_impact"),
        F.when(F.count_if(pair) > 1, -F.covar_samp("daily_return", "_next")).alias("price_reversal"),
    )
    open_days = calendar.groupBy(_month("cal_date")).agg(F.count_if("is_trading_day").cast("int").alias("_open"))
    trading_days = F.coalesce("_open", F.lit(0))
    return months.join(open_days, "month", "left").select(
        "cusip_id", "month", trading_days.alias("trading_days"), "days_traded",
        F.when(trading_days > 0, 1 - F.col("days_traded") / trading_days).alias("zero_days"), "price_impact", "price_reversal",
    )


def _day_360(day: str) -> Column:
    """A date's number when every month has 30 days."""
    return 360 * F.year(day) + 30 * F.month(day) + F.least(F.dayofmonth(day), F.lit(30))


def monthly_returns(panel: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per bond and month with a price: its last price, and the return since the month before.

    The return counts the coupon earned between the two days, on the price with accrued interest. Coupons are
    half-yearly, back from maturity. It is NULL without a price in the month before or without known terms.
    """
    priced = panel.filter("clean_price IS NOT NULL").groupBy("cusip_id", _month("trd_exctn_dt")).agg(
        F.max("trd_exctn_dt").alias("trd_exctn_dt"), F.max_by("clean_price", "trd_exctn_dt").alias("month_price")
    )
    by_bond = Window.partitionBy("cusip_id").orderBy("month")
    before = F.when(F.lag("month").over(by_bond) == F.add_months("month", -1), F.lag(F.struct("month_price", "trd_exctn_dt")).over(by_bond))
    rows = with_terms_as_of(priced.withColumn("_before", before), snapshots.select("cusip_id", "snapshot_dt", "cpn_rt", "cpn_type_cd", "mtrty_dt"))
    coupon = F.when(F.col("cpn_type_cd") == "Z", 0.0).otherwise(F.col("cpn_rt"))
    rows = rows.withColumns({"_coupon": coupon, "_day": F.col("_before.trd_exctn_dt"), "_price": F.col("_before.month_price")})
    accrued = F.when(F.col("_coupon") == 0, 0.0).otherwise(F.col("_coupon") * F.pmod(_day_360("_day") - _day_360("mtrty_dt"), F.lit(180)) / 360)
    earned = F.col("_coupon") * (_day_360("trd_exctn_dt") - _day_360("_day")) / 360
    gain = F.col("month_price") - F.col("_price") + earned
    return rows.select(
        "cusip_id", "month", F.col("trd_exctn_dt").alias("price_dt"), "month_price", F.try_divide(gain, F.col("_price") + accrued).alias("total_return")
    )


def customer_costs(trades: DataFrame) -> DataFrame:
    """Each customer trade with the bond's last interdealer price before it, and what the customer paid above it.

    The interdealer price is the mean of the latest second with such trades that lies strictly before the
    customer's. Each day looks at its own trades; a row per bond and day carries the last price on.
    """
    bond_day = ["cusip_id", "trd_exctn_dt"]
    customer = (F.col("cntra_party_id") == "C") & F.col("rpt_side_cd").isin("B", "S") & is_dealer("rptg_party_id")
    between = is_dealer("rptg_party_id") & is_dealer("cntra_party_id") & F.col("trd_exctn_tm").isNotNull()
    seconds = trades.filter(between).groupBy(*bond_day, "trd_exctn_tm").agg(F.avg("rptd_pr").alias("_price"))
    mark = F.struct(F.col("trd_exctn_dt").alias("day"), F.col("trd_exctn_tm").alias("second"), F.col("_price").alias("price"))
    seconds = seconds.select(*bond_day, "trd_exctn_tm", mark.alias("_mark"))
    customers = trades.filter(customer).select(
        "era", "rec_ct_nb", *bond_day, "trd_exctn_tm", "rpt_side_cd", "rptg_party_id", "rptd_pr", "entrd_vol_qt", F.lit(True).alias("_asks")
    )
    # Ordered by the second, so a range that ends one before leaves the trade's own second out.
    earlier = Window.partitionBy(*bond_day).orderBy("trd_exctn_tm").rangeBetween(Window.unboundedPreceding, -1)
    same_day = customers.unionByName(seconds, allowMissingColumns=True).withColumn("_mark", F.last("_mark", ignorenulls=True).over(earlier)).filter("_asks")
    last_marks = seconds.groupBy(*bond_day).agg(F.max("_mark").alias("_last"))
    days = customers.select(*bond_day).distinct().join(last_marks, bond_day, "full")
    before = Window.partitionBy("cusip_id").orderBy("trd_exctn_dt").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*bond_day, F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    found = same_day.join(days, bond_day, "left").withColumn("_mark", F.when(F.col("trd_exctn_tm").isNotNull(), F.coalesce("_mark", "_carried")))
    above = F.try_divide("rptd_pr", F.col("_mark.price")) - 1
    return found.select(
        *(c for c in customers.columns if c != "_asks"), F.col("_mark.day").alias("benchmark_dt"), F.col("_mark.second").alias("benchmark_tm"),
        F.col("_mark.price").alias("benchmark_price"), F.when(F.col("rpt_side_cd") == "S", above).otherwise(-above).alias("cost"),
    )


def _with_ends(trades: DataFrame) -> DataFrame:
    """Where each trade ends in the par that its dealer has bought, or sold, of the bond so far.

    Days are summed first, so only rows of days are added up over a dealer's whole time in a bond.
    """
    queue = ["dealer_id", "cusip_id", "rpt_side_cd"]
    order = [F.col("trd_exctn_tm").asc_nulls_last(), F.col("era").desc(), F.col("rec_ct_nb")]  # pre comes before post
    in_day = Window.partitionBy(*queue, "trd_exctn_dt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*queue).orderBy("trd_exctn_dt").rowsBetween(Window.unboundedPreceding, -1)
    days = trades.groupBy(*queue, "trd_exctn_dt").agg(F.sum("_par").alias("_day_par"))
    days = days.select(*queue, "trd_exctn_dt", F.coalesce(F.sum("_day_par").over(before), F.lit(0)).cast(PAR).alias("_before"))
    ends = trades.withColumn("_end", F.sum("_par").over(in_day)).join(days, [*queue, "trd_exctn_dt"])
    return ends.withColumn("_end", (F.col("_end") + F.col("_before")).cast(PAR))


def round_trips(transactions: DataFrame) -> DataFrame:
    """Each dealer's purchases of a bond matched with its sales, first in first out.

    The n-th unit of par bought belongs to the n-th sold, whichever came first; what is left over gives no
    row. Purchases and sales are laid along the same line of par. Between two neighbouring ends lies par of
    one purchase and one sale: those that end next. The line is cut into stretches, and a row for each
    stretch tells the one before it what comes next. Volumes count to a millionth of par.
    """
    traded = transactions.withColumn("_par", F.col("entrd_vol_qt").try_cast(PAR)).filter(
        F.col("rpt_side_cd").isin("B", "S") & is_dealer("rptg_party_id") & (F.col("_par") > 0)
    )
    traded = traded.select(
        F.col("rptg_party_id").alias("dealer_id"), "cusip_id", "rpt_side_cd", "trd_exctn_dt", "trd_exctn_tm", "era", "rec_ct_nb", "rptd_pr", "_par"
    )
    report = F.struct(F.col("rec_ct_nb").alias("id"), F.col("trd_exctn_dt").alias("day"), F.col("rptd_pr").alias("price"))
    line, sides = ["dealer_id", "cusip_id"], {"_buy": "B", "_sell": "S"}
    ends = _with_ends(traded).select(
        *line, "_end", F.floor(F.col("_end") / STRETCH).alias("_stretch"),
        *(F.when(F.col("rpt_side_cd") == side, report).alias(name) for name, side in sides.items()),
    )
    stretches = ends.groupBy(*line, "_stretch").agg(
        F.max("_end").alias("_last"), *(F.min_by(name, F.when(F.col(name).isNotNull(), F.col("_end"))).alias(f"{name}_first") for name in sides)
    )
    # Windows run from the end of the line, so what comes next is what came last: one look at each row.
    along = Window.partitionBy(*line).orderBy(F.desc("_stretch"))
    later = along.rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        *line, "_stretch", F.coalesce(F.lead("_last").over(along), F.lit(0)).alias("_from"),
        *(F.last(f"{name}_first", ignorenulls=True).over(later).alias(f"{name}_later") for name in sides),
    )
    # A purchase and a sale that end together follow each other; the par between them is nothing and drops out.
    inside = Window.partitionBy(*line, "_stretch").orderBy(F.desc("_end"), F.col("_buy").isNotNull())
    onward = inside.rowsBetween(Window.unboundedPreceding, 0)
    cuts = ends.select(
        *line, "_stretch", "_end", F.lead("_end").over(inside).alias("_start"), *(F.last(name, ignorenulls=True).over(onward).alias(name) for name in sides)
    )
    cuts = cuts.join(stretches, [*line, "_stretch"]).withColumns({name: F.coalesce(name, f"{name}_later") for name in sides})
    volume = F.col("_end") - F.coalesce("_start", "_from")
    return cuts.filter((volume > 0) & F.col("_buy").isNotNull() & F.col("_sell").isNotNull()).select(
        *line, F.col("_buy.id").alias("buy_rec_ct_nb"), F.col("_sell.id").alias("sell_rec_ct_nb"), F.col("_buy.day").alias("buy_dt"),
        F.col("_sell.day").alias("sell_dt"), volume.cast("double").alias("volume"), F.col("_buy.price").alias("buy_price"),
        F.col("_sell.price").alias("sell_price"), F.datediff("_sell.day", "_buy.day").alias("holding_days"),
        (F.try_divide("_sell.price", "_buy.price") - 1).alias("markup"),
    )


def _scores(links: pd.DataFrame) -> pd.DataFrame:
    """Centrality of one month's dealers, from n_trades of each pair in both directions."""
    dealer, names = pd.factorize(links["dealer_id"])
    partner = pd.Index(names).get_indexer(links["partner_id"])
    weight = links["n_trades"].to_numpy(float)
    share = weight / np.bincount(dealer, weight)[partner]
    score, change = np.full(len(names), 1 / len(names)), 1.0
    while change > 1e-10:  # each step shrinks what is missing by 0.85
        new = 0.15 / len(names) + 0.85 * np.bincount(dealer, share * score[partner], len(names))
        score, change = new, np.abs(new / score - 1).max()
    totals = links.groupby(dealer)["n_trades"].agg(["size", "sum"])
    return pd.DataFrame({"month": links["month"].iloc[0], "dealer_id": names, "n_partners": totals["size"], "n_trades": totals["sum"], "centrality": score})


def dealer_centrality(trades: DataFrame) -> DataFrame:
    """Per month and dealer: partners, interdealer trades, and centrality.

    A dealer is central when central dealers do much of their trading with it: it gets 0.85 of its partners'
    scores by their shares of trades, and an equal part of the rest. Trades are counted by pair of dealers
    first, so the step in pandas gets one month's pairs, however many trades there are.
    """
    one, two = F.col("rptg_party_id"), F.col("cntra_party_id")
    ends = lambda a, b: F.struct(a.alias("dealer_id"), b.alias("partner_id"))
    pairs = trades.filter(is_dealer("rptg_party_id") & is_dealer("cntra_party_id")).groupBy(_month("trd_exctn_dt"), one, two).agg(F.count("*").alias("n"))
    links = pairs.select("month", "n", F.inline(F.array_distinct(F.array(ends(one, two), ends(two, one)))))
    links = links.groupBy("month", "dealer_id", "partner_id").agg(F.sum("n").alias("n_trades"))
    return links.groupBy("month").applyInPandas(_scores, "month date, dealer_id string, n_partners long, n_trades long, centrality double")
