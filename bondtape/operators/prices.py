"""Price screens: the spike filter, the daily median band and the nine-trading-day median band.

A bond's trades form one sequence across days, ordered by execution date, time and a tiebreak.
Windowing that sequence per bond would put the busiest bond in one task, so the sequence is cut at
bond-days: a window per (bond, day) numbers the trades and reads same-day neighbours, and a small
table with one row per bond-day carries the last two and the first price of each day to its
neighbours. Whole trades are shuffled on (bond, day) once: the medians join them on the same keys, and
what the medians are made of are rows of a few columns.

The nine-day median is exact. Trades are first counted per (bond, day, price), so repeated prices cost
one entry, and each bond-day becomes one row with its counted prices. Each of these rows looks at those
around it; no copies for every window they fall in are shuffled. A busy bond is cut into stretches of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondtape.sources.calendar import day_places, window_members

BOND_DAY = ["cusip_id", "trd_exctn_dt"]
DEFAULT_CUTOFF = 0.1
# KLL sketch size for the approximate nine-day median: rank error well under 1% of the window.
KLL_K = 2000
# Places on the calendar's line (two to a trading day) whose bond-days one task looks through together.
STRETCH = 256


def _ratio_change(num: Column, den: Column) -> Column:
    """``num / den - 1``; NULL when either is NULL or ``den`` is 0."""
    return F.when(den != 0, num / den - 1)


def price_changes(trades: DataFrame, tiebreak: Sequence[Column]) -> DataFrame:
    """Add ``price_change`` (to the previous trade), ``price_change_lag`` and ``price_change_lead``.

    Trades of a bond are ordered by execution date, time (NULL last) and ``tiebreak`` across days.
    Adds nothing else; the row count is unchanged.
    """
    order = [F.col("trd_exctn_tm").asc_nulls_last(), *tiebreak]
    in_day = Window.partitionBy(*BOND_DAY).orderBy(*order)
    whole_day = Window.partitionBy(*BOND_DAY)
    price = F.col("rptd_pr")
    rows = trades.withColumns(
        {
            "_r": F.row_number().over(in_day),
            "_n": F.count(F.lit(1)).over(whole_day),
            "_p1": F.lag(price, 1).over(in_day),
            "_p2": F.lag(price, 2).over(in_day),
            "_nx": F.lead(price, 1).over(in_day),
        }
    )
    r, n = F.col("_r"), F.col("_n")
    # Per bond-day: the first price, and the last one or two (arrays keep a NULL price apart from
    # an absent trade).
    days = rows.groupBy(*BOND_DAY).agg(
        F.max(F.when(r == 1, F.array(price))).alias("_first"),
        F.max(
            F.when(r == n, F.when(n >= 2, F.array(F.col("_p1"), price)).otherwise(F.array(price)))
        ).alias("_last2"),
    )
    by_bond = Window.partitionBy("cusip_id").orderBy("trd_exctn_dt")
    prev_a = F.lag("_last2", 1).over(by_bond)
    prev_b = F.lag("_last2", 2).over(by_bond)
    days = days.select(
        *BOND_DAY,
        F.element_at(prev_a, -1).alias("_d_p1"),
        F.when(F.size(prev_a) >= 2, F.element_at(prev_a, 1))
        .otherwise(F.element_at(prev_b, -1))
        .alias("_d_p2"),
        F.element_at(F.lead("_first", 1).over(by_bond), 1).alias("_d_nx"),
    )
    joined = rows.join(days, BOND_DAY, "left")
    p1 = F.when(r >= 2, F.col("_p1")).otherwise(F.col("_d_p1"))
    p2 = F.when(r >= 3, F.col("_p2")).when(r == 2, F.col("_d_p1")).otherwise(F.col("_d_p2"))
    nx = F.when(r < n, F.col("_nx")).otherwise(F.col("_d_nx"))
    return joined.withColumns(
        {
            "price_change": _ratio_change(price, p1),
            "price_change_lag": _ratio_change(p1, p2),
            "price_change_lead": _ratio_change(nx, price),
        }
    ).drop("_r", "_n", "_p1", "_p2", "_nx", "_d_p1", "_d_p2", "_d_nx")


def spike_flag(cutoff: float = DEFAULT_CUTOFF) -> Column:
    """True for a jump of more than ``cutoff`` that the next trade takes straight back."""
    ch, lead = F.col("price_change"), F.col("price_change_lead")
    return (F.abs(ch) > cutoff) & (F.abs((1 + ch) * (1 + lead) - 1) < cutoff)


def drop_price_spikes(trades: DataFrame, tiebreak: Sequence[Column], cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """One pass of the spike filter; an unknown test keeps the row, so end trades stay."""
    changed = price_changes(trades, tiebreak)
    return changed.filter(~F.coalesce(spike_flag(cutoff), F.lit(False))).drop(
        "price_change", "price_change_lag", "price_change_lead"
    )


def price_histogram(trades: DataFrame) -> DataFrame:
    """Trades counted per (bond, day, price); NULL prices form their own count row."""
    return trades.groupBy(*BOND_DAY, "rptd_pr").agg(F.count(F.lit(1)).alias("_cnt"))


def daily_medians(histogram: DataFrame) -> DataFrame:
    """Per bond-day: exact median of the non-NULL prices and their number."""
    priced = F.col("rptd_pr").isNotNull()
    return histogram.groupBy(*BOND_DAY).agg(
        F.percentile(F.when(priced, F.col("rptd_pr")), F.lit(0.5), F.col("_cnt")).alias("median_price"),
        F.coalesce(F.sum(F.when(priced, F.col("_cnt"))), F.lit(0)).cast("bigint").alias("n_prices"),
    )


def _anchored(rows: DataFrame, calendar: DataFrame, half_width: int) -> DataFrame:
    """Copy each (bond, day) row to every anchor day whose window holds the day."""
    members = window_members(calendar, half_width)
    return rows.join(members, rows["trd_exctn_dt"] == members["member_date"]).drop("member_date")


def _median(prices: Column) -> Column:
    """The exact median of an array of (price, count), as ``percentile(price, 0.5, count)`` gives it."""
    total = F.aggregate(prices, F.lit(0).cast("bigint"), lambda n, p: n + p["_cnt"])
    none = F.lit(None).cast("double")
    start = F.struct(total.alias("total"), F.lit(0).cast("bigint").alias("seen"), none.alias("low"), none.alias("high"))

    def pass_price(so_far: Column, p: Column) -> Column:
        seen = so_far["seen"] + p["_cnt"]
        return F.struct(
            so_far["total"].alias("total"), seen.alias("seen"),
            F.when(so_far["low"].isNull() & (2 * seen >= so_far["total"]), p["rptd_pr"]).otherwise(so_far["low"]).alias("low"),
            F.when(so_far["high"].isNull() & (2 * seen > so_far["total"]), p["rptd_pr"]).otherwise(so_far["high"]).alias("high"),
        )

    middle = lambda m: F.when(m["low"] == m["high"], m["low"]).otherwise(0.5 * m["low"] + 0.5 * m["high"])
    return F.aggregate(F.sort_array(prices), start, pass_price, middle)


def bond_day_medians(histogram: DataFrame, calendar: DataFrame, half_width: int = 4) -> DataFrame:
    """Per bond-day present: exact medians of its own prices and of all within ``half_width`` trading days.

    Returns ``median_price``, ``median_9`` and ``n_prices``, the number of prices behind the latter. Trades
    on non-trading days fall in the windows that span them and have windows of their own.
    """
    at, reach = F.col("_at"), 2 * half_width
    counted = F.collect_list(F.when(F.col("rptd_pr").isNotNull(), F.struct("rptd_pr", "_cnt")))
    days = histogram.groupBy(*BOND_DAY).agg(counted.alias("_prices"))
    days = days.join(F.broadcast(day_places(calendar, half_width)), "trd_exctn_dt", "left")
    # Days near the end of a stretch also go to the next one, where they are only looked at.
    stretch = lambda place: F.floor(place / STRETCH)
    stretches = F.coalesce(F.sequence(stretch(at - reach), stretch(at + reach)), F.array(F.lit(None).cast("bigint")))
    days = days.withColumn("_stretch", F.explode(stretches))
    around = Window.partitionBy("cusip_id", "_stretch").orderBy("_at").rangeBetween(-reach, reach)
    days = days.withColumn("_near", F.collect_list(F.struct("_at", "_prices")).over(around)).filter(F.col("_stretch").eqNullSafe(stretch(at)))
    # The window of a day without trading starts and ends one place nearer.
    within = F.filter("_near", lambda day: F.abs(day["_at"] - at) <= reach - at % 2)
    near = F.when(F.col("_has_window"), F.flatten(F.transform(within, lambda day: day["_prices"])))
    n_prices = F.aggregate(near, F.lit(0).cast("bigint"), lambda n, p: n + p["_cnt"])
    return days.select(
        *BOND_DAY, _median(F.col("_prices")).alias("median_price"), _median(near).alias("median_9"),
        F.coalesce(n_prices, F.lit(0).cast("bigint")).alias("n_prices"),
    )


def rolling_medians(histogram: DataFrame, calendar: DataFrame, half_width: int = 4) -> DataFrame:
    """Per bond-day present: exact median of all the bond's prices within ``half_width`` trading days."""
    return bond_day_medians(histogram, calendar, half_width).select(*BOND_DAY, "median_9", "n_prices")


def approx_rolling_medians(trades: DataFrame, calendar: DataFrame, half_width: int = 4, k: int = KLL_K) -> DataFrame:
    """Per bond-day present: a nine-day median from mergeable KLL sketches, with exact ``n_prices``.

    One sketch per bond-day is built next to the data and only sketches are copied to anchor
    days, so the copy grows with bond-days, not trades. Windows of fewer than ``k`` prices are
    exact.
    """
    present = trades.select(*BOND_DAY).distinct()
    sketches = (
        trades.filter(F.col("rptd_pr").isNotNull())
        .groupBy(*BOND_DAY)
        .agg(F.kll_sketch_agg_double(F.col("rptd_pr"), F.lit(k)).alias("_sk"))
    )
    fanned = _anchored(sketches, calendar, half_width).drop("trd_exctn_dt")
    fanned = fanned.withColumnRenamed("anchor_date", "trd_exctn_dt").join(present, BOND_DAY, "left_semi")
    merged = fanned.groupBy(*BOND_DAY).agg(F.kll_merge_agg_double(F.col("_sk"), F.lit(k)).alias("_sk"))
    merged = merged.select(
        *BOND_DAY,
        F.kll_sketch_get_quantile_double(F.col("_sk"), F.lit(0.5)).alias("median_9"),
        F.kll_sketch_get_n_double(F.col("_sk")).cast("bigint").alias("n_prices"),
    )
    return present.join(merged, BOND_DAY, "left").select(
        *BOND_DAY, "median_9", F.coalesce(F.col("n_prices"), F.lit(0)).cast("bigint").alias("n_prices")
    )


def band_flag(cutoff: float = DEFAULT_CUTOFF) -> Column:
    """True when the price lies within ``cutoff`` of both medians; NULL or zero medians fail."""
    p = F.col("rptd_pr")
    m9, md = F.col("median_9"), F.col("median_price")
    near_9 = F.abs(F.when(m9 != 0, p / m9) - 1) <= cutoff
    near_d = F.abs(F.when(md != 0, p / md) - 1) <= cutoff
    return F.coalesce(near_9 & near_d, F.lit(False))


def with_medians(spike_kept: DataFrame, calendar: DataFrame, half_width: int = 4) -> DataFrame:
    """Attach ``median_price`` and ``median_9`` of each row's bond-day; both use all rows given."""
    medians = bond_day_medians(price_histogram(spike_kept), calendar, half_width).drop("n_prices")
    return spike_kept.join(medians, BOND_DAY, "left")


def drop_median_outliers(spike_kept: DataFrame, calendar: DataFrame, cutoff: float = DEFAULT_CUTOFF, half_width: int = 4) -> DataFrame:
    """Keep rows within ``cutoff`` of their bond-day median and nine-day median (both attached)."""
    return with_medians(spike_kept, calendar, half_width).filter(band_flag(cutoff))
