"""Daily bond prices: volume-weighted price, volume and trade count per bond-day.

A missing volume voids the day's price and volume (the day still counts the trade), and a zero
total volume leaves the price missing. The eight Academic samples come from one conditional
aggregation, so all of them cost a single pass and a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondtape.operators.prices import BOND_DAY

PANEL_COLUMNS = ["cusip_id", "trd_exctn_dt", "clean_price", "volume", "transaction_number"]


def _vwap_aggs(selected: Column | None = None) -> tuple[Column, Column, Column, Column]:
    """Per group: trades, trades with a missing volume or price (as a pair), sum(p x v), sum(v)."""
    on = F.lit(True) if selected is None else selected
    price, vol = F.col("rptd_pr"), F.col("entrd_vol_qt")
    n = F.count_if(on)
    missing = F.struct(
        F.count_if(on & vol.isNull()).alias("vol"),
        F.count_if(on & (vol.isNull() | price.isNull())).alias("any"),
    )
    value = F.sum(F.when(on, price * vol))
    volume = F.sum(F.when(on, vol))
    return n, missing, value, volume


def _vwap_columns(n: Column, missing: Column, value: Column, volume: Column) -> list[Column]:
    return [
        F.when((missing["any"] == 0) & (volume != 0), value / volume).alias("clean_price"),
        F.when(missing["vol"] == 0, volume).alias("volume"),
        n.cast("bigint").alias("transaction_number"),
    ]


def daily_vwap(trades: DataFrame) -> DataFrame:
    """One row per bond-day: ``clean_price`` = sum(price x volume) / sum(volume), volume, count."""
    n, complete, value, volume = _vwap_aggs()
    agg = trades.groupBy(*BOND_DAY).agg(
        n.alias("_n"), complete.alias("_c"), value.alias("_v"), volume.alias("_vol")
    )
    return agg.select(
        *BOND_DAY, *_vwap_columns(F.col("_n"), F.col("_c"), F.col("_v"), F.col("_vol"))
    )


def with_daily_returns(panel: DataFrame) -> DataFrame:
    """Adds the bond's previous day in the panel and the return since then, NULL where a price is missing or zero."""
    by_bond = Window.partitionBy("cusip_id").orderBy("trd_exctn_dt")
    before = F.lag("clean_price").over(by_bond)
    return panel.select(
        "*", F.lag("trd_exctn_dt").over(by_bond).alias("prev_date"), F.when(before != 0, F.col("clean_price") / before - 1).alias("daily_return")
    )


def eligible(wis: str, special: str) -> Column:
    """Not when-issued, not special-price, not primary market, and priced."""
    return (
        (F.col(wis) != "Y")
        & (F.col(special) != "Y")
        & (F.col("trdg_mkt_cd") != "P1")
        & F.col("rptd_pr").isNotNull()
    )


def notional() -> Column:
    """Market value of a trade: par volume times price per 100."""
    return F.col("entrd_vol_qt") * F.col("rptd_pr") / 100


def academic_sample_flags() -> dict[str, Column]:
    """Membership of each Academic daily sample. Base: eligible with notional of 10,000 or more.

    The two customer-side samples use a 100,000 floor, and their names follow the customer's
    side: ``clean_sell_customer`` holds dealer buys from customers, ``clean_buy_customer`` dealer
    sells to them.
    """
    base = eligible("wis_cd", "spcl_pr_fl") & F.coalesce(notional() >= 10000, F.lit(False))
    big = F.coalesce(notional() >= 100000, F.lit(False))
    customer = F.col("cntra_party_id") == "C"
    side = F.col("rpt_side_cd")
    return {
        "complete": F.lit(True),
        "clean": base,
        "clean_100k": base & big,
        "clean_customers": base & customer,
        "clean_sell": base & (side == "S"),
        "clean_buy": base & (side == "B"),
        "clean_sell_customer": base & big & customer & (side == "B"),
        "clean_buy_customer": base & big & customer & (side == "S"),
    }


def academic_samples(trades: DataFrame) -> DataFrame:
    """All eight daily samples in one aggregation, as rows ``(sample, bond, day, ...)``."""
    flags = academic_sample_flags()
    flagged = trades.select(
        *BOND_DAY, "rptd_pr", "entrd_vol_qt", *[f.alias(f"_f_{s}") for s, f in flags.items()]
    )
    aggs = []
    for s in flags:
        n, complete, value, volume = _vwap_aggs(F.col(f"_f_{s}"))
        aggs += [n.alias(f"_n_{s}"), complete.alias(f"_c_{s}"), value.alias(f"_v_{s}"), volume.alias(f"_vol_{s}")]
    per_day = flagged.groupBy(*BOND_DAY).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("sample"),
                *_vwap_columns(F.col(f"_n_{s}"), F.col(f"_c_{s}"), F.col(f"_v_{s}"), F.col(f"_vol_{s}")),
            )
            for s in flags
        ]
    )
    return (
        per_day.select(*BOND_DAY, F.inline(rows))
        .filter(F.col("transaction_number") > 0)
        .select("sample", *PANEL_COLUMNS)
    )
