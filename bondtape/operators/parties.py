"""Academic party steps: wash trades, locked-in second sides and interdealer double reports.

Both dealers of an interdealer trade report it: the seller a sell to the buyer, the buyer a buy
from the seller. Keyed by (bond, day, price, volume, buyer, seller), both reports land in the same
group, so one window numbers the sells and counts the buys; the k-th sell goes when there are at
least k buys. Customer trades (counterparty ``C`` or ``A``) never take part and skip the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Locked-in flags: one dealer reported both sides.
LOCKED_IN = ("Y", "G", "Q")
NON_DEALER = ("C", "A")

def academic_tiebreak() -> list[F.Column]:
    """Order of one bond's trades after date and time: record number, a mirror after its original."""
    return [F.col("rec_ct_nb").asc_nulls_last(), F.col("is_mirror").asc(), F.col("era").asc()]


def is_wash() -> F.Column:
    return F.col("rptg_party_id") == F.col("cntra_party_id")


def drop_wash_trades(df: DataFrame) -> DataFrame:
    """Drop trades where the reporting dealer is its own counterparty (after give-ups)."""
    return df.filter(~is_wash())


def wash_trades(df: DataFrame) -> DataFrame:
    return df.filter(is_wash())


def locked_in_mirrors(df: DataFrame) -> DataFrame:
    """The other party's side of each locked-in trade."""
    return with_mirrors(df).filter(F.col("is_mirror") == 1)


def with_mirrors(df: DataFrame) -> DataFrame:
    """Non-wash trades plus the mirrors of the locked-in ones; ``is_mirror`` (0 or 1) tells them apart.

    A mirror has the parties swapped and side ``S`` for ``B``, else ``B``; give-up, capacity and
    commission values stay as reported. Each trade is read once and emits its mirror itself.
    """
    sides = F.when(F.col("lckd_in_fl").isin(*LOCKED_IN), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = drop_wash_trades(df).withColumn("is_mirror", F.explode(sides))
    swapped = {
        "rptg_party_id": F.col("cntra_party_id"),
        "cntra_party_id": F.col("rptg_party_id"),
        "rpt_side_cd": F.when(F.col("rpt_side_cd") == "B", "S").otherwise("B"),
    }
    return rows.withColumns({c: F.when(F.col("is_mirror") == 1, other).otherwise(F.col(c)) for c, other in swapped.items()})


def _dealer_frame(dealer_rows: DataFrame) -> DataFrame:
    """Dealer buys and sells with the sell number ``_k`` and buy count ``_buys`` of their trade."""
    side = F.col("rpt_side_cd")
    is_buy = side == "B"
    buyer = F.when(is_buy, F.col("rptg_party_id")).otherwise(F.col("cntra_party_id"))
    seller = F.when(is_buy, F.col("cntra_party_id")).otherwise(F.col("rptg_party_id"))
    frame = dealer_rows.filter(side.isin("B", "S")).withColumns({"_buyer": buyer, "_seller": seller, "_is_buy": is_buy})
    trade = ["cusip_id", "trd_exctn_dt", "rptd_pr", "entrd_vol_qt", "_buyer", "_seller"]
    order = [F.col("_is_buy").asc(), F.col("trd_exctn_tm").asc_nulls_last(), *academic_tiebreak()]
    return frame.withColumns(
        {
            "_k": F.row_number().over(Window.partitionBy(*trade).orderBy(*order)),
            "_buys": F.count_if(F.col("_is_buy")).over(Window.partitionBy(*trade)),
        }
    )


def dedup_interdealer(transactions: DataFrame) -> DataFrame:
    """Drop each dealer sell matched one to one with its counterparty's buy; keep all buys.

    Sells of a trade are numbered by execution time (NULL last), record number, original before
    mirror. Dealer rows with a side other than ``B`` or ``S`` vanish.
    """
    customer = F.col("cntra_party_id").isin(*NON_DEALER)
    frame = _dealer_frame(transactions.filter(~customer))
    dealers = frame.filter(F.col("_is_buy") | (F.col("_k") > F.col("_buys")))
    cols = transactions.columns
    return transactions.filter(customer).unionByName(dealers.select(*cols))


def interdealer_removed(transactions: DataFrame) -> DataFrame:
    """Rows interdealer deduplication drops: matched sells, and dealer rows of another side."""
    customer = F.col("cntra_party_id").isin(*NON_DEALER)
    cols = transactions.columns
    dealer_rows = transactions.filter(~customer)
    matched = (
        _dealer_frame(dealer_rows)
        .filter(~F.col("_is_buy") & (F.col("_k") <= F.col("_buys")))
        .select(*cols, F.lit("matched_sell").alias("reason"))
    )
    other = dealer_rows.filter(~F.col("rpt_side_cd").isin("B", "S")).select(*cols, F.lit("other_side").alias("reason"))
    return matched.unionByName(other)


def drop_agency_without_commission(trades: DataFrame, counterparty: str, commission: str) -> DataFrame:
    """Drop trades with a customer (``C``) in an agency capacity (``A``) that report no commission (``N``)."""
    capacity = F.when(F.col("rpt_side_cd") == "B", F.col("buy_cpcty_cd")).otherwise(F.col("sell_cpcty_cd"))
    return trades.filter(~((capacity == "A") & (F.col(counterparty) == "C") & (F.col(commission) == "N")))


def dealer_positions(transactions: DataFrame) -> DataFrame:
    """Per dealer, bond and day: par bought and sold, trades, and the position carried from the first day.

    Mirrored sides of customer trades name no dealer and are left out. A missing volume adds nothing.
    Trades are summed per day first, so the running sum sees one row a day.
    """
    side, dealer = F.col("rpt_side_cd"), F.col("rptg_party_id")
    volume = lambda s: F.sum(F.when(side == s, F.coalesce("entrd_vol_qt", F.lit(0.0))).otherwise(0.0))
    rows = transactions.filter(side.isin("B", "S") & ~dealer.isin("", *NON_DEALER))
    days = rows.groupBy(dealer.alias("dealer_id"), "cusip_id", "trd_exctn_dt").agg(
        volume("B").alias("buy_volume"), volume("S").alias("sell_volume"), F.count(F.lit(1)).alias("transaction_number")
    )
    net = F.col("buy_volume") - F.col("sell_volume")
    so_far = Window.partitionBy("dealer_id", "cusip_id").orderBy("trd_exctn_dt").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "dealer_id", "cusip_id", "trd_exctn_dt", "buy_volume", "sell_volume", net.alias("net_volume"),
        "transaction_number", F.sum(net).over(so_far).alias("position"),
    )
