"""Queries about the bond market, from the cleaned trades and panels; each takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondtape.operators import market
from bondtape.plans import academic, enhanced
from bondtape.sources.calendar import trading_calendar
from bondtape.sources.tables import BOND_SNAPSHOTS, read_table


def bond_liquidity_monthly(spark: SparkSession, root: str) -> DataFrame:
    """How hard each bond was to trade in each month."""
    return market.monthly_liquidity(enhanced.enhanced_daily_panel(spark, root), trading_calendar(spark, root))


def bond_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each bond's monthly return with coupon and accrued interest."""
    return market.monthly_returns(enhanced.enhanced_daily_panel(spark, root), read_table(spark, root, BOND_SNAPSHOTS))


def customer_trade_costs(spark: SparkSession, root: str) -> DataFrame:
    """What customers paid above the last price between dealers."""
    return market.customer_costs(academic.academic_price_filtered_trades(spark, root))


def dealer_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """How long dealers held bonds, and at what markup they sold them."""
    return market.round_trips(academic.academic_transactions(spark, root))


def dealer_network_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Which dealers stood at the centre of the interdealer market in each month."""
    return market.dealer_centrality(academic.academic_interdealer_dedup(spark, root))
