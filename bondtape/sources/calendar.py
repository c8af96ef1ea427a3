"""The exchange trading calendar and its day offsets.

The calendar has one row per calendar date with ``is_trading_day`` and ``trading_index`` (trading
days up to and including the date). Everything here is a join against it; it grows by 365 rows a
year, and Spark chooses the join by its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondtape.sources.tables import TRADING_CALENDAR, read_table


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    cal = read_table(spark, root, TRADING_CALENDAR)
    return cal.select("cal_date", "is_trading_day", "trading_index")


def day_offsets(calendar: DataFrame, n: int = 4) -> DataFrame:
    """For every calendar date, the ``n``-th trading day strictly before and strictly after it.

    A trading day's index counts itself, so the ``n``-th earlier trading day has index
    ``index - n``; a non-trading day carries the index of the last trading day before it, which
    is already one step back, so ``index - n + 1``. Forward it is ``index + n`` either way.
    NULL where the calendar has no such day.
    """
    trading = calendar.filter(F.col("is_trading_day")).select(
        F.col("trading_index").alias("t_index"), F.col("cal_date").alias("t_date")
    )
    base = calendar.select(
        "cal_date",
        "is_trading_day",
        F.when(F.col("is_trading_day"), F.col("trading_index") - n)
        .otherwise(F.col("trading_index") - n + 1)
        .alias("prev_index"),
        (F.col("trading_index") + n).alias("next_index"),
    )
    prev = trading.select(F.col("t_index").alias("prev_index"), F.col("t_date").alias(f"prev_{n}"))
    nxt = trading.select(F.col("t_index").alias("next_index"), F.col("t_date").alias(f"next_{n}"))
    return (
        base.join(prev, "prev_index", "left")
        .join(nxt, "next_index", "left")
        .select("cal_date", "is_trading_day", f"prev_{n}", f"next_{n}")
    )


def window_members(calendar: DataFrame, half_width: int = 4) -> DataFrame:
    """Pairs ``(member_date, anchor_date)``: ``member_date`` lies in the window of ``anchor_date``.

    The window of an anchor runs from its ``half_width``-th trading day before to the one after,
    calendar days in between included. One row per (anchor, day in its window): the calendar
    size times about ``4 * half_width`` rows, bounded by the calendar, never by the trades.
    """
    offsets = day_offsets(calendar, half_width)
    start, end = f"prev_{half_width}", f"next_{half_width}"
    return offsets.filter(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.col("cal_date").alias("anchor_date"),
        F.explode(F.sequence(F.col(start), F.col(end))).alias("member_date"),
    )


def day_places(calendar: DataFrame, half_width: int = 4) -> DataFrame:
    """Each date's place ``_at`` on a line with two places to a trading day: its own, and one for the days after it.

    Dates that the calendar leaves out between its first and last are there too. ``_has_window`` tells
    whether the calendar reaches ``half_width`` trading days to both sides of the date.
    """
    dates = calendar.agg(F.sequence(F.min("cal_date"), F.max("cal_date")).alias("_dates")).select(F.explode("_dates").alias("cal_date"))
    offsets = day_offsets(calendar, half_width).select("cal_date", (F.col(f"prev_{half_width}").isNotNull() & F.col(f"next_{half_width}").isNotNull()).alias("_has_window"))
    index = F.last("trading_index", ignorenulls=True).over(Window.orderBy("cal_date"))  # one row a date
    closed = F.when(F.col("is_trading_day"), 0).otherwise(1)
    return dates.join(calendar, "cal_date", "left").join(offsets, "cal_date", "left").select(
        F.col("cal_date").alias("trd_exctn_dt"), (2 * index + closed).cast("bigint").alias("_at"), "_has_window"
    )


def within_settlement_lag(trades: DataFrame, calendar: DataFrame, longest: int = 2) -> DataFrame:
    """Trades that settle 0 to ``longest`` trading days after the regular settlement day.

    The regular day is the trading day after the execution date. A settlement date that is missing or
    outside the calendar leaves the reported ``days_to_sttl_ct``; an execution date outside it leaves the
    lag unknown, and an unknown lag drops the trade.
    """
    day = lambda date, index: calendar.select(F.col("cal_date").alias(date), F.col("trading_index").alias(index))
    rows = trades.join(day("trd_exctn_dt", "_executed"), "trd_exctn_dt", "left").join(day("stlmnt_dt", "_settled"), "stlmnt_dt", "left")
    lag = F.when(F.col("_settled").isNull(), F.col("days_to_sttl_ct")).otherwise(F.col("_settled") - F.col("_executed") - 1)
    return rows.filter(lag.between(0, longest)).select(*trades.columns)
