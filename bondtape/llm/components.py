"""Connected components of a large link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondtape.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns id and component.

    ``links`` has the columns a and b, in any order and with repeats; links with a null end or to
    oneself are ignored. Each round ties every id to the smallest id among its neighbours (first the
    larger neighbours, then the smaller ones), so the number of rounds grows with the logarithm of the
    longest path. Each round is written, and nothing but a row count and a checksum reaches the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") == F.col("b")).alias("own"))
    state, before = saved(links.where("NOT own").select("a", "b").distinct()), None
    while True:
        # a is always the larger end
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = state.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a").select(F.col("other").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        smaller = joined.select("b", "least").where("b <> least").union(least.select("a", "least")).toDF("a", "b")
        state = saved(smaller.distinct())
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = state.select(F.col("b").alias("id")).distinct()
    return state.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", "id"))
