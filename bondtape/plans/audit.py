"""Audit tables across both feeds: rows left after each cleaning stage.

Every step counted is a saved stage or picks rows of one by a flag, so the audit repeats no
reconciliation: most counts come from the stages' file footers. The aggregates are stacked into one
DataFrame and written as a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.plans import academic, enhanced
from bondtape.sources.stage import ensure_stage, job_folder
from bondtape.sources.tables import ACADEMIC_POST, ACADEMIC_PRE, ENHANCED, read_table

Query = Callable[[SparkSession, str], DataFrame]


def _raw(name: str) -> Query:
    return lambda spark, root: read_table(spark, root, name)


# (feed, stage, output counted), in pipeline order.
STAGES: list[tuple[str, str, Query]] = [
    ("academic", "raw_post", _raw(ACADEMIC_POST)),
    ("academic", "raw_pre", _raw(ACADEMIC_PRE)),
    ("academic", "post_reconciled", academic.academic_post_reconciled),
    ("academic", "pre_reversals", academic.academic_pre_reversal_set),
    ("academic", "reversed_trades", academic.academic_reversal_pairs),
    ("academic", "pre_reconciled", academic.academic_pre_reconciled),
    ("academic", "transactions", academic.academic_transactions),
    ("academic", "interdealer_dedup", academic.academic_interdealer_dedup),
    ("academic", "price_filtered", academic.academic_price_filtered_trades),
    ("enhanced", "raw", _raw(ENHANCED)),
    ("enhanced", "post_reconciled", enhanced.enhanced_post_reconciled),
    ("enhanced", "pre_cancelled", enhanced.enhanced_pre_cancelled),
    ("enhanced", "corrections_applied", enhanced.enhanced_corrections_applied),
    ("enhanced", "pre_reversals_removed", enhanced.pre_reconciled),
    ("enhanced", "transactions", enhanced.enhanced_transactions),
    ("enhanced", "price_filtered", enhanced.price_filtered_stage),
]


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = [
        query(spark, root).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(feed).alias("feed"), F.lit(stage).alias("stage"), "row_count"
        )
        for feed, stage, query in STAGES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each cleaning stage of both feeds, written as an audit table."""
    path = f"{job_folder(spark, root, 'audit')}/stage_row_counts"
    return ensure_stage(spark, path, lambda: stage_counts(spark, root).coalesce(1))
