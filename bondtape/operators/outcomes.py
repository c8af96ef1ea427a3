"""What became of each report: the step that removed it, told by where its rows stop turning up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each step's rows are among those of the step before; those that go missing get this outcome.
STEPS = {"transactions": "interdealer", "interdealer_dedup": "spike", "spike_filtered": "median", "price_filtered": "ineligible", "clean": "clean"}


def report_outcomes(reports: DataFrame, reconciled: DataFrame, wash_trades: DataFrame, steps: dict[str, DataFrame]) -> DataFrame:
    """One row per era, record, mirror flag and outcome, with the number of rows that ended so.

    ``reports`` has era, rec_ct_nb, cusip_id, trd_exctn_dt, msg_kind and is_cancelled; rows that share era and
    number are copies. ``steps`` has the rows left at each of ``STEPS``. Rows are counted per record at
    every step, in one aggregation, and an outcome's rows are the difference to the next step.
    """
    record = ["era", "rec_ct_nb", "is_mirror"]
    found = reports.select("era", "rec_ct_nb", F.lit(False).alias("is_mirror"), "cusip_id", "trd_exctn_dt", "msg_kind", "is_cancelled", F.lit("reports").alias("_step"))
    for name, rows in {"reconciled": reconciled, "wash": wash_trades, **steps}.items():
        mirror = F.lit(False) if name in ("reconciled", "wash") else F.col("is_mirror").cast("boolean")
        # Reports name the bond and day of their record, the first step those of mirrors.
        named = ["cusip_id", "trd_exctn_dt"] if name == "transactions" else []
        rows = rows.select("era", "rec_ct_nb", mirror.alias("is_mirror"), *named, F.lit(name).alias("_step"))
        found = found.unionByName(rows, allowMissingColumns=True)
    names = ["reports", "reconciled", "wash", *STEPS]
    n = found.groupBy(*record).agg(
        *(F.max(c).alias(c) for c in ("cusip_id", "trd_exctn_dt", "msg_kind", "is_cancelled")),
        *(F.count_if(F.col("_step") == name).alias(f"_{name}") for name in names),
    )
    removed = F.when(F.col("msg_kind") != "trade", F.col("msg_kind")).when(F.col("is_cancelled"), "cancelled").otherwise("reversed")
    following = [*list(STEPS)[1:], None]
    ends = [(removed, F.col("_reports") - F.col("_reconciled")), (F.lit("wash"), F.col("_wash"))]
    ends += [(F.lit(STEPS[step]), F.col(f"_{step}") - (F.col(f"_{after}") if after else 0)) for step, after in zip(STEPS, following)]
    outcomes = F.array(*(F.struct(outcome.alias("outcome"), rows.cast("long").alias("n_rows")) for outcome, rows in ends))
    return n.select(*record, "cusip_id", "trd_exctn_dt", F.inline(outcomes)).filter("n_rows > 0").select(*record, "outcome", "cusip_id", "trd_exctn_dt", "n_rows")
