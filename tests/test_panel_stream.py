"""The panel kept by a stream equals the batch panel, whatever the order in which reports arrive."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from bondtape.plans import enhanced
from bondtape.sources.calendar import trading_calendar
from bondtape.sources.tables import ENHANCED, ENHANCED_SCHEMA, conform, read_table
from bondtape.streaming import enhanced_stream


def rows(df):
    return Counter(map(repr, map(tuple, df.collect())))


def test_late_day_revises_only_what_it_can_change(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    calendar, reports = trading_calendar(spark, root), conform(read_table(spark, root, ENHANCED), ENHANCED_SCHEMA)
    late = F.col("trd_rpt_dt") == F.lit("2012-03-14").cast("date")
    folders = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    written = lambda name: {p.name: max(f.stat().st_mtime_ns for f in p.iterdir()) for p in (tmp_path / "out" / name).glob("trd_exctn_dt=*")}

    # All other reports come first, the latest ones included.
    reports.where(~late).coalesce(1).write.mode("append").parquet(folders[0])
    enhanced_stream.run_panel(spark, *folders, calendar)
    before = written("trades")
    reports.where(late).coalesce(1).write.mode("append").parquet(folders[0])
    enhanced_stream.run_panel(spark, *folders, calendar)

    panel = enhanced.enhanced_daily_panel(spark, root)
    assert rows(enhanced_stream.current_panel(spark, folders[1])) == rows(panel)
    dates = {f"trd_exctn_dt={r[0]}" for r in reports.where(late & (F.col("cusip_id") != "")).select("trd_exctn_dt").distinct().collect()}
    assert {name for name, time in written("trades").items() if before.get(name) != time} == dates
    assert 0 < spark.read.parquet(f"{folders[1]}/revisions/batch_id=1").count() < panel.count() / 2

    # A batch that is repeated after a stop changes nothing.
    enhanced_stream.panel_batch(reports.where(late), folders[1], 1, calendar)
    assert rows(enhanced_stream.current_panel(spark, folders[1])) == rows(panel)


def test_late_report_reconciles_only_its_own_bond_day(spark, tmp_path):
    start, out = dt.date(2012, 3, 1), str(tmp_path)
    calendar = spark.createDataFrame([(start + dt.timedelta(n), True, n + 1) for n in range(20)], "cal_date date, is_trading_day boolean, trading_index int")

    def report(bond, number, status, day=8):
        codes = {name: "" for name, kind in ENHANCED_SCHEMA.items() if kind == "string"}
        at = {"trd_exctn_dt": start + dt.timedelta(8), "trd_rpt_dt": start + dt.timedelta(day), "trd_exctn_tm": "100000", "trd_rpt_tm": "100100"}
        return codes | at | {"cusip_id": bond, "msg_seq_nb": number, "trc_st": status, "rptd_pr": 100.0, "entrd_vol_qt": 1000.0, "rpt_side_cd": "S", "cntra_mp_id": "C"}

    def arrive(batch_id, *reports):
        schema = ", ".join(f"{name} {kind}" for name, kind in ENHANCED_SCHEMA.items())
        enhanced_stream.panel_batch(spark.createDataFrame([tuple(r.get(c) for c in ENHANCED_SCHEMA) for r in reports], schema), out, batch_id, calendar)
        return sorted((r["cusip_id"], r["transaction_number"]) for r in enhanced_stream.current_panel(spark, out).collect())

    assert arrive(0, report("A", 1, "T"), report("B", 2, "T"), report("C", 3, "T")) == [("A", 1), ("B", 1), ("C", 1)]
    # One more trade of A, and a cancel that takes the only trade of B.
    assert arrive(1, report("A", 4, "T", day=9), report("B", 2, "X", day=9)) == [("A", 2), ("C", 1)]
    logged = spark.read.parquet(f"{out}/trades").where("batch_id = 1")
    assert {r[0] for r in logged.select("cusip_id").collect()} == {"A", "B"}
