"""Saved stages: rebuilt when their tables change or a run was stopped, and enough for a restart."""

import shutil
from collections import Counter

import pytest

from bondtape.plans import academic, audit, enhanced
from bondtape.sources import stage
from bondtape.sources.stage import found_paths, job_folder, path_exists, save_stage
from bondtape.streaming.feed_stream import _earlier

TABLES = ("enh_reports", "acad_pre_reports", "acad_post_reports", "trading_calendar")


@pytest.fixture
def root(data_dir, tmp_path):
    """A copy of the tables that the test may change."""
    for table in TABLES:
        shutil.copyfile(f"{data_dir}/sf0.001/{table}.parquet", tmp_path / f"{table}.parquet")
    return tmp_path


def rows(df):
    return Counter(map(tuple, df.collect()))


def halve(spark, root):
    half = spark.read.parquet(f"{root}/enh_reports.parquet").where("crc32(cusip_id) % 2 = 0").toPandas()
    half.to_parquet(root / "enh_reports.parquet")


def test_changed_tables_give_new_rows(spark, root):
    before = rows(enhanced.enhanced_transactions(spark, str(root)))
    assert rows(enhanced.enhanced_transactions(spark, str(root))) == before
    halve(spark, root)
    after = rows(enhanced.enhanced_transactions(spark, str(root)))
    assert 0 < after.total() < before.total()
    assert after == rows(enhanced.enhanced_interdealer_dedup(spark, str(root)).select(*enhanced.enhanced_transactions(spark, str(root)).columns))


def test_restart_needs_no_report_tables(spark, root):
    panel, samples = rows(enhanced.enhanced_daily_panel(spark, str(root))), rows(academic.academic_daily_panels(spark, str(root)))
    moved = root.parent / f"{root.name}-reports"
    moved.mkdir()
    for table in TABLES[:3]:
        (root / f"{table}.parquet").rename(moved / f"{table}.parquet")
    assert rows(enhanced.enhanced_restart_from_stage(spark, str(root))) == panel
    assert rows(enhanced.enhanced_restart_from_stage(spark, str(root))) == panel
    assert rows(academic.academic_restart_from_stage(spark, str(root))) == samples


def test_stopped_writes_are_made_good(spark, root):
    expected = rows(enhanced.panel_csv_export(spark, str(root)))
    folder = job_folder(spark, str(root), enhanced.JOB).removeprefix("file:")
    # As left by a stop before the file was in place, and by one within a stage.
    shutil.move(f"{folder}/enhanced_daily_panel.csv", root / "aside.csv")
    shutil.move(f"{folder}/transactions/_SUCCESS", root / "aside")
    assert rows(enhanced.panel_csv_export(spark, str(root))) == expected
    enhanced.enhanced_transactions(spark, str(root))
    assert path_exists(spark, f"{folder}/transactions/_SUCCESS")


def test_restart_saves_the_filtered_trades(spark, root):
    enhanced.enhanced_transactions(spark, str(root))
    folder = job_folder(spark, str(root), enhanced.JOB)
    assert not path_exists(spark, f"{folder}/price_filtered")
    enhanced.enhanced_restart_from_stage(spark, str(root))
    assert path_exists(spark, f"{folder}/price_filtered/_SUCCESS")


def test_changed_code_gives_new_stages(spark, root, monkeypatch):
    before = job_folder(spark, str(root), "job")
    monkeypatch.setattr(stage, "code_state", lambda: "another")
    assert job_folder(spark, str(root), "job") != before


def test_counts_repeat_no_reconciliation(spark, root):
    counts = {(r.feed, r.stage): r.row_count for r in audit.stage_row_counts(spark, str(root)).collect()}
    for feed, name, query in [
        ("academic", "reversed_trades", academic.academic_reversal_pairs), ("academic", "pre_reversals", academic.academic_pre_reversal_set),
        ("enhanced", "pre_cancelled", enhanced.enhanced_pre_cancelled), ("enhanced", "pre_reversals_removed", enhanced.enhanced_pre_reversals_removed),
    ]:
        assert counts[feed, name] == query(spark, str(root)).count() > 0
    plan = audit.stage_counts(spark, str(root))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Join" not in plan


def test_stream_goes_on_from_a_folder_without_data(spark, tmp_path):
    (tmp_path / "loaded_files" / "batch_id=0" / "_temporary").mkdir(parents=True)
    assert _earlier(spark, str(tmp_path / "loaded_files"), 0) is None


def test_price_screens_save_only_their_last_trades(spark, data_dir):
    """The trades between the two price filters stay on their partitioning, so no copy of them is written."""
    root = data_dir + "/sf0.001"
    academic.academic_price_filtered_trades(spark, root)
    enhanced.median_band_filter(spark, root)
    for job in ("academic", "enhanced"):
        folder = job_folder(spark, root, job)
        assert path_exists(spark, f"{folder}/price_filtered/_SUCCESS") and not path_exists(spark, f"{folder}/spike_filtered")


def test_stages_are_written_compactly(spark, tmp_path):
    path = f"file://{tmp_path}/stage"
    save_stage(spark.range(10), path)
    assert found_paths(spark, f"{path}/*.zstd.parquet")
