"""Delivered files, read as they are and written back; all trades and bonds are made up."""

import datetime as dt

import pytest

from bondtape.plans import delivery
from bondtape.sources import csv_files
from bondtape.sources.csv_files import read_enhanced_csv, read_panel_csv, write_csv_files
from bondtape.sources.delivery import read_academic_post, read_academic_pre, read_bond_master

D = dt.date

PRE = "REC_CT_NB|CUSIP_ID|TRD_EXCTN_DT|EXCTN_TM|TRD_RPT_DT|TRD_RPT_TM|TRC_ST|ASOF_CD|RPTD_PR|ENTRD_VOL_QT|RPT_SIDE_CD|RPTG_MKT_MP_ID|CNTRA_MP_ID"
# The bond and the record number change places, one column is new, and lines end in a carriage return.
PRE_SWAPPED = "CUSIP_ID|REC_CT_NB|" + PRE.split("|", 2)[2] + "|RPT_SRC_CD"
POST = "REC_CT_NB|CUSIP_ID|TRD_EXCTN_DT|EXCTN_TM|TRD_RPT_DT|TRD_RPT_TM|TRD_ST_CD|ASOF_CD|SYSTM_CNTRL_NB|RPTD_PR|ENTRD_VOL_QT|RPT_SIDE_CD|RPTG_PARTY_ID|CNTRA_PARTY_ID"


@pytest.fixture
def folder(tmp_path):
    files = {
        "a/2011/0044-corp-academic-data-2011-11-01.txt": [PRE, '1|00012345"|20111101|93000|20111101|093100|T||100.5|5000|S|D1|C', "2|cut short", ""],
        "a/2011/0044-CORP-ACADEMIC-DATA-2011-11-02.TXT": [f"{line}\r" for line in (PRE_SWAPPED, "000123450|3|2011-11-02|9:30:00|20111102|093100|T||99|5000|B|D1|C|X")],
        "a/2012/0044-corp-academic-data-2012-02-06.txt": [POST, "4|000123450|20120206|93000|20120206|093100|T||7|101|5000|S|D1|C", "5|000123450|20120206|93000|20120206|093100|T||8|102|5000|S|D1|C", "6|000123450|20120206|93000|20120207|093100|X||8|102|5000|S|D1|C"],
        "a/2012/0044-corp-bond-2012-02-06.txt": ["CUSIP_ID|ISSUER_NM|CPN_RT|MTRTY_DT", "000123450| Made-up Corp |5.25|20200101"],
        "a/2012/0044-corp-academic-data-2012-02-31.txt": [POST, "7|no such day"],
        "a/readme.txt": ["not|a|feed"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    (tmp_path / "a/2012/0044-corp-academic-data-2012-02-07.txt").touch()
    return str(tmp_path)


def test_transactions_from_a_delivery_folder(spark, folder):
    found = delivery.delivered_transactions(spark, folder).orderBy("rec_ct_nb").select("era", "rec_ct_nb", "cusip_id", "trd_exctn_dt", "trd_exctn_tm", "rptd_pr", "wis_cd")
    assert list(map(tuple, found.collect())) == [
        ("pre", 1, '00012345"', D(2011, 11, 1), 34200, 100.5, ""),
        ("pre", 3, "000123450", D(2011, 11, 2), 34200, 99.0, ""),
        ("post", 4, "000123450", D(2012, 2, 6), 34200, 101.0, ""),
    ]
    assert [tuple(r) for r in delivery.quarantined_lines(spark, folder).collect()] == [("0044-corp-academic-data-2011-11-01.txt", "2|cut short", 2, 13)]
    bonds = delivery.load_bond_master(spark, folder).select("date", "cusip_id", "issuer_nm", "cpn_rt", "mtrty_dt", "grade")
    assert list(map(tuple, bonds.collect())) == [(D(2012, 2, 6), "000123450", " Made-up Corp ", 5.25, D(2020, 1, 1), None)]


def test_eras_and_years_are_picked_by_file_date(spark, folder, tmp_path):
    assert {r.rec_ct_nb for r in read_academic_pre(spark, folder).where("malformed IS NULL").collect()} == {1, 3}
    assert read_academic_post(spark, folder).count() == 3
    assert read_academic_post(spark, folder, max_year=2011).count() == 0
    assert read_bond_master(spark, folder, 2012).count() == 1
    assert read_bond_master(spark, folder, 2011).count() == 0


# Made-up values with all that needs quoting.
CSV = 'RPTD_PR,Cusip_ID,trd_exctn_dt,TRD_EXCTN_TM,msg_seq_nb,bond_sym_id,stlmnt_dt\n99.5, 00123 ,20111101,93000,7,"a,""b""{}c",\nbad,"",2011-11-02,9:30:00,x,,20119999\n'


@pytest.mark.parametrize("between", [" ", "\n"])
def test_enhanced_csv_keeps_text_and_finds_columns_by_name(spark, tmp_path, between):
    (tmp_path / "feed.csv").write_text(CSV.format(between))
    rows = read_enhanced_csv(spark, str(tmp_path / "feed.csv"))
    assert len(rows.columns) == 26
    assert [tuple(r) for r in rows.select("cusip_id", "bond_sym_id", "trd_exctn_dt", "trd_exctn_tm", "msg_seq_nb", "rptd_pr", "stlmnt_dt", "trc_st", "yld_pt").collect()] == [
        (" 00123 ", f'a,"b"{between}c', D(2011, 11, 1), 34200, 7, 99.5, None, "", None),
        ("", "", D(2011, 11, 2), 34200, None, None, None, "", None),
    ]


def test_csv_files_are_sorted_replaced_and_never_missing(spark, tmp_path):
    # Made-up panel rows.
    rows = [("s1", "B ", D(2012, 1, 2), 0.1 + 0.2, 1e9, 3), ("s1", "B ", D(2012, 1, 1), None, None, 1), ("s2", 'A"', D(2012, 1, 1), 5.0, 1.0, 1), ("s1", "A,", D(2012, 1, 3), 1.0, 1.0, 1)]
    panel = spark.createDataFrame(rows, "sample string, cusip_id string, trd_exctn_dt date, clean_price double, volume double, transaction_number bigint")
    for part in (panel.limit(1), panel):
        write_csv_files(part, str(tmp_path), "sample", ["s1", "s2", "s3"], ["cusip_id", "trd_exctn_dt"])
    assert sorted(f.name for f in tmp_path.iterdir() if not f.name.startswith(".")) == ["s1.csv", "s2.csv", "s3.csv"]
    assert (tmp_path / "s1.csv").read_text().splitlines() == [
        "cusip_id,trd_exctn_dt,clean_price,volume,transaction_number", '"A,",2012-01-03,1.0,1.0,1', "B ,2012-01-01,,,1", "B ,2012-01-02,0.30000000000000004,1.0E9,3",
    ]
    assert (tmp_path / "s3.csv").read_text().splitlines() == ["cusip_id,trd_exctn_dt,clean_price,volume,transaction_number"]
    back = read_panel_csv(spark, *(f"{tmp_path}/{s}.csv" for s in ("s1", "s2", "s3"))).select(*panel.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, panel.collect()))


def test_many_tasks_write_one_file(spark, tmp_path, monkeypatch):
    # Made-up panel rows, from one task.
    panel = spark.range(0, 1000, 1, 1).selectExpr("'s' AS sample", "concat('B', (id * 7) % 10) AS cusip_id", "date_add(date'2012-01-01', int(id / 10)) AS trd_exctn_dt", "id / 3 AS clean_price", "1e6 AS volume", "id AS transaction_number")
    monkeypatch.setattr(csv_files, "SLICE", 1000)
    # An earlier version of the file, with its checksum beside it.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tmp_path}/s.csv")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()
    assert (tmp_path / ".s.csv.crc").exists()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.sparkContext.setJobGroup("many writers", "")
    try:
        write_csv_files(panel, str(tmp_path), "sample", ["s"], ["cusip_id", "trd_exctn_dt"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("many writers") for s in status.getJobInfo(job).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in {s.numTasks for s in stages if s}
    written = (tmp_path / "s.csv").read_text().splitlines()
    assert written[0] == "cusip_id,trd_exctn_dt,clean_price,volume,transaction_number" and len(written) == 1001
    assert [line.split(",")[:2] for line in written[1:]] == [[r.cusip_id, str(r.trd_exctn_dt)] for r in panel.orderBy("cusip_id", "trd_exctn_dt").collect()]
    assert sorted(map(repr, read_panel_csv(spark, f"{tmp_path}/s.csv").select("sample", *panel.columns[1:]).collect())) == sorted(map(repr, panel.collect()))
