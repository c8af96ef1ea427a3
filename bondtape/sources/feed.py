"""Raw daily delivery files: selection by name and date, header drift, typed loading, quarantine.

The delivery arrives as lines of pipe-delimited text, one row per line with the file name and line
number (line 0 is the header). Headers drift between files: era layouts differ, some files swap two
columns, add one or lack one. Rather than one scan per layout, each line is matched to its own
file's header: the headers (one row per file) are joined to the lines, and every output column is
looked up by its position in that header. Lines whose field count differs from their header's are
quarantined instead of loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondtape.functions import file_date_from_name, parse_date_text, parse_time_seconds
from bondtape.sources.tables import CUTOVER

ACADEMIC_STEM = "0044-corp-academic-data-"
BOND_STEM = "0044-corp-bond-"

# Typed columns of each era as loaded from the files; anything else in a file is not loaded.
PRE_FILE_COLUMNS = {
    "rec_ct_nb": "bigint", "cusip_id": "string", "bond_sym_id": "string", "trd_exctn_dt": "date",
    "exctn_tm": "time", "trd_rpt_dt": "date", "trd_rpt_tm": "time", "trc_st": "string",
    "asof_cd": "string", "prev_rec_ct_nb": "bigint", "rptd_pr": "double", "entrd_vol_qt": "double",
    "rpt_side_cd": "string", "rptg_mkt_mp_id": "string", "rptg_side_gvp_mp_id": "string",
    "cntra_mp_id": "string", "cntra_gvp_id": "string", "wis_cd": "string", "spcl_pr_fl": "string",
    "trdg_mkt_cd": "string", "agu_trd_id": "string", "sale_cndtn_cd": "string",
    "sale_cndtn2_cd": "string", "yld_pt": "double", "rpt_src_cd": "string",
}
POST_FILE_COLUMNS = {
    "rec_ct_nb": "bigint", "cusip_id": "string", "issue_sym_id": "string", "trd_exctn_dt": "date",
    "exctn_tm": "time", "trd_rpt_dt": "date", "trd_rpt_tm": "time", "trd_st_cd": "string",
    "asof_cd": "string", "systm_cntrl_dt": "date", "systm_cntrl_nb": "bigint",
    "prev_trd_cntrl_nb": "bigint", "rptd_pr": "double", "entrd_vol_qt": "double",
    "rpt_side_cd": "string", "rptg_party_id": "string", "rptg_party_gvp_id": "string",
    "cntra_party_id": "string", "cntra_party_gvp_id": "string", "wis_dstrd_cd": "string",
    "spcl_pr_fl": "string", "trdg_mkt_cd": "string", "lckd_in_fl": "string",
    "calcd_yld_pt": "double", "rpt_src_cd": "string",
}
BOND_FILE_COLUMNS = {
    "cusip_id": "string", "bond_sym_id": "string", "company_symbol": "string", "issuer_nm": "string",
    "debt_type_cd": "string", "cpn_rt": "double", "cpn_type_cd": "string", "mtrty_dt": "date8",
    "grade": "string", "ind_144a": "string",
}


def _strip_cr(col: Column) -> Column:
    return F.regexp_replace(col, "\r$", "")


def dated_files(lines: DataFrame, stem: str = ACADEMIC_STEM) -> DataFrame:
    """One row per delivery file named ``<stem>YYYY-MM-DD.txt`` (any case or folder) with a real date.

    ``era`` is ``pre`` for files dated before the cutover, else ``post``; ``n_lines`` counts all of
    the file's rows, header and blank lines included.
    """
    files = _selected(lines, stem).groupBy("file_name", "file_date", "era").agg(F.count(F.lit(1)).alias("n_lines"))
    return files.select("file_name", "file_date", "era", "n_lines")


def _selected(lines: DataFrame, stem: str) -> DataFrame:
    """The lines of the files that ``dated_files`` selects, with ``file_date`` and ``era``."""
    era = F.when(F.col("file_date") < F.lit(CUTOVER), "pre").otherwise("post")
    return lines.withColumn("file_date", file_date_from_name("file_name", stem)).filter("file_date IS NOT NULL").withColumn("era", era)


def file_headers(lines: DataFrame, stem: str = ACADEMIC_STEM) -> DataFrame:
    """Each selected file's header (its line 0) as a lower-cased array of column names."""
    names = F.split(F.lower(_strip_cr(F.col("line"))), r"\|", -1)
    return _selected(lines.filter(F.col("line_no") == 0), stem).select("file_name", "era", names.alias("header"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per era and column name: how many of the era's files carry it, out of how many."""
    files = dated_files(lines)
    headers = file_headers(lines)
    era_files = files.groupBy("era").agg(F.count(F.lit(1)).alias("era_files"))
    names = headers.select("era", "file_name", F.explode(F.array_distinct("header")).alias("column_name"))
    counts = names.groupBy("era", "column_name").agg(F.count_distinct("file_name").alias("n_files"))
    return counts.join(era_files, "era").select("era", "column_name", "n_files", "era_files")


def _data_lines(lines: DataFrame, stem: str) -> DataFrame:
    """Non-blank data lines of the selected files with their fields and their file's header.

    A file without a header has none to its lines, so they load nowhere and are quarantined.
    """
    headers = file_headers(lines, stem).drop("era")
    data = (
        _selected(lines.filter(F.col("line_no") > 0), stem)
        .withColumn("_text", _strip_cr(F.col("line")))
        .filter(F.col("_text") != "")
        .withColumn("_fields", F.split(F.col("_text"), r"\|", -1))
    )
    return data.join(headers, "file_name", "left").withColumn("n_header_fields", F.when(F.col("header").isNull(), 0).otherwise(F.size("header")))


def quarantined_lines(lines: DataFrame, stem: str = ACADEMIC_STEM) -> DataFrame:
    """Data lines whose field count differs from their header's, with both counts."""
    data = _data_lines(lines, stem)
    return data.filter(F.size("_fields") != F.col("n_header_fields")).select(
        "file_name",
        "line_no",
        F.lit("field_count").alias("reason"),
        F.size("_fields").alias("n_fields"),
        "n_header_fields",
    )


def typed_text(raw: Column, kind: str) -> Column:
    """A field's text as ``kind``; unreadable text is NULL."""
    if kind == "string":
        return raw
    if kind in ("bigint", "int", "double"):
        return raw.try_cast(kind)
    if kind == "date":
        return parse_date_text(raw)
    if kind == "date8":
        return F.when(raw.rlike(r"^[0-9]{8}$"), F.try_to_date(raw, "yyyyMMdd"))
    if kind == "time":
        return parse_time_seconds(raw)
    raise ValueError(kind)


def _typed_field(name: str, kind: str) -> Column:
    pos = F.array_position(F.col("header"), name)
    return typed_text(F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int"))), kind).alias(name)


def load_rows(lines: DataFrame, columns: dict[str, str], era: str | None, stem: str = ACADEMIC_STEM) -> DataFrame:
    """Typed rows of the selected files' well-formed data lines.

    Columns a file lacks are NULL; empty fields are ``''`` for text and NULL otherwise.
    """
    data = _data_lines(lines, stem).filter(F.size("_fields") == F.col("n_header_fields"))
    if era is not None:
        data = data.filter(F.col("era") == era)
    typed = [_typed_field(name, kind) for name, kind in columns.items()]
    return data.select("file_name", "line_no", "file_date", "era", *typed)


def load_pre(lines: DataFrame) -> DataFrame:
    return load_rows(lines, PRE_FILE_COLUMNS, "pre").drop("era")


def load_post(lines: DataFrame) -> DataFrame:
    return load_rows(lines, POST_FILE_COLUMNS, "post").drop("era")


def load_bond_master(lines: DataFrame) -> DataFrame:
    """Bond master files with each file's date; text exactly as written."""
    rows = load_rows(lines, BOND_FILE_COLUMNS, None, stem=BOND_STEM)
    return rows.withColumnRenamed("file_date", "date").drop("era")
