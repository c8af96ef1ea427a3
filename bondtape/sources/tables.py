"""Readers for the report tables, each mapped to the typed form the cleaning works on.

Every reader takes the folder that holds the tables and reads ``<folder>/<name>.parquet``. The
``*_reports`` helpers apply the edge rules once: text codes blank instead of NULL, NaN prices
missing, times of day as seconds since midnight. Columns a delivery lacks are added as NULL first
(then blank, for codes), so both eras and both file layouts meet one schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.functions import blank_all_text, parse_time_seconds

# The day the message rules of the feeds change; reports split into eras around it.
CUTOVER = dt.date(2012, 2, 6)

ENHANCED = "enh_reports"
ACADEMIC_POST = "acad_post_reports"
ACADEMIC_PRE = "acad_pre_reports"
BOND_SNAPSHOTS = "bond_snapshots"
TRADING_CALENDAR = "trading_calendar"
FEED_LINES = "feed_lines"

# Raw columns of each feed with their Spark types. Time-of-day columns are text in the files.
ENHANCED_SCHEMA = {
    "cusip_id": "string", "bond_sym_id": "string", "trd_exctn_dt": "date",
    "trd_exctn_tm": "string", "trd_rpt_dt": "date", "trd_rpt_tm": "string",
    "stlmnt_dt": "date", "msg_seq_nb": "bigint", "orig_msg_seq_nb": "bigint",
    "trc_st": "string", "asof_cd": "string", "rptd_pr": "double", "entrd_vol_qt": "double",
    "yld_pt": "double", "rpt_side_cd": "string", "cntra_mp_id": "string", "wis_fl": "string",
    "spcl_trd_fl": "string", "trdg_mkt_cd": "string", "cmsn_trd": "string",
    "buy_cpcty_cd": "string", "sell_cpcty_cd": "string", "days_to_sttl_ct": "int",
    "lckd_in_ind": "string", "rptg_party_type": "string", "yld_sign_cd": "string",
}

ACADEMIC_POST_SCHEMA = {
    "rec_ct_nb": "bigint", "cusip_id": "string", "issue_sym_id": "string",
    "trd_exctn_dt": "date", "exctn_tm": "string", "trd_rpt_dt": "date", "trd_rpt_tm": "string",
    "trd_st_cd": "string", "asof_cd": "string", "systm_cntrl_dt": "date",
    "systm_cntrl_nb": "bigint", "prev_trd_cntrl_dt": "date", "prev_trd_cntrl_nb": "bigint",
    "first_trd_cntrl_dt": "date", "first_trd_cntrl_nb": "bigint", "rptd_pr": "double",
    "entrd_vol_qt": "double", "rpt_side_cd": "string", "rptg_party_id": "string",
    "rptg_party_gvp_id": "string", "cntra_party_id": "string", "cntra_party_gvp_id": "string",
    "wis_dstrd_cd": "string", "no_rmnrn_cd": "string", "yld_drctn_cd": "string",
    "calcd_yld_pt": "double", "trd_mdfr_late_cd": "string", "trd_mdfr_sro_cd": "string",
    "buyer_cmsn_amt": "double", "buyer_cpcty_cd": "string", "sllr_cmsn_amt": "double",
    "sllr_cpcty_cd": "string", "pblsh_fl": "string", "spcl_pr_fl": "string",
    "trdg_mkt_cd": "string", "lckd_in_fl": "string", "prdct_sbtp_cd": "string",
    "stlmnt_dt": "date", "days_to_sttl_ct": "int",
}

ACADEMIC_PRE_SCHEMA = {
    "rec_ct_nb": "bigint", "cusip_id": "string", "bond_sym_id": "string",
    "trd_exctn_dt": "date", "exctn_tm": "string", "trd_rpt_dt": "date", "trd_rpt_tm": "string",
    "trc_st": "string", "asof_cd": "string", "prev_rec_ct_nb": "bigint", "rptd_pr": "double",
    "entrd_vol_qt": "double", "rpt_side_cd": "string", "rptg_mkt_mp_id": "string",
    "rptg_side_gvp_mp_id": "string", "cntra_mp_id": "string", "cntra_gvp_id": "string",
    "wis_cd": "string", "cmsn_trd_fl": "string", "yld_sign_cd": "string", "yld_pt": "double",
    "sale_cndtn_cd": "string", "sale_cndtn2_cd": "string", "buy_cmsn_rt": "double",
    "buy_cpcty_cd": "string", "sell_cmsn_rt": "double", "sell_cpcty_cd": "string",
    "dissem_fl": "string", "scrty_type_cd": "string", "agu_trd_id": "string",
    "spcl_pr_fl": "string", "trdg_mkt_cd": "string", "stlmnt_dt": "date",
    "days_to_sttl_ct": "int",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, as written."""
    return spark.read.parquet(table_path(root, name))


def conform(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Select ``schema``'s columns in order, adding absent ones as NULL of the declared type.

    Time columns may already be seconds (a staged table) or still text; both are accepted.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = []
    for name, kind in schema.items():
        if name in present:
            c = F.col(name)
            cols.append(c if present[name] == kind else c.cast(kind).alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def typed_reports(df: DataFrame, schema: dict[str, str], time_cols: tuple[str, ...]) -> DataFrame:
    """Blank codes, NaN to NULL, text times to seconds since midnight (int times kept as they are)."""
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    parsed = {c for c in time_cols if present.get(c) == "int"}
    times = {c: ("int" if c in parsed else "string") for c in time_cols}
    out = blank_all_text(conform(df, {**schema, **times}), keep_null=time_cols)
    return out.withColumns({c: parse_time_seconds(F.col(c)) for c in time_cols if c not in parsed})


def enhanced_reports(spark: SparkSession, root: str) -> DataFrame:
    """The Enhanced feed, typed: codes blank, times in seconds."""
    raw = read_table(spark, root, ENHANCED)
    return typed_reports(raw, ENHANCED_SCHEMA, ("trd_exctn_tm", "trd_rpt_tm"))


def academic_post_reports_from(df: DataFrame) -> DataFrame:
    return typed_reports(df, ACADEMIC_POST_SCHEMA, ("exctn_tm", "trd_rpt_tm"))


def academic_pre_reports_from(df: DataFrame) -> DataFrame:
    return typed_reports(df, ACADEMIC_PRE_SCHEMA, ("exctn_tm", "trd_rpt_tm"))


def academic_post_reports(spark: SparkSession, root: str) -> DataFrame:
    """Academic reports filed on or after the cutover, typed."""
    return academic_post_reports_from(read_table(spark, root, ACADEMIC_POST))


def academic_pre_reports(spark: SparkSession, root: str) -> DataFrame:
    """Academic reports filed before the cutover, typed."""
    return academic_pre_reports_from(read_table(spark, root, ACADEMIC_PRE))
