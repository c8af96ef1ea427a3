"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement is written the direct way: anti-joins as NOT EXISTS over null-safe terms, the
nine-day median as a literal range join, the spike filter as one window per bond. That checks
the Spark plans' rewrites (windows in place of joins, bond-day splitting, histogram fan-out)
independently. Tables are read as views named after the stored tables. Shared steps are common
table expressions assembled below; every entry of ``QUERIES`` is one complete statement.
"""

from __future__ import annotations


def _secs(col: str) -> str:
    """Seconds since midnight from a text time: digits padded to HHMMSS, or H:MM:SS."""
    hhmmss = (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,6}}') THEN lpad({col}, 6, '0') "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN lpad(split_part({col}, ':', 1), 2, '0') || split_part({col}, ':', 2) || split_part({col}, ':', 3) END"
    )
    h, m, s = (f"CAST(substr({hhmmss}, {i}, 2) AS INTEGER)" for i in (1, 3, 5))
    return f"CASE WHEN {h} < 24 AND {m} < 60 AND {s} < 60 THEN {h} * 3600 + {m} * 60 + {s} END"


def _txt(col: str) -> str:
    return f"coalesce({col}, '') AS {col}"


def _num(col: str) -> str:
    return f"CASE WHEN NOT isnan({col}) THEN {col} END AS {col}"


def _eq(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


CUT = "DATE '2012-02-06'"

ENH_TX = (
    "msg_seq_nb, cusip_id, trd_exctn_dt, trd_exctn_tm, trc_st, wis_fl, cmsn_trd, entrd_vol_qt, rptd_pr, "
    "days_to_sttl_ct, rpt_side_cd, buy_cpcty_cd, sell_cpcty_cd, cntra_mp_id, spcl_trd_fl, trdg_mkt_cd, "
    "lckd_in_ind, rptg_party_type, stlmnt_dt, yld_sign_cd, yld_pt"
)
ENH_PRE = (
    "msg_seq_nb, orig_msg_seq_nb, cusip_id, bond_sym_id, trd_exctn_dt, trd_exctn_tm, trd_rpt_dt, "
    "trd_rpt_tm, trc_st, asof_cd, rptd_pr, entrd_vol_qt, rpt_side_cd, cntra_mp_id"
)
_ENH_TEXT = [
    "cusip_id", "bond_sym_id", "trc_st", "asof_cd", "rpt_side_cd", "cntra_mp_id", "wis_fl",
    "spcl_trd_fl", "trdg_mkt_cd", "cmsn_trd", "buy_cpcty_cd", "sell_cpcty_cd", "lckd_in_ind",
    "rptg_party_type", "yld_sign_cd",
]

ENH_CTES = f"""
enh AS (
  SELECT {', '.join(_txt(c) for c in _ENH_TEXT)},
         trd_exctn_dt, {_secs('trd_exctn_tm')} AS trd_exctn_tm, trd_rpt_dt, {_secs('trd_rpt_tm')} AS trd_rpt_tm,
         stlmnt_dt, msg_seq_nb, orig_msg_seq_nb, {_num('rptd_pr')}, {_num('entrd_vol_qt')}, {_num('yld_pt')},
         days_to_sttl_ct
  FROM enh_reports),
e_post AS (SELECT * FROM enh WHERE cusip_id <> '' AND trd_rpt_dt >= {CUT}),
e_post_tr AS (SELECT * FROM e_post WHERE trc_st IN ('T', 'R')),
e_post_void AS (SELECT * FROM e_post WHERE trc_st IN ('X', 'C', 'Y')),
e_post_rec AS (
  SELECT * FROM e_post_tr t WHERE NOT EXISTS (
    SELECT 1 FROM e_post_void v WHERE v.cusip_id = t.cusip_id AND {_eq('v', 't', ['entrd_vol_qt', 'rptd_pr', 'trd_exctn_dt', 'trd_exctn_tm', 'rpt_side_cd', 'cntra_mp_id', 'msg_seq_nb'])})),
e_pre AS (SELECT * FROM enh WHERE cusip_id <> '' AND trd_rpt_dt < {CUT}),
e_pre_t AS (SELECT * FROM e_pre WHERE trc_st = 'T'),
e_pre_c AS (SELECT * FROM e_pre WHERE trc_st = 'C'),
e_pre_cancelled AS (
  SELECT * FROM e_pre_t t WHERE NOT EXISTS (
    SELECT 1 FROM e_pre_c c WHERE c.orig_msg_seq_nb = t.msg_seq_nb AND c.cusip_id = t.cusip_id
      AND {_eq('c', 't', ['trd_rpt_dt', 'rptd_pr', 'entrd_vol_qt', 'trd_exctn_dt', 'trd_exctn_tm'])})),
e_w AS (SELECT * FROM e_pre WHERE trc_st = 'W'),
e_links AS (
  SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, msg_seq_nb AS number, 'msg' AS flag FROM e_w
  UNION ALL SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, orig_msg_seq_nb, 'omsg' FROM e_w),
e_cnt AS (
  SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, number, count(*) AS napp, count(DISTINCT flag) AS ntype
  FROM e_links GROUP BY ALL),
e_ends AS (
  SELECT DISTINCT l.cusip_id, l.trd_exctn_dt, l.trd_exctn_tm, l.number, l.flag, c.napp
  FROM e_links l JOIN e_cnt c ON l.cusip_id = c.cusip_id AND l.trd_exctn_dt = c.trd_exctn_dt
    AND {_eq('l', 'c', ['trd_exctn_tm', 'number'])}
  WHERE c.ntype = 1),
e_k AS (
  SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, count(*) AS n_ends,
         count(*) FILTER (WHERE flag = 'msg') AS n_msg, count(*) FILTER (WHERE flag = 'omsg') AS n_omsg
  FROM e_ends GROUP BY ALL),
e_pairs1 AS (
  SELECT a.cusip_id, a.trd_exctn_dt, a.trd_exctn_tm, a.number AS last_nb, b.number AS root_nb
  FROM e_ends a JOIN e_ends b ON a.cusip_id = b.cusip_id AND a.trd_exctn_dt = b.trd_exctn_dt
    AND {_eq('a', 'b', ['trd_exctn_tm'])} AND a.flag = 'msg' AND b.flag = 'omsg'
  JOIN e_k k ON k.cusip_id = a.cusip_id AND k.trd_exctn_dt = a.trd_exctn_dt AND {_eq('k', 'a', ['trd_exctn_tm'])}
  WHERE k.n_ends = 2 AND k.n_msg = 1 AND k.n_omsg = 1),
e_pairs2 AS (
  SELECT e.cusip_id, e.trd_exctn_dt, e.trd_exctn_tm, e.number AS last_nb, w.orig_msg_seq_nb AS root_nb
  FROM e_ends e JOIN e_w w ON w.cusip_id = e.cusip_id AND w.trd_exctn_dt = e.trd_exctn_dt
    AND {_eq('w', 'e', ['trd_exctn_tm'])} AND w.msg_seq_nb = e.number
  WHERE e.flag = 'msg' AND e.napp > 1),
e_resolved AS (
  SELECT DISTINCT w.* REPLACE (p.root_nb AS orig_msg_seq_nb)
  FROM e_w w JOIN (SELECT * FROM e_pairs1 UNION ALL SELECT * FROM e_pairs2) p
    ON w.cusip_id = p.cusip_id AND w.trd_exctn_dt = p.trd_exctn_dt AND {_eq('w', 'p', ['trd_exctn_tm'])}
    AND w.msg_seq_nb = p.last_nb),
e_pc_distinct AS (SELECT DISTINCT * FROM e_pre_cancelled),
e_applied AS (
  SELECT * FROM e_pc_distinct t WHERE NOT EXISTS (
    SELECT 1 FROM e_resolved r WHERE r.cusip_id = t.cusip_id AND r.trd_exctn_dt = t.trd_exctn_dt
      AND r.orig_msg_seq_nb = t.msg_seq_nb)
  UNION ALL SELECT * FROM e_resolved),
e_rev AS (
  SELECT *, row_number() OVER (
    PARTITION BY cusip_id, bond_sym_id, trd_exctn_dt, entrd_vol_qt, rptd_pr, rpt_side_cd, cntra_mp_id
    ORDER BY trd_exctn_tm NULLS LAST, trd_rpt_dt NULLS LAST, trd_rpt_tm NULLS LAST, msg_seq_nb NULLS LAST) AS seq
  FROM e_applied WHERE asof_cd = 'R'),
e_trd AS (
  SELECT *, row_number() OVER (
    PARTITION BY cusip_id, bond_sym_id, trd_exctn_dt, entrd_vol_qt, rptd_pr, rpt_side_cd, cntra_mp_id
    ORDER BY trd_exctn_tm NULLS LAST, trd_rpt_dt NULLS LAST, trd_rpt_tm NULLS LAST, msg_seq_nb NULLS LAST) AS seq
  FROM e_applied WHERE asof_cd NOT IN ('R', 'X', 'D')),
e_pre_rev_removed AS (
  SELECT * EXCLUDE (seq) FROM e_trd t WHERE NOT EXISTS (
    SELECT 1 FROM e_rev r WHERE r.cusip_id = t.cusip_id AND r.seq = t.seq
      AND {_eq('r', 't', ['trd_exctn_dt', 'entrd_vol_qt', 'rptd_pr', 'rpt_side_cd', 'cntra_mp_id'])})),
e_stacked AS (SELECT {ENH_TX} FROM e_post_rec UNION ALL SELECT {ENH_TX} FROM e_pre_rev_removed),
e_tx AS (
  SELECT * FROM e_stacked s
  WHERE s.cntra_mp_id <> 'D' OR s.rpt_side_cd = 'S' OR (s.rpt_side_cd = 'B' AND NOT EXISTS (
    SELECT 1 FROM e_stacked d WHERE d.cntra_mp_id = 'D' AND d.rpt_side_cd = 'S' AND d.cusip_id = s.cusip_id
      AND {_eq('d', 's', ['entrd_vol_qt', 'rptd_pr', 'trd_exctn_dt'])})))"""


def _price_ctes(prefix: str, source: str, order: str) -> str:
    """Spike filter, medians by literal range join, band filter: CTEs ``{prefix}_kept``,
    ``{prefix}_med9``, ``{prefix}_filtered``."""
    return f"""
{prefix}_ch AS (
  SELECT *, lag(rptd_pr) OVER w AS _p1, lag(rptd_pr, 2) OVER w AS _p2, lead(rptd_pr) OVER w AS _nx
  FROM {source} WINDOW w AS (PARTITION BY cusip_id ORDER BY {order})),
{prefix}_pc AS (
  SELECT * EXCLUDE (_p1, _p2, _nx),
    CASE WHEN _p1 <> 0 THEN rptd_pr / _p1 - 1 END AS price_change,
    CASE WHEN _p2 <> 0 THEN _p1 / _p2 - 1 END AS price_change_lag,
    CASE WHEN rptd_pr <> 0 THEN _nx / rptd_pr - 1 END AS price_change_lead
  FROM {prefix}_ch),
{prefix}_kept AS (
  SELECT * EXCLUDE (price_change, price_change_lag, price_change_lead) FROM {prefix}_pc
  WHERE NOT coalesce(abs(price_change) > 0.1 AND abs((1 + price_change) * (1 + price_change_lead) - 1) < 0.1, false)),
{prefix}_bd AS (SELECT DISTINCT cusip_id, trd_exctn_dt FROM {prefix}_kept),
{prefix}_win AS (
  SELECT b.cusip_id, b.trd_exctn_dt, o.prev_4, o.next_4 FROM {prefix}_bd b LEFT JOIN offsets o ON o.cal_date = b.trd_exctn_dt),
{prefix}_med9 AS (
  SELECT w.cusip_id, w.trd_exctn_dt, median(k.rptd_pr) AS median_9, count(k.rptd_pr) AS n_prices
  FROM {prefix}_win w LEFT JOIN {prefix}_kept k
    ON k.cusip_id = w.cusip_id AND k.trd_exctn_dt BETWEEN w.prev_4 AND w.next_4
  GROUP BY ALL),
{prefix}_medd AS (
  SELECT cusip_id, trd_exctn_dt, median(rptd_pr) AS median_price, count(rptd_pr) AS n_prices
  FROM {prefix}_kept GROUP BY ALL),
{prefix}_filtered AS (
  SELECT k.*, d.median_price, m.median_9 FROM {prefix}_kept k
  JOIN {prefix}_medd d USING (cusip_id, trd_exctn_dt) JOIN {prefix}_med9 m USING (cusip_id, trd_exctn_dt)
  WHERE abs(CASE WHEN m.median_9 <> 0 THEN k.rptd_pr / m.median_9 END - 1) <= 0.1
    AND abs(CASE WHEN d.median_price <> 0 THEN k.rptd_pr / d.median_price END - 1) <= 0.1)"""


OFFSETS_CTE = """
offsets AS (
  SELECT c.cal_date, c.is_trading_day,
    (SELECT t.cal_date FROM trading_calendar t WHERE t.is_trading_day AND t.cal_date < c.cal_date
     ORDER BY t.cal_date DESC LIMIT 1 OFFSET 3) AS prev_4,
    (SELECT t.cal_date FROM trading_calendar t WHERE t.is_trading_day AND t.cal_date > c.cal_date
     ORDER BY t.cal_date LIMIT 1 OFFSET 3) AS next_4
  FROM trading_calendar c)"""

ENH_ORDER = "trd_exctn_dt, trd_exctn_tm NULLS LAST, msg_seq_nb NULLS LAST"
ENH_PRICE = _price_ctes("ep", "e_tx", ENH_ORDER)


def _vwap(source: str, by: str = "cusip_id, trd_exctn_dt") -> str:
    return f"""SELECT {by},
  CASE WHEN count(*) FILTER (WHERE entrd_vol_qt IS NULL OR rptd_pr IS NULL) = 0 AND sum(entrd_vol_qt) <> 0
       THEN sum(rptd_pr * entrd_vol_qt) / sum(entrd_vol_qt) END AS clean_price,
  CASE WHEN count(*) FILTER (WHERE entrd_vol_qt IS NULL) = 0 THEN sum(entrd_vol_qt) END AS volume,
  count(*) AS transaction_number
FROM {source} GROUP BY ALL"""


# ---------------------------------------------------------------- Academic

_A_POST_TEXT = [
    "cusip_id", "issue_sym_id", "trd_st_cd", "asof_cd", "rpt_side_cd", "rptg_party_gvp_id",
    "cntra_party_gvp_id", "wis_dstrd_cd", "spcl_pr_fl", "trdg_mkt_cd", "lckd_in_fl",
]
_A_PRE_TEXT = [
    "cusip_id", "bond_sym_id", "trc_st", "asof_cd", "rpt_side_cd", "rptg_side_gvp_mp_id", "cntra_gvp_id",
    "wis_cd", "spcl_pr_fl", "trdg_mkt_cd", "agu_trd_id",
]
A_TX = (
    "era, rec_ct_nb, cusip_id, bond_sym_id, trd_exctn_dt, trd_exctn_tm, trd_rpt_dt, trd_rpt_tm, trc_st, "
    "asof_cd, rptd_pr, entrd_vol_qt, rpt_side_cd, rptg_party_id, cntra_party_id, lckd_in_fl, wis_cd, "
    "spcl_pr_fl, trdg_mkt_cd"
)
REV_COLS = (
    "rec_ct_nb, cusip_id, bond_sym_id, trd_exctn_dt, exctn_tm, trd_rpt_dt, trd_rpt_tm, entrd_vol_qt, "
    "rptd_pr, rpt_side_cd, cntra_mp_id, rptg_mkt_mp_id"
)

ACAD_CTES = f"""
ap AS (
  SELECT rec_ct_nb, {', '.join(_txt(c) for c in _A_POST_TEXT)}, trd_exctn_dt, {_secs('exctn_tm')} AS exctn_tm,
    trd_rpt_dt, {_secs('trd_rpt_tm')} AS trd_rpt_tm, systm_cntrl_nb, {_num('rptd_pr')}, {_num('entrd_vol_qt')},
    CASE WHEN coalesce(rptg_party_gvp_id, '') <> '' THEN rptg_party_gvp_id ELSE coalesce(rptg_party_id, '') END AS rptg_party_id,
    CASE WHEN coalesce(cntra_party_gvp_id, '') <> '' THEN cntra_party_gvp_id ELSE coalesce(cntra_party_id, '') END AS cntra_party_id
  FROM acad_post_reports),
a_base AS (SELECT * FROM ap WHERE cusip_id <> ''),
a_tr AS (SELECT * FROM a_base WHERE trd_st_cd IN ('T', 'R') AND asof_cd <> 'R'),
a_xc AS (SELECT * FROM a_base WHERE trd_st_cd IN ('X', 'C')),
a_y AS (
  SELECT * FROM a_base y WHERE (trd_st_cd = 'Y' OR asof_cd = 'R') AND trd_exctn_dt >= {CUT}
    AND NOT EXISTS (SELECT 1 FROM a_xc x WHERE x.cusip_id = y.cusip_id AND x.trd_exctn_dt = y.trd_exctn_dt AND x.systm_cntrl_nb = y.systm_cntrl_nb)),
a_y_pre AS (
  SELECT * FROM a_base y WHERE (trd_st_cd = 'Y' OR asof_cd = 'R') AND trd_exctn_dt < {CUT}
    AND NOT EXISTS (SELECT 1 FROM a_xc x WHERE x.cusip_id = y.cusip_id AND x.trd_exctn_dt = y.trd_exctn_dt AND x.systm_cntrl_nb = y.systm_cntrl_nb)),
a_post_rec AS (
  SELECT 'post' AS era, rec_ct_nb, cusip_id, issue_sym_id AS bond_sym_id, trd_exctn_dt, exctn_tm AS trd_exctn_tm,
    trd_rpt_dt, trd_rpt_tm, trd_st_cd AS trc_st, asof_cd, rptd_pr, entrd_vol_qt, rpt_side_cd, rptg_party_id,
    cntra_party_id, lckd_in_fl, wis_dstrd_cd AS wis_cd, spcl_pr_fl, trdg_mkt_cd
  FROM a_tr t
  WHERE NOT EXISTS (SELECT 1 FROM a_xc x WHERE x.cusip_id = t.cusip_id AND x.trd_exctn_dt = t.trd_exctn_dt AND x.systm_cntrl_nb = t.systm_cntrl_nb)
    AND NOT EXISTS (SELECT 1 FROM a_y y WHERE y.cusip_id = t.cusip_id AND y.trd_exctn_dt = t.trd_exctn_dt AND y.systm_cntrl_nb = t.systm_cntrl_nb)),
apre AS (
  SELECT rec_ct_nb, {', '.join(_txt(c) for c in _A_PRE_TEXT)}, trd_exctn_dt, {_secs('exctn_tm')} AS exctn_tm,
    trd_rpt_dt, {_secs('trd_rpt_tm')} AS trd_rpt_tm, {_num('rptd_pr')}, {_num('entrd_vol_qt')},
    CASE WHEN coalesce(rptg_side_gvp_mp_id, '') <> '' THEN rptg_side_gvp_mp_id ELSE coalesce(rptg_mkt_mp_id, '') END AS rptg_mkt_mp_id,
    CASE WHEN coalesce(cntra_gvp_id, '') <> '' THEN cntra_gvp_id ELSE coalesce(cntra_mp_id, '') END AS cntra_mp_id
  FROM acad_pre_reports),
a_pre_t AS (SELECT * FROM apre WHERE cusip_id <> '' AND trc_st NOT IN ('C', 'N') AND asof_cd <> 'R'),
a_rev_all AS (
  SELECT {REV_COLS} FROM apre WHERE trc_st NOT IN ('C', 'N') AND asof_cd = 'R'
  UNION ALL
  SELECT rec_ct_nb, cusip_id, issue_sym_id, trd_exctn_dt, exctn_tm, trd_rpt_dt, trd_rpt_tm, entrd_vol_qt,
    rptd_pr, rpt_side_cd, cntra_party_id, rptg_party_id FROM a_y_pre),
a_rev AS (
  SELECT rec_ct_nb, cusip_id, min(bond_sym_id) AS bond_sym_id, trd_exctn_dt, exctn_tm, trd_rpt_dt, trd_rpt_tm,
    entrd_vol_qt, rptd_pr, rpt_side_cd, cntra_mp_id, rptg_mkt_mp_id
  FROM a_rev_all GROUP BY ALL),
a_rev_n AS (
  SELECT *, row_number() OVER (PARTITION BY cusip_id, trd_exctn_dt, rptd_pr, entrd_vol_qt, rpt_side_cd, cntra_mp_id, rptg_mkt_mp_id
    ORDER BY _ts NULLS LAST, exctn_tm NULLS LAST, rec_ct_nb NULLS LAST) AS seq
  FROM (SELECT *, CAST(trd_rpt_dt AS TIMESTAMP) + to_seconds(trd_rpt_tm) AS _ts FROM a_rev)),
a_pre_t_n AS (
  SELECT *, row_number() OVER (PARTITION BY cusip_id, trd_exctn_dt, rptd_pr, entrd_vol_qt, rpt_side_cd, cntra_mp_id, rptg_mkt_mp_id
    ORDER BY _ts NULLS LAST, exctn_tm NULLS LAST, rec_ct_nb NULLS LAST) AS seq
  FROM (SELECT *, CAST(trd_rpt_dt AS TIMESTAMP) + to_seconds(trd_rpt_tm) AS _ts FROM a_pre_t)),
a_pairs AS (
  SELECT DISTINCT ON (t.rec_ct_nb, t.trd_exctn_dt, t.cusip_id)
    t.rec_ct_nb, t.cusip_id, t.trd_exctn_dt, t.trd_rpt_dt, t.rptd_pr, t.entrd_vol_qt, t.rpt_side_cd, t.cntra_mp_id
  FROM a_pre_t_n t JOIN a_rev_n r ON r.cusip_id = t.cusip_id AND r.seq = t.seq
    AND {_eq('r', 't', ['trd_exctn_dt', 'rptd_pr', 'entrd_vol_qt', 'rpt_side_cd', 'cntra_mp_id'])}
  WHERE r._ts >= t._ts),
a_pre_rec AS (
  SELECT 'pre' AS era, rec_ct_nb, cusip_id, bond_sym_id, trd_exctn_dt, exctn_tm AS trd_exctn_tm, trd_rpt_dt,
    trd_rpt_tm, trc_st, asof_cd, rptd_pr, entrd_vol_qt, rpt_side_cd, rptg_mkt_mp_id AS rptg_party_id,
    cntra_mp_id AS cntra_party_id, agu_trd_id AS lckd_in_fl, wis_cd, spcl_pr_fl, trdg_mkt_cd
  FROM a_pre_t t WHERE NOT EXISTS (
    SELECT 1 FROM a_pairs p WHERE p.cusip_id = t.cusip_id
      AND {_eq('p', 't', ['trd_exctn_dt', 'entrd_vol_qt', 'rptd_pr', 'rpt_side_cd', 'cntra_mp_id', 'rec_ct_nb', 'trd_rpt_dt'])})),
a_rec AS (SELECT * FROM a_post_rec UNION ALL SELECT * FROM a_pre_rec),
a_kept AS (SELECT *, 0 AS is_mirror FROM a_rec WHERE rptg_party_id <> cntra_party_id),
a_tx AS (
  SELECT * FROM a_kept
  UNION ALL
  SELECT * REPLACE (cntra_party_id AS rptg_party_id, rptg_party_id AS cntra_party_id,
    CASE WHEN rpt_side_cd = 'B' THEN 'S' ELSE 'B' END AS rpt_side_cd, 1 AS is_mirror)
  FROM a_kept WHERE lckd_in_fl IN ('Y', 'G', 'Q')),
a_sells AS (
  SELECT *, row_number() OVER (PARTITION BY cusip_id, trd_exctn_dt, rptd_pr, entrd_vol_qt, cntra_party_id, rptg_party_id
    ORDER BY trd_exctn_tm NULLS LAST, rec_ct_nb NULLS LAST, is_mirror, era) AS seq
  FROM a_tx WHERE rpt_side_cd = 'S' AND cntra_party_id NOT IN ('C', 'A')),
a_buys AS (
  SELECT *, row_number() OVER (PARTITION BY cusip_id, trd_exctn_dt, rptd_pr, entrd_vol_qt, cntra_party_id, rptg_party_id
    ORDER BY trd_exctn_tm NULLS LAST, rec_ct_nb NULLS LAST, is_mirror, era) AS seq
  FROM a_tx WHERE rpt_side_cd = 'B' AND cntra_party_id NOT IN ('C', 'A')),
a_dedup AS (
  SELECT * FROM a_tx WHERE cntra_party_id IN ('C', 'A')
  UNION ALL SELECT * EXCLUDE (seq) FROM a_buys
  UNION ALL SELECT * EXCLUDE (seq) FROM a_sells s WHERE NOT EXISTS (
    SELECT 1 FROM a_buys b WHERE b.cusip_id = s.cusip_id AND b.seq = s.seq
      AND {_eq('b', 's', ['trd_exctn_dt', 'rptd_pr', 'entrd_vol_qt'])}
      AND b.rptg_party_id = s.cntra_party_id AND b.cntra_party_id = s.rptg_party_id))"""

ACAD_ORDER = "trd_exctn_dt, trd_exctn_tm NULLS LAST, rec_ct_nb NULLS LAST, is_mirror, era"
ACAD_PRICE = _price_ctes("ak", "a_dedup", ACAD_ORDER)

_BASE = (
    "wis_cd <> 'Y' AND spcl_pr_fl <> 'Y' AND trdg_mkt_cd <> 'P1' AND rptd_pr IS NOT NULL "
    "AND coalesce(entrd_vol_qt * rptd_pr / 100 >= 10000, false)"
)
_BIG = "coalesce(entrd_vol_qt * rptd_pr / 100 >= 100000, false)"
_SAMPLES = {
    "complete": "true",
    "clean": _BASE,
    "clean_100k": f"{_BASE} AND {_BIG}",
    "clean_customers": f"{_BASE} AND cntra_party_id = 'C'",
    "clean_sell": f"{_BASE} AND rpt_side_cd = 'S'",
    "clean_buy": f"{_BASE} AND rpt_side_cd = 'B'",
    "clean_sell_customer": f"{_BASE} AND {_BIG} AND cntra_party_id = 'C' AND rpt_side_cd = 'B'",
    "clean_buy_customer": f"{_BASE} AND {_BIG} AND cntra_party_id = 'C' AND rpt_side_cd = 'S'",
}
A_SAMPLES_UNION = " UNION ALL ".join(
    f"SELECT '{name}' AS sample, * FROM ak_filtered WHERE {cond}" for name, cond in _SAMPLES.items()
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


QUERIES: dict[str, str] = {
    "status_code_counts": "SELECT trc_st, count(*) AS n_reports FROM enh_reports GROUP BY trc_st",
    "enhanced_post_reconciled": _with(ENH_CTES) + f"SELECT {ENH_TX} FROM e_post_rec",
    "enhanced_pre_cancelled": _with(ENH_CTES) + f"SELECT {ENH_PRE} FROM e_pre_cancelled",
    "enhanced_cancel_match_count": _with(ENH_CTES) + f"""
SELECT count(*) AS n_cancels,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e_pre_t t WHERE c.orig_msg_seq_nb = t.msg_seq_nb AND c.cusip_id = t.cusip_id
    AND {_eq('c', 't', ['trd_rpt_dt', 'rptd_pr', 'entrd_vol_qt', 'trd_exctn_dt', 'trd_exctn_tm'])})) AS n_matched
FROM e_pre_c c""",
    "enhanced_correction_resolution": _with(ENH_CTES) + f"SELECT {ENH_PRE} FROM e_resolved",
    "enhanced_corrections_applied": _with(ENH_CTES) + f"SELECT {ENH_PRE} FROM e_applied",
    "enhanced_pre_reversals_removed": _with(ENH_CTES) + f"SELECT {ENH_PRE} FROM e_pre_rev_removed",
    "enhanced_transactions": _with(ENH_CTES) + "SELECT * FROM e_tx",
    "price_spike_filter": _with(ENH_CTES, OFFSETS_CTE, ENH_PRICE) + f"SELECT {ENH_TX} FROM ep_kept",
    "rolling_median_nine_day": _with(ENH_CTES, OFFSETS_CTE, ENH_PRICE) + "SELECT * FROM ep_med9",
    "daily_median_price": _with(ENH_CTES, OFFSETS_CTE, ENH_PRICE) + "SELECT * FROM ep_medd",
    "median_band_filter": _with(ENH_CTES, OFFSETS_CTE, ENH_PRICE) + f"SELECT {ENH_TX}, median_price, median_9 FROM ep_filtered",
    "daily_vwap": _with(ENH_CTES, OFFSETS_CTE, ENH_PRICE) + _vwap("ep_filtered"),
    "enhanced_daily_panel": _with(ENH_CTES, OFFSETS_CTE, ENH_PRICE) + _vwap(
        "(SELECT * FROM ep_filtered WHERE wis_fl <> 'Y' AND spcl_trd_fl <> 'Y' AND trdg_mkt_cd <> 'P1' AND rptd_pr IS NOT NULL)"
    ),
    "trading_day_offsets": _with(OFFSETS_CTE) + "SELECT cal_date, is_trading_day, prev_4, next_4 FROM offsets",
    "academic_post_reconciled": _with(ACAD_CTES) + "SELECT * FROM a_post_rec",
    "academic_pre_reversal_set": _with(ACAD_CTES) + f"SELECT {REV_COLS} FROM a_rev",
    "academic_reversal_pairs": _with(ACAD_CTES) + "SELECT * FROM a_pairs",
    "academic_pre_reconciled": _with(ACAD_CTES) + "SELECT * FROM a_pre_rec",
    "academic_transactions": _with(ACAD_CTES) + f"SELECT {A_TX} FROM a_tx",
    "academic_interdealer_dedup": _with(ACAD_CTES) + f"SELECT {A_TX} FROM a_dedup",
    "academic_price_filtered_trades": _with(ACAD_CTES, OFFSETS_CTE, ACAD_PRICE) + f"SELECT {A_TX}, median_price, median_9 FROM ak_filtered",
    "academic_daily_panels": _with(ACAD_CTES, OFFSETS_CTE, ACAD_PRICE) + _vwap(
        f"({A_SAMPLES_UNION})", "sample, cusip_id, trd_exctn_dt"
    ),
}
