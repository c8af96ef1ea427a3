"""Every query with reference SQL matches it on the smallest tables and on the odd tables."""

import collections
import datetime
import math

import duckdb
import pytest

from bondtape.plans import academic, enhanced, feed, reference_sql

TABLES = ["acad_post_reports", "acad_pre_reports", "enh_reports", "bond_snapshots", "trading_calendar", "feed_lines"]
MODULES = (academic, enhanced, feed)


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, tables, name):
    root, con = tables
    cur = con.execute(reference_sql.QUERIES[name])
    cols = [d[0] for d in cur.description]
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())
    got = collections.Counter(tuple(_norm(r[c]) for c in cols) for r in _query(name)(spark, root).collect())
    assert got == expected
