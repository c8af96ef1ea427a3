"""Matching helpers: null-safe key joins, and one shuffle key for several windows.

Reports amend each other by equal trade terms, and a missing term must match a missing term.
``cusip_id`` is compared with plain ``=`` (it is never blank on matched rows), which keeps the
join partitioned on the bond; the other keys compare null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLAIN_KEYS = frozenset({"cusip_id"})


def key_condition(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    plain: frozenset[str] = PLAIN_KEYS,
) -> Column:
    """``left.a <=> right.b`` for each pair, plain ``=`` for the named always-present keys."""
    cond = None
    for lcol, rcol in pairs:
        lc, rc = left[lcol], right[rcol]
        term = (lc == rc) if (lcol in plain and rcol in plain) else lc.eqNullSafe(rc)
        cond = term if cond is None else cond & term
    return cond


def _pairs(keys: Sequence[str | tuple[str, str]]) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else k for k in keys]


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Rows of ``left`` with at least one row of ``right`` equal on ``keys`` (NULL matching NULL)."""
    pairs = _pairs(keys)
    r = right.select(*[F.col(rc).alias(f"__r{i}") for i, (_, rc) in enumerate(pairs)])
    renamed = [(lc, f"__r{i}") for i, (lc, _) in enumerate(pairs)]
    return left.join(r, key_condition(left, r, renamed, _plain_renamed(pairs)), "left_semi")


def _plain_renamed(pairs: list[tuple[str, str]]) -> frozenset[str]:
    plain = set()
    for i, (lc, rc) in enumerate(pairs):
        if lc in PLAIN_KEYS and rc in PLAIN_KEYS:
            plain.update({lc, f"__r{i}"})
    return frozenset(plain)


def nulls_last(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def terms_key(cols: Sequence[str]) -> Column:
    """A bigint hash of match terms, to hash-partition a table once for several windows.

    Windows over double-valued keys partition on normalised floats, which a plain
    ``repartition`` on the raw columns does not satisfy. Leading every window with this key
    (which the terms determine, so groups are unchanged) and repartitioning on it lets all the
    windows share one shuffle. Adding 0.0 maps -0.0 to 0.0, as grouping does.
    """
    return F.xxhash64(*[F.col(c) + F.lit(0.0) if c in ("rptd_pr", "entrd_vol_qt") else F.col(c) for c in cols])
