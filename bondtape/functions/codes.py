"""Code and identifier handling.

Trade reports leave most codes empty. Some deliveries write an empty code as ``''`` and others
as NULL; every rule of the cleaning treats both as "blank". Normalising to ``''`` once, at the
edge, keeps tests such as ``asof_cd != 'R'`` true for ordinary trades (a NULL would drop them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def blank(col: Column | str) -> Column:
    """A text column with NULL read as the blank code ``''``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def is_blank(col: Column | str) -> Column:
    """True for ``''`` and NULL."""
    return blank(col) == F.lit("")


def nan_to_null(col: Column | str) -> Column:
    """A double column with NaN read as missing, so NaN never passes a comparison."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def resolve_give_up(party: str, give_up: str) -> Column:
    """The party that bears the trade: the give-up id when one is given, else the party id."""
    return F.when(~is_blank(give_up), F.col(give_up)).otherwise(blank(party))


def blank_all_text(df: DataFrame, keep_null: tuple[str, ...] = ()) -> DataFrame:
    """Blank every string column and turn NaN doubles into NULL, in one projection."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name in keep_null:
            cols.append(F.col(name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(blank(name).alias(name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
