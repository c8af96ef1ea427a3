"""A set of keys as a table of bits, small enough for every task whatever the number of keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def bit_table(keys: DataFrame, slot: Column, bits: int = BITS) -> np.ndarray:
    """2 ** ``bits`` bits, of which those are set that ``slot`` gives for a row of ``keys``.

    ``slot`` is a hash of whole numbers from 0; its lower ``bits`` bits count. Keys that share a bit can't be
    told apart, so a test has false positives, more of them the more keys there are, but never misses a key.
    """
    at = slot.bitwiseAND(F.lit((1 << bits) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    words = keys.select((at / 64).cast("long").alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << bits - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def may_have(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the bit of each of ``slots`` is set."""
    slots = slots & (len(table) * 64 - 1)
    return (table[slots >> 6] >> (slots & 63) & 1).astype(bool)
