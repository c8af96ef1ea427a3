"""Quality scores by logistic regression on hashed word n-grams, trained with FTRL-proximal updates.

Words and runs of signs are the tokens; a text's features are the hashed single tokens and pairs of
neighbours, each weighted by its share of the text. Scoring is a sparse dot product with the trained
weights, one text at a time.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bondtape.llm.pieces import Memo

BITS = 18
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_AGAIN = zlib.crc32(b"a word that repeats the one before")


class Model(NamedTuple):
    """Weights by hash bucket, and the intercept."""

    weights: np.ndarray
    intercept: float


def _hashes(word: str) -> bytes:
    return np.array([zlib.crc32(t.encode()) for t in _TOKEN.findall(word)], np.uint32).tobytes()


def features(text: str, hashes: Memo) -> np.ndarray:
    """The hash bucket of every token and every pair of neighbours, repeats included."""
    tokens = np.frombuffer(b"".join(map(hashes.__getitem__, text.split())), np.uint32).copy()
    # A word that follows itself says more as a repetition than as that word.
    tokens[1:][tokens[1:] == tokens[:-1]] = _AGAIN
    pairs = (tokens[:-1] * np.uint32(0x9E3779B1)) ^ (tokens[1:] * np.uint32(0x85EBCA77))
    mixed = np.concatenate([tokens, pairs]) * np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(32 - BITS)


def score(model: Model, buckets: np.ndarray) -> float:
    """The probability that a text with these features is good."""
    z = model.intercept + (float(model.weights[buckets].mean()) if len(buckets) else 0.0)
    return float(1 / (1 + np.exp(-z)))


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, float]], passes: int = 8, alpha: float = 10.0, l1: float = 1e-4, l2: float = 1e-4) -> Model:
    """Follow-the-regularised-leader over (buckets, shares, label) rows, ``passes`` times.

    Without rows all weights are 0 and every score is 0.5.
    """
    z, n, bias_z, bias_n = np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / (l2 + np.sqrt(n) / alpha))

    for turn in range(passes):
        for at in np.random.default_rng(turn).permutation(len(rows)):
            buckets, shares, label = rows[at]
            w = weights(z[buckets], n[buckets])
            bias = -bias_z / (1 + np.sqrt(bias_n) / 0.1)
            error = 1 / (1 + np.exp(-np.clip(bias + w @ shares, -30, 30))) - label
            step = error * shares
            z[buckets] += step - (np.sqrt(n[buckets] + step**2) - np.sqrt(n[buckets])) / alpha * w
            n[buckets] += step**2
            bias_z += error - (np.sqrt(bias_n + error**2) - np.sqrt(bias_n)) / 0.1 * bias
            bias_n += error**2
    return Model(weights(z, n).astype(np.float32), float(-bias_z / (1 + np.sqrt(bias_n) / 0.1)))


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> Model:
    """Learns from up to ``sample`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and quality (1: good, 0: bad; others are left out). Only the sparse features
    of the drawn documents reach the driver, from whole texts.
    """
    drawn = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").selectExpr("doc_id AS labelled_id", "CAST(quality AS double) AS label")
    drawn = drawn.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).select("text", "label")

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memo(_hashes, 1 << 16)
        for batch in batches:
            for text, label in zip(*batch.columns):
                buckets, times = np.unique(features(text.as_py() or "", hashes), return_counts=True)
                shares = (times / max(1, times.sum())).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"b": [buckets.tobytes()], "s": [shares.tobytes()], "label": [label.as_py()]})

    found = texts.mapInArrow(sparse, "b binary, s binary, label double").toLocalIterator()
    rows = [(np.frombuffer(b, np.uint32), np.frombuffer(s, np.float32), label) for b, s, label in found]
    return fit_ftrl(sorted(rows, key=lambda r: (r[2], len(r[0]), r[0].tobytes())))


def with_scores(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text in the double column ``name``, replaced if present.

    A null or empty text gets the score of the intercept alone. Repeated rows are scored alike.
    """
    docs = docs.drop(name)
    weights = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memo(_hashes, 1 << 16)
        for batch in batches:
            scores = pa.array((score(weights.value, features(t.as_py() or "", hashes)) for t in batch.column(text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return docs.mapInArrow(rate, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
