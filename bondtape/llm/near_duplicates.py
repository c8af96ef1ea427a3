"""Near-duplicate documents by SetSketch registers, confirmed on the full shingle sets.

A register holds the smallest of many exponentially distributed hash values on an exponential scale.
Registers merge by taking the larger value, and two sets agree in a register about as often as they
share elements. The steps:

1. Documents with the same set of shingles become one entry, whatever their number.
2. Entries that agree in a whole band of registers meet in a bucket. Each is compared with the first
   few of its bucket, so that a bucket of n gives a multiple of n pairs, not its square.
3. A pair goes on if the maximum-likelihood estimate from all registers allows it, and becomes a link
   if the full sets confirm it. Links form groups.
4. In buckets where more than one group is left, what stands outside the main group is compared with
   all others of the bucket, in blocks of bounded size. Only links come out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondtape.llm.bit_table import bit_table, may_have
from bondtape.llm.components import components
from bondtape.llm.pieces import Memo, in_batches
from bondtape.llm.scratch import saved

REGISTERS, BAND = 128, 4
BASE, RATE, TOP = 1.001, 20.0, 65535
_FACTORS = np.random.default_rng(0).integers(1 << 62, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(1).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _word_hash(word: bytes) -> bytes:
    return xxhash.xxh3_64_digest(word)


def shingles(text: bytes, width: int, hashes: Memo) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; a shorter text is one run."""
    words = np.frombuffer(b"".join(map(hashes.__getitem__, text.lower().split())), np.uint64)
    runs = len(words) - width + 1
    if runs < 1:
        words, width, runs = (np.concatenate([words, np.full(width - len(words), len(words), np.uint64)]), width, 1) if len(words) else (words, width, 0)
    total = np.zeros(max(runs, 0), np.uint64)
    for k in range(width if runs else 0):
        total += words[k : k + runs] * _PLACES[k]
    total ^= total >> np.uint64(32)
    total *= _PLACES[-1]
    total ^= total >> np.uint64(29)
    return np.unique(total)


def registers(elements: np.ndarray) -> np.ndarray:
    """The SetSketch of a set of 64-bit hashes; an empty set gives zeros."""
    if not len(elements):
        return np.zeros(REGISTERS, np.uint16)
    least = np.full(REGISTERS, ~np.uint64(0))
    for at in range(0, len(elements), 2048):
        np.minimum(least, (_FACTORS[:, None] * elements[at : at + 2048]).min(axis=1), out=least)
    exponential = -np.log1p(-np.minimum((least + 0.5) / 2.0**64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def likeliest_jaccard(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of row pairs of register matrices, given the set sizes.

    The likelihood is that of the numbers of registers that are larger left, larger right, and equal.
    """
    more, less = (left > right).sum(-1)[..., None], (left < right).sum(-1)[..., None]
    share = (n_left / (n_left + n_right))[..., None]
    grid = np.linspace(0, 1, 101)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = chance(share - (1 - share) * grid), chance((1 - share) - share * grid)
    value = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.clip(1 - up - down, 1e-9, 1))
    return grid[value.argmax(-1)]


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set, and its registers, for every row with an id."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memo(_word_hash, 1 << 16)
        for batch in batches:
            sets = [shingles(t.as_py(), width, hashes) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([registers(s).tobytes() for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "registers"],
            )

    return _texts(docs).mapInArrow(sketch, f"doc_id {kind}, n_shingles long, digest binary, registers binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _sets(docs: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """id and the sorted shingle hashes, in one binary value, of the documents whose id is in ``needed``.

    Nearly all others are sorted out by a table of bits before their texts are cut, so that their sets don't travel.
    """
    slot = lambda name: F.xxhash64(F.col(name).cast("long"))
    held = docs.sparkSession.sparkContext.broadcast(bit_table(needed, slot("id")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, schema = Memo(_word_hash, 1 << 16), pa.schema([("id", pa.int64()), ("elements", pa.binary())])
        for batch in batches:
            batch = batch.filter(pa.array(may_have(held.value, batch.column("slot").to_numpy())))
            rows = ((i.as_py(), shingles(t.as_py(), width, hashes).tobytes()) for i, t in zip(batch.column("id"), batch.column("text")))
            yield from in_batches(rows, schema, lambda r: 16 + len(r[1]))

    texts = _texts(docs).select(F.col("doc_id").cast("long").alias("id"), "text", slot("doc_id").alias("slot"))
    return texts.mapInArrow(collect, "id long, elements binary").join(needed, "id", "left_semi")


def _linked(left: bytes, right: bytes, percent: int) -> bool:
    a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _matrix(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint16).reshape(-1, REGISTERS)


def _candidates(entries: DataFrame, percent: int, firsts: int) -> DataFrame:
    """Pairs (a, b) of each entry with the first few of its buckets; members of larger buckets as (a, bucket)."""

    def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = REGISTERS // BAND
            rows = batch.column("registers").to_pylist()
            keys = [int.from_bytes(xxhash.xxh3_64_digest(bytes([k]) + r[8 * k : 8 * k + 8]), "big", signed=True) for r in rows for k in range(bands)]
            repeat = np.repeat(np.arange(len(rows)), bands)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column("id").take(repeat), batch.column("n").take(repeat)], ["bucket", "id", "n"])

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*frames, pd.DataFrame({"bucket": [], "id": [], "n": []})], ignore_index=True)
        bucket, ids, n = (rows[c].to_numpy(np.int64) for c in ("bucket", "id", "n"))
        order = np.lexsort((ids * np.int64(-7046029254386353131) ^ bucket, bucket))  # another order in each bucket
        bucket, ids, n = bucket[order], ids[order], n[order]
        start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.empty(0, np.int64)
        size = np.diff(np.r_[start, len(bucket)])
        first, sizes = np.repeat(start, size), np.repeat(size, size)
        at = np.arange(len(bucket))
        for k in range(firsts):
            later = at[at > first + k]
            other = first[later] + k
            close = 100 * np.minimum(n[later], n[other]) >= percent * np.maximum(n[later], n[other])
            a, b = ids[later[close]], ids[other[close]]
            yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b), "bucket": 0})
        large = sizes > firsts + 1
        yield pd.DataFrame({"a": ids[large], "b": -1, "bucket": bucket[large]})

    keys = entries.select("id", "n", "registers").mapInArrow(band_keys, "bucket long, id long, n long")
    return keys.repartition("bucket").mapInPandas(meet, "a long, b long, bucket long")


def _confirmed(pairs: DataFrame, entries: DataFrame, docs: DataFrame, width: int, percent: int, least: float) -> DataFrame:
    """The pairs whose registers allow a link and whose full sets confirm it."""

    def possible(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield f.loc[likeliest_jaccard(_matrix(f["r_a"]), _matrix(f["r_b"]), f["n_a"].to_numpy(), f["n_b"].to_numpy()) >= least, ["a", "b"]]

    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield f.loc[[_linked(x, y, percent) for x, y in zip(f["e_a"], f["e_b"])], ["a", "b"]]

    side = lambda s: entries.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("registers").alias(f"r_{s}"))
    close = saved(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(possible, "a long, b long"))
    needed = saved(close.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    held = saved(_sets(docs, needed, width))
    part = lambda s: held.select(F.col("id").alias(s), F.col("elements").alias(f"e_{s}"))
    return close.join(part("a"), "a").join(part("b"), "b").mapInPandas(confirm, "a long, b long")


def _left_over(members: DataFrame, groups: DataFrame, entries: DataFrame, docs: DataFrame, width: int, percent: int, least: float, block: int) -> DataFrame:
    """Links between groups that still share a large bucket."""
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("rows")).groupBy("bucket")
    mixed = parts.agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.sum("rows").alias("size"), F.count("*").alias("groups"))
    rows = saved(placed.join(mixed.where("groups > 1").drop("groups"), "bucket"))
    held = saved(entries.join(_sets(docs, saved(rows.select("id").distinct()), width), "id"))
    # Block i of all members meets block j of those outside the main group.
    blocks, own = F.ceil(F.col("size") / block).cast("int"), F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / block)).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    inside = rows.select("*", own.alias("i"), F.explode(every).alias("j"), F.lit(False).alias("outside"))
    outside = rows.where("component <> main").select("*", F.explode(every).alias("i"), own.alias("j"), F.lit(True).alias("outside"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        outer, rows = rows[rows["outside"]], rows[~rows["outside"]]
        found = []
        if len(outer) and len(rows):
            every, sizes, group, ids, elements = _matrix(rows["registers"]), *(rows[c].to_numpy() for c in ("n", "component", "id", "elements"))
            for x in outer.itertuples():
                close = (group != x.component) & (100 * np.minimum(sizes, x.n) >= percent * np.maximum(sizes, x.n))
                at = np.flatnonzero(close)
                mine = np.frombuffer(x.registers, np.uint16)
                at = at[(every[at] == mine).mean(axis=1) >= least - 0.05]
                likely = likeliest_jaccard(every[at], mine, sizes[at], np.full(len(at), x.n)) if len(at) else np.empty(0)
                linked = set()
                for k in at[np.argsort(-likely, kind="stable")][: int((likely >= least).sum())]:
                    if group[k] not in linked and _linked(x.elements, elements[k], percent):
                        linked.add(group[k])
                        found.append((x.id, ids[k]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return inside.unionByName(outside).join(held, "id").groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, width: int = 5, firsts: int = 2, least: float = 0.5, block: int = 2000) -> DataFrame:
    """Groups of documents linked by 100 * shared shingles >= ``percent`` * shingles of either.

    Words are cut at ASCII white space, with A-Z in lower case; a text shorter than ``width`` words is
    one shingle. Returns one row per row of ``docs`` with an id: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (whether that is the row's own id). Documents
    without words are linked with nothing. Rows with a null id are left out; rows that repeat an id are
    returned each, and the group counts them as one. doc_id must be a whole number; other columns are
    ignored. A link is missed only if its documents agree in no band (about 5 in a million at a
    similarity of 0.75), or if their estimate is below ``least`` (more than five standard errors off).
    """
    seen = saved(sketches(docs, width).withColumn("doc_id", F.col("doc_id").cast("long")))
    full = seen.where("n_shingles > 0")
    entries = saved(full.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")))
    found = saved(_candidates(entries, percent, firsts))
    links = saved(_confirmed(found.where("b >= 0").select("a", "b").distinct(), entries, docs, width, percent, least))
    groups = components(links)
    members = found.where("b < 0").select(F.col("a").alias("id"), "bucket")
    more = _left_over(members, groups, entries, docs, width, percent, least, block)
    groups = components(groups.toDF("a", "b").union(more))
    names = entries.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    named = seen.drop("registers").join(names, "digest", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return named.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
