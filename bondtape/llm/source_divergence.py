"""How the sources of a language differ in their words, over all terms that are frequent enough to count.

Only terms in ``min_docs`` documents of a language or more are kept, and most distinct terms are rare. They
are sorted out by their beginnings: the documents with a term that starts with some bytes are at least as
many as those with the term itself. Each level counts the documents of longer beginnings, but only of those
whose shorter ones were frequent, until none is left that isn't a whole term. A last pass counts the terms
that remain, by source.

Tasks count by 64-bit hashes of beginnings and send packed arrays, dealt by the hash. What a task has to know
of the level before is a table of bits of fixed size. Beginnings that share a bit with a frequent one are
counted on, and the last pass decides by exact counts.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondtape.llm.pieces import in_batches
from bondtape.llm.scratch import saved

# Terms are runs of letters A-Z, in lower case, and of characters beyond ASCII; all else separates them.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BITS = 26  # the table of frequent beginnings has 2 ** 26 bits
_SMOOTHING = 5


class Terms:
    """The terms of some texts, in order, with a running hash of each one's beginning."""

    def __init__(self, texts: list[bytes], seeds: np.ndarray):
        self.bytes = b" ".join([b"", *texts, b""]).translate(_TERM_BYTES)
        self.flat = np.frombuffer(self.bytes, np.uint8)
        letters = self.flat != 32
        edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        self.start, self.length = edges[::2], edges[1::2] - edges[::2]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.doc = np.searchsorted(ends, self.start)
        self.hash = seeds[self.doc]

    def extend(self, begin: int, end: int | None = None) -> None:
        """Takes the bytes from ``begin`` to ``end`` into the hashes. A space closes a whole term."""
        at = np.arange(len(self.start))
        for k in range(begin, int(self.length.max(initial=0)) + 1 if end is None else end):
            at = at[self.length[at] >= k]
            if not len(at):
                break
            self.hash[at] = (self.hash[at] + self.flat[self.start[at] + k]) * _FACTOR

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("start", "length", "doc", "hash"):
            setattr(self, name, getattr(self, name)[chosen])


def _is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - _BITS)
    return (table[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    return np.flatnonzero(np.r_[True, functools.reduce(np.logical_or, (k[1:] != k[:-1] for k in sorted_keys))]) if len(sorted_keys[0]) else np.empty(0, int)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, start = keys[order], _runs(keys[order])
    return keys[start], np.add.reduceat(counts[order], start) if len(start) else counts


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The part of sorted keys that belongs to each bucket."""
    cuts = np.searchsorted(keys >> np.uint64(64 - buckets.bit_length() + 1), np.arange(buckets + 1)) if buckets > 1 else [0, len(keys)]
    return ((b, slice(cuts[b], cuts[b + 1])) for b in range(buckets) if cuts[b] < cuts[b + 1])


def _named(docs: DataFrame) -> DataFrame:
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return docs.select(blank("lang"), blank("source"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _terms(batch: pa.RecordBatch) -> tuple[list[str], Terms]:
    langs = batch.column("lang").to_pylist()
    seeds = {lang: zlib.crc32(lang.encode()) + 1 for lang in set(langs)}
    return langs, Terms(batch.column("text").to_pylist(), np.array([seeds[lang] for lang in langs], np.uint64))


def _frequent(docs: DataFrame, before: int, length: int, passed: np.ndarray | None, min_docs: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the frequent beginnings of ``length`` bytes that go on, and of the frequent terms that are shorter.

    Only terms count that go on after ``before`` bytes and whose beginning up to there is in ``passed``.
    """
    held = docs.sparkSession.sparkContext.broadcast(passed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, parts, size = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary())]), [], 0

        def packed() -> Iterator[tuple]:
            keys, docs = _summed(*map(np.concatenate, zip(*parts)))
            return ((b, keys[part].tobytes(), docs[part].tobytes()) for b, part in _dealt(keys, buckets))

        for batch in batches:
            _, terms = _terms(batch)
            if before:
                terms.keep(terms.length >= before)
                terms.extend(0, before)
                terms.keep(_is_set(held.value, terms.hash))
            terms.extend(before, length)
            keys = terms.hash & ~np.uint64(1) | (terms.length < length)  # the last bit marks whole terms
            order = np.argsort(keys, kind="stable")
            keys = keys[order][_runs(keys[order], terms.doc[order])]  # once for each document
            start = _runs(keys)
            parts.append((keys[start], np.diff(np.r_[start, len(keys)])))
            size += len(start)
            if size > 4_000_000:
                yield from in_batches(packed(), schema, lambda r: len(r[1]))
                parts, size = [], 0
        if parts:
            yield from in_batches(packed(), schema, lambda r: len(r[1]))

    def bits(rows: pd.DataFrame) -> pd.DataFrame:
        keys, docs = _summed(np.frombuffer(b"".join(rows["keys"]), np.uint64), np.frombuffer(b"".join(rows["docs"]), np.int64))
        keys, width = keys[docs >= min_docs], (1 << _BITS) // buckets
        tables = []
        for whole in (0, 1):
            table = np.zeros(width, bool)
            table[(keys[keys & np.uint64(1) == whole] >> np.uint64(64 - _BITS)) % np.uint64(width)] = True
            tables.append(np.packbits(table).tobytes() if table.any() else b"")
        return pd.DataFrame({"bucket": rows["bucket"][:1], "goes_on": tables[:1], "whole": tables[1:]})

    found = _named(docs).mapInArrow(count, "bucket int, keys binary, docs binary").groupBy("bucket").applyInPandas(bits, "bucket int, goes_on binary, whole binary")
    tables = np.zeros((2, buckets, (1 << _BITS - 3) // buckets), np.uint8)
    for bucket, *parts in found.toLocalIterator():
        for table, part in zip(tables, parts):
            if part:
                table[bucket] = np.frombuffer(part, np.uint8)
    return tables[0].ravel(), tables[1].ravel()


def frequent_terms(docs: DataFrame, min_docs: int = 30, first: int = 6) -> DataFrame:
    """The terms in at least ``min_docs`` documents of their language, in blocks: lang, terms, sources, totals and counts.

    ``totals`` are the occurrences of a block's terms in each of ``sources``; ``counts`` has those by source and term,
    as packed triples of the two places and the number. The first level looks at beginnings of ``first`` bytes,
    and each further one at twice as many.
    """
    # A bucket receives what some thousand documents hold, or less where documents repeat each other's words.
    buckets = 1 << max(3, min(20, (docs.count() // 8192).bit_length()))
    before, length, passed, whole = 0, first, None, np.zeros(1 << _BITS - 3, np.uint8)
    while before == 0 or passed.any():
        passed, more = _frequent(docs, before, length, passed, min_docs, buckets)
        whole |= more
        before, length = length, 2 * length
    held = docs.sparkSession.sparkContext.broadcast(whole)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), ("lang", pa.string()), ("source", pa.string()), ("keys", pa.binary()), ("docs", pa.binary()), ("n", pa.binary()), ("terms", pa.binary())])

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            langs, terms = _terms(batch)
            terms.extend(0)
            terms.hash |= np.uint64(1)
            terms.keep(_is_set(held.value, terms.hash))
            groups = list(zip(langs, batch.column("source").to_pylist()))
            names = {group: k for k, group in enumerate(dict.fromkeys(groups))}
            of = np.array([names[group] for group in groups], int)[terms.doc]
            order = np.lexsort((terms.hash, of))
            keys, of, doc = terms.hash[order], of[order], terms.doc[order]
            start = _runs(of, keys)
            new_doc = np.zeros(len(keys), np.int64)
            new_doc[_runs(of, keys, doc)] = 1
            docs, n = np.add.reduceat(new_doc, start) if len(start) else new_doc, np.diff(np.r_[start, len(keys)])
            at, length, keys, of = terms.start[order][start], terms.length[order][start], keys[start], of[start]
            cuts = np.searchsorted(of, np.arange(len(names) + 1))
            for name, low, high in zip(names, cuts, cuts[1:]):
                for bucket, part in _dealt(keys[low:high], buckets):
                    part = slice(low + part.start, low + part.stop)
                    words = b" ".join([terms.bytes[a : a + m] for a, m in zip(at[part].tolist(), length[part].tolist())])
                    yield bucket, *name, keys[part].tobytes(), docs[part].tobytes(), n[part].tobytes(), words

        for batch in batches:
            yield from in_batches(rows(batch), schema, lambda r: 3 * len(r[3]) + len(r[6]))

    def kept(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for lang, rows in rows.groupby("lang"):
            keys, docs, n = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("keys", np.uint64), ("docs", np.int64), ("n", np.int64)))
            source, sources = pd.factorize(rows["source"])
            source = np.repeat(source, rows["keys"].str.len() // 8)
            frequent, found = _summed(keys, docs)
            frequent = frequent[found >= min_docs]
            place = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
            chosen = np.flatnonzero(frequent[place] == keys) if len(frequent) else np.empty(0, int)
            if len(chosen):
                words = b" ".join(rows["terms"]).split(b" ")
                _, one = np.unique(place[chosen], return_index=True)
                cells, sums = _summed(source[chosen] * len(frequent) + place[chosen], n[chosen])
                totals = np.bincount(cells // len(frequent), sums, len(sources)).astype(np.int64)
                counts = np.stack([cells // len(frequent), cells % len(frequent), sums]).astype(np.int64)
                out.append((lang, [words[k].decode() for k in chosen[one]], sources.tolist(), totals, counts.tobytes()))
        return pd.DataFrame(out, columns=["lang", "terms", "sources", "totals", "counts"])

    packed = _named(docs).mapInArrow(count, "bucket int, lang string, source string, keys binary, docs binary, n binary, terms binary")
    return packed.groupBy("bucket").applyInPandas(kept, "lang string, terms array<string>, sources array<string>, totals array<long>, counts binary")


def _shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (n + 5) / (total + 5 * terms)), by long division in steps that fit 64 bits."""
    whole, rest, share = total + _SMOOTHING * terms, n + _SMOOTHING, 0
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return share + 1


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, cells: int = 1 << 21) -> DataFrame:
    """Compares the sources of each language by their shares of its kept terms.

    Shares are smoothed: 1 + floor(10**9 * (n + 5) / (N + 5 * V)) for n of a source's N occurrences of V kept
    terms. Returns lang, source, part, item, value and rank. In part ``pair`` an item is another source of the
    language, and the value the sum of all differences in share; in part ``term`` an item is a term that the
    source uses more than the language does, by the difference, down to rank ``top``. Ranks run from the
    largest value, ties by the item's bytes. Null texts, langs and sources are blank; sources without kept
    terms are compared like others. Repeated rows count each; other columns are ignored. Tables of terms by
    sources are worked on in pieces of about ``cells`` numbers.
    """
    blocks = saved(frequent_terms(docs, min_docs))
    groups = saved(_named(docs).select("lang", "source").distinct())
    totals = blocks.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("t")).groupBy("lang", F.col("t.sources").alias("source")).agg(F.sum("t.totals").alias("total"))
    sources = groups.join(totals, ["lang", "source"], "left").na.fill(0, ["total"]).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("all"))
    sources = sources.join(blocks.groupBy("lang").agg(F.sum(F.size("terms")).alias("n_terms")), "lang").select("lang", "n_terms", F.col("all.source").alias("names"), F.col("all.total").alias("all_totals"))

    def compared(block: pd.Series) -> Iterator[pd.DataFrame]:
        names, totals = np.array(block["names"], object), np.asarray(block["all_totals"], np.int64)[:, None]
        order = sorted(range(len(block["terms"])), key=lambda k: block["terms"][k].encode())
        terms, place = np.array(block["terms"], object)[order], np.empty(len(order), int)
        place[order] = np.arange(len(order))
        source, term, n = np.frombuffer(block["counts"], np.int64).reshape(3, -1)
        source, term = pd.Index(names).get_indexer(block["sources"])[source], place[term]
        sums, step = np.zeros((len(names), len(names)), np.int64), max(1, cells // len(names))
        for at in range(0, len(terms), step):
            words, here = terms[at : at + step], (term >= at) & (term < at + step)
            table = np.zeros((len(names), len(words)), np.int64)
            table[source[here], term[here] - at] = n[here]
            shares = _shares(table, totals, block["n_terms"])
            for one, row in zip(sums, shares):
                one += np.abs(shares - row).sum(axis=1)
            more = np.where(table > 0, shares - _shares(table.sum(axis=0), totals.sum(), block["n_terms"]), 0)
            for name, values in zip(names, more):
                best = np.argsort(-values, kind="stable")[:top]
                best = best[values[best] > 0]
                yield pd.DataFrame({"lang": block["lang"], "source": name, "part": "term", "item": words[best], "value": values[best]})
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        yield pd.DataFrame({"lang": block["lang"], "source": names[one], "part": "pair", "item": names[other], "value": sums[one, other]})

    found = blocks.join(sources, "lang").mapInPandas(
        lambda frames: (part for frame in frames for _, block in frame.iterrows() for part in compared(block)), "lang string, source string, part string, item string, value long"
    )
    found = saved(found)
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", rank))
