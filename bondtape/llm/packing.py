"""Packing documents into token sequences of fixed size by hierarchical residual packing.

Documents are tokenised and cut only where they are longer than a sequence. Each partition packs its
pieces by best fit. Sequences that come out full are done; the others travel to the next level as
single items, where fewer partitions pack them by best fit again, and so on as in a tree. Only rows of
numbers travel, never texts.
"""

from __future__ import annotations

import functools
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bondtape.llm.pieces import PIECE, SETTLED, Memo, byte_letters, in_batches, special_tokens, splitter
from bondtape.llm.scratch import saved

# The published split pattern of the vocabulary with word ends; white space is dropped.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class WordEncoder:
    """Encodes as the tokenizers library does for the lower-casing BPE vocabulary with word ends."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        special = special_tokens(self.tokenizer)
        self.special_ids = {s: array("I", [i]).tobytes() for s, i in special.items()}
        self.special = splitter(special)
        self.split = regex.compile(WORD_SPLIT).findall
        self.letters = byte_letters()
        self.pieces = Memo(self._piece_ids, 1 << 17)

    def _piece_ids(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # such characters stand for themselves
            words = self.split(piece.lower())
        elif SETTLED.fullmatch(piece):
            lowered = unicodedata.normalize("NFC", piece).lower()
            words = [w.encode().decode("latin-1").translate(self.letters) for w in self.split(lowered)]
        else:
            return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        return array("I", [t.id for w in words for t in self.merge(w)]).tobytes()

    def _part_ids(self, part: str) -> bytes:
        # White space is dropped, but Python would also split at four control characters that count.
        pieces = PIECE.findall(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.special.split(text)
        ids = [self._part_ids(p) if n % 2 == 0 else self.special_ids[p] for n, p in enumerate(parts)]
        return b"".join(ids)

    def encode_all(self, texts: pa.Array, together: int = 16 << 20) -> Iterator[bytes]:
        """As ``encode``, for each of many texts; a word that repeats in ``together`` bytes of them is looked up once."""
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // together
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(texts)]
        for start, stop in zip(cuts, cuts[1:]):
            yield from self._encode_part(texts.slice(start, stop - start))

    def _encode_part(self, texts: pa.Array) -> Iterator[bytes]:
        special = np.zeros(len(texts), bool)
        for string in self.special_ids:
            special |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
        ids, cuts = self._word_ids(*_distinct_words(texts))
        for n, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            yield self.encode(texts[n].as_py()) if special[n] else ids[start:stop].tobytes()

    def _word_ids(self, distinct: list[str], at: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The ids of all words in a row, and where each text's begin."""
        ids = [self.pieces[word] if word else b"" for word in distinct]
        length = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        first, ids = np.cumsum(length, dtype=np.int32) - length, np.frombuffer(b"".join(ids), np.uint32)
        length = length[at]
        ends = np.cumsum(length, dtype=np.int32)
        shift = first[at]
        shift -= ends
        shift += length
        places = np.repeat(shift, length)
        places += np.arange(len(places), dtype=np.int32)
        return ids[places], np.r_[0, ends][offsets].tolist()


def _distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the place there of each word in a row, and where each text's words begin.

    White space and case don't count for the vocabulary, so a full stop or comma after a word stands apart from it.
    """
    words = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])(\s|$)", r"\1 \2\3"))
    coded = words.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, kept from task to task."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """The tokens of each document and ``end_id``, cut into pieces of at most ``size`` tokens.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids (little-endian unsigned
    32-bit integers). A null or empty text is the end token alone. Repeated rows are separate
    documents; null ids are kept; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
            yield from in_batches(pieces(encoder, batch), schema, lambda r: 64 + len(r[4]))

    def pieces(encoder: WordEncoder, batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc, ids in zip(batch.column(0), encoder.encode_all(batch.column(1), 8 << 20)):
            ids, doc = ids + end, doc.as_py()
            for n, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at : at + 4 * size]
                yield doc, n, at // 4, len(part) // 4, part

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit of items in order of falling length: the bin of each item and its offset there."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(size + 1)]
    spaces, count = 0, 0  # bit s of spaces: there is a bin with s tokens of space
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = size, count
            count += 1
        bins[item], offsets[item] = chosen, size - space
        if space > length:
            by_space[space - length].append(chosen)
            spaces |= 1 << space - length
    return bins, offsets


def pack(items: DataFrame, size: int = 4096, items_per_task: int = 250_000, fan_in: int = 8) -> DataFrame:
    """Packs rows with a ``length`` of 1 to ``size`` into sequences; adds sequence_id and offset.

    The sequences have no gaps. All other columns are carried along, so they should be few and
    small; columns named sequence_id or offset are replaced. At each level up to ``items_per_task``
    rows meet in a task, and ``fan_in`` partitions of the level before become one. The last level
    runs when the open sequences fit one task or a level no longer brings their number down.
    """
    spark = items.sparkSession
    items = items.drop("sequence_id", "offset")
    names = items.columns
    free = "_" + max([*names, "free"], key=len)  # longer than any other name, so it can't clash

    def level(number: int):
        def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            from pyspark import TaskContext

            frames = [f for f in frames if len(f)]
            if not frames:
                return
            rows = pd.concat(frames, ignore_index=True)
            # A fixed order makes a repeated task give the same sequences.
            rows = rows.sort_values(["sequence_id", "offset"], ignore_index=True, kind="stable")
            groups, first, of = np.unique(rows["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
            used = np.add.reduceat(rows["length"].to_numpy(np.int64), first)
            bins, offsets = best_fit(used, size)
            rows["offset"] += offsets[of]
            rows["sequence_id"] = bins[of] + (number << 58 | TaskContext.get().partitionId() << 34)
            rows[free] = size - np.bincount(bins, used).astype(np.int64)[bins[of]]
            yield rows

        return fit

    rows = items.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), free: F.lit(0).cast("long")})
    done, number, before = [], 0, None
    schema = rows.schema
    parts = None
    while True:
        rows = saved(rows.mapInPandas(level(number), schema))
        open_rows, open_bins = rows.where(F.col(free) > 0).agg(F.count("*"), F.count_distinct("sequence_id")).first()
        parts = parts or rows.rdd.getNumPartitions()
        last = parts == 1 or open_bins < 2 or (before is not None and open_bins >= before)
        done.append(rows if last else rows.where(F.col(free) == 0))
        if last:
            break
        before, number = open_bins, number + 1
        parts = max(-(-parts // fan_in), -(-open_rows // items_per_task))
        rows = rows.where(F.col(free) > 0).repartition(parts, "sequence_id")
    packed = functools.reduce(DataFrame.unionByName, done)
    return packed.select(*names, "sequence_id", "offset")
