"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

The encoding of a word ends in exactly one token, and what stands before that token is the encoding
of the shorter prefix. So it is enough to store one number per byte: the last token of the encoding
of the prefix that ends there. A token can end a prefix if it fits behind the last token of the part
before it, which means that merging the two side by side never joins bytes across their border.

The table makes appends exact (only new prefixes are worked out) and edits local: behind a change,
the old entries hold again as soon as a full token length of them has come out unchanged.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondtape.llm.pieces import Memo, cut, in_batches

_NEVER = 1 << 32  # above every rank
_NOTHING = _NEVER  # what stands before the first token


class PrefixEncoder:
    """Encodes by the ranks of a byte-pair vocabulary, each match of ``pattern`` on its own."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.endings = ahocorasick.Automaton()  # finds the tokens that end at each byte
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.split = regex.compile(pattern).findall
        self.spines: dict[int, tuple | None] = {}
        self.fitting: dict[int, bool] = {}
        self.words = Memo(self._word_ids)
        self.pieces = Memo(self._piece_ids)

    @classmethod
    def from_file(cls, path: str, pattern: str) -> PrefixEncoder:
        """Reads a file of base64 tokens and ranks."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if merging never makes it."""
        parts = [self.ranks.get(bytes([b]), -1) for b in self.bytes_of[token]]
        while len(parts) > 2:
            joined = [self.ranks.get(self.bytes_of[a] + self.bytes_of[b], token) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best >= token:
                return None
            at = joined.index(best)
            parts[at : at + 2] = [best]
        return parts[0], parts[1]

    def _edges(self, token: int) -> tuple[list, list] | None:
        """What stands at the right and at the left edge of ``token`` while it is being merged.

        Each entry is (bytes, rank of the merge that takes them in); the token itself is never taken.
        """
        if token not in self.spines:
            right, left = [(self.bytes_of[token], _NEVER)], [(self.bytes_of[token], _NEVER)]
            if len(self.bytes_of[token]) > 1:
                halves = self._halves(token)
                inner = halves and (self._edges(halves[1]), self._edges(halves[0]))
                if not inner or None in inner:
                    self.spines[token] = None
                    return None
                for own, below in ((right, inner[0][0]), (left, inner[1][1])):
                    own += [(below[0][0], token), *below[1:]]
            self.spines[token] = right, left
        return self.spines[token]

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand behind ``before``: merging never crosses the border between them."""
        key = before << 32 | token
        if key not in self.fitting:
            if len(self.fitting) >= 1 << 20:
                self.fitting.clear()
            # Of equal merges the leftmost comes first, so the left side may be taken in at the same rank.
            edges = self._edges(token)
            self.fitting[key] = edges is not None and not any(
                (joined := self.ranks.get(a + b, _NEVER)) < taken_a and joined <= taken_b and joined < _NEVER
                for a, taken_a in (self._edges(before)[0] if before != _NOTHING else ())
                for b, taken_b in edges[1]
            )
        return self.fitting[key]

    def last_tokens(self, word: bytes, known: list[int] = (), old: list[int] = ()) -> list[int]:
        """For each prefix of ``word``, the last token of its encoding.

        ``known`` holds the entries of a prefix that was worked out before. ``old`` may hold the
        entries of a former word that ends like this one: they are taken over once they hold again.
        """
        last, same, shift = list(known), 0, len(old) - len(word)
        done, fits = len(last), self.fitting.get
        for at, (token, length) in self.endings.iter(word.decode("latin-1"), max(0, done - self.longest)):
            if at < done:  # this prefix has its token
                continue
            before = last[at - length] if at >= length else _NOTHING
            fit = fits(before << 32 | token)
            if self.fits(before, token) if fit is None else fit:
                last.append(token)
                done += 1
                if old:
                    same = same + 1 if 0 < done + shift <= len(old) and old[done + shift - 1] == token else 0
                    if same >= self.longest:
                        return last + old[done + shift :]
        return last

    def edit(self, word: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replaces word[start:stop] by ``new`` and brings its table up to date near the change."""
        edited = word[:start] + new + word[stop:]
        # Entries that only reach back behind the change may be compared with the old ones.
        head = self.last_tokens(edited[: start + len(new)], last[:start])
        return edited, self.last_tokens(edited, head, last)

    def tokens(self, word: bytes, last: list[int]) -> list[int]:
        """The encoding of ``word``, read off its table from the end."""
        ids, end = [], len(word)
        while end:
            ids.append(last[end - 1])
            end -= len(self.bytes_of[ids[-1]])
        return ids[::-1]

    def _word_ids(self, word: str) -> bytes:
        raw = word.encode()
        whole = self.ranks.get(raw)
        return array("I", [whole] if whole is not None else self.tokens(raw, self.last_tokens(raw))).tobytes()

    def _piece_ids(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(piece)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, cut(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))


@functools.lru_cache(maxsize=1)
def _encoder(path: str, pattern: str) -> PrefixEncoder:
    return PrefixEncoder.from_file(path, pattern)


def encode_texts(docs: DataFrame, rank_file: str, pattern: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, ids and decoded.

    ``ids`` are the tokens as little-endian unsigned 32-bit integers in one binary value, ``decoded``
    the bytes that these ids stand for. ``rank_file`` must be present on every worker. A null or empty
    text gives empty values. Repeated rows and null ids are returned as they come; other columns are
    ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file, pattern)
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("ids", pa.binary()), ("decoded", pa.binary())])
            ids = ((i.as_py(), encoder.encode(t.as_py())) for i, t in zip(*batch.columns))
            yield from in_batches(((i, x, encoder.decode(x)) for i, x in ids), schema, lambda r: len(r[1]) + len(r[2]))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, f"doc_id {kind}, ids binary, decoded binary")
