"""Cutting texts into pieces that byte-pair encoders treat independently, and remembering results.

No pattern of the supported tokenizers lets a token start in a visible character and go on into
white space. A text can therefore be cut in front of every run of white space and each piece encoded
on its own; as most pieces repeat, an encoder works on each distinct piece once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

# White space as Unicode and the tokenizer libraries define it; Python's own class has four more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# With none of these in a text, each of its spaces and line ends stands alone between visible characters.
_UNEVEN = ("  ", "\n\n", " \n", "\n ", "\0", *"\t\x0b\x0c\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B)))

# Characters on which all Unicode versions agree: Latin letters, digits, punctuation.
SETTLED = re.compile(r"[\x00-\u012f\u0131-\u024f]*")

# The published split pattern of the byte-level vocabularies.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Memo(dict):
    """Results of ``make`` by key, for at most twice ``limit`` keys.

    When ``limit`` keys are held they become the older half, from which those still in use come back.
    """

    def __init__(self, make: Callable, limit: int = 1 << 18, longest_key: int = 64):
        super().__init__()
        self.make, self.limit, self.longest_key, self.older = make, limit, longest_key, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def cut(text: str) -> list[str]:
    """The pieces of a text: white space, then visible characters up to the next white space."""
    if any(u in text for u in _UNEVEN):
        return PIECE.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0") if text else []


def byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    themselves = {ord(c) for c in letters if ord(c) < 256}
    rest = iter(c for c in letters if ord(c) >= 256)
    return {b: chr(b) if b in themselves else next(rest) for b in range(256)}


def special_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Special strings of a tokenizer with their ids."""
    return {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}


def splitter(strings: dict[str, int]) -> re.Pattern:
    """A pattern that splits a text at the given strings and keeps them."""
    return re.compile("(" + "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) + ")" if strings else "(?!)")


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size_of: Callable[[tuple], int], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``limit`` bytes, however long single values are."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= limit:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
