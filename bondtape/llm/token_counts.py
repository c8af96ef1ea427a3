"""Token counts of whole texts under a byte-level BPE vocabulary, by the whole-token shortcut.

Before any text is read, each string of the vocabulary is merged on its own; those that end as one
token form the set of whole tokens. A pre-token found in that set counts as one without merging, and
only the others are merged.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bondtape.llm.pieces import BYTE_LEVEL_SPLIT, SETTLED, Memo, byte_letters, cut, special_tokens, splitter


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level BPE file, special strings included."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        special = special_tokens(self.tokenizer)
        self.special = splitter(special)
        self.whole = frozenset(s for s in self.tokenizer.get_vocab(with_added_tokens=False) if len(self.merge(s)) == 1)
        self.split = regex.compile(BYTE_LEVEL_SPLIT).findall
        self.letters = byte_letters()
        self.pieces = Memo(self._count_piece)

    def _pre_tokens(self, piece: str) -> list[str]:
        if SETTLED.fullmatch(piece):
            return [p.encode().decode("latin-1").translate(self.letters) for p in self.split(piece)]
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]

    def _count_piece(self, piece: str) -> int:
        return sum(1 if p in self.whole else len(self.merge(p)) for p in self._pre_tokens(piece))

    def count(self, text: str) -> int:
        """The number of tokens of a text."""
        parts = self.special.split(text)
        return len(parts) // 2 + sum(sum(map(self.pieces.__getitem__, cut(p))) for p in parts[::2])


@functools.lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8 length of text), n_tokens.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library, present on every worker.
    A null or empty text has 0 bytes and 0 tokens. Repeated rows and null ids are returned as they
    come; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            ids, n_bytes, texts = batch.columns
            tokens = pa.array((counter.count(t.as_py()) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([ids, n_bytes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
