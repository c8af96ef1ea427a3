"""Token counts, encodings and packing against the tokenizer libraries."""

import os
from array import array

import numpy as np
import pytest
import tiktoken
from texts import ODD, noise, prose
from tokenizers import Tokenizer

from bondtape.llm import packing, prefix_encoding, token_counts
from bondtape.llm.pieces import BYTE_LEVEL_SPLIT

FILES = os.environ["TOKENIZER_DIR"]
TEXTS = ODD + noise(300) + prose(20)


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a null id, a repeated row, and extra columns that clash with result columns."""
    rows = [(i, t, 5, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 5, "x"), (3, TEXTS[3], 5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string").repartition(3)


@pytest.fixture(scope="module")
def encoder():
    return prefix_encoding.PrefixEncoder.from_file(f"{FILES}/byte_bpe_multi_50k.tiktoken", BYTE_LEVEL_SPLIT)


def test_counts_equal_library(docs):
    library = Tokenizer.from_file(f"{FILES}/byte_bpe_50k.json")
    rows = token_counts.count_tokens(docs, f"{FILES}/byte_bpe_50k.json").collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)]
    expected += [(None, 5, len(library.encode("no id").ids)), expected[3]]
    key = lambda r: (r[0] is None, *map(str, r))
    assert sorted(map(tuple, rows), key=key) == sorted(expected, key=key)


def test_encodings_equal_library_and_decode(docs, encoder):
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    rows = prefix_encoding.encode_texts(docs.where("doc_id IS NOT NULL"), f"{FILES}/byte_bpe_multi_50k.tiktoken", BYTE_LEVEL_SPLIT).collect()
    assert len(rows) == len(TEXTS) + 1
    for doc, ids, decoded in rows:
        assert array("I", ids).tolist() == library.encode_ordinary(TEXTS[doc] or "")
        assert decoded == (TEXTS[doc] or "").encode()


def test_appends_and_edits_are_exact(encoder):
    rng = np.random.default_rng(5)
    for _ in range(100):
        word = "".join(rng.choice(["the", "tion", "a", "er", "zu", "é", "in"], 50)).encode()
        table = encoder.last_tokens(word)
        assert encoder.last_tokens(word + b"ingly", table) == encoder.last_tokens(word + b"ingly")
        start = int(rng.integers(len(word)))
        edited, after = encoder.edit(word, table, start, start + 3, b"other")
        assert edited == word[:start] + b"other" + word[start + 3 :] and after == encoder.last_tokens(edited)


def test_packing_keeps_every_token_once(spark, docs):
    library = Tokenizer.from_file(f"{FILES}/word_bpe_49k.json")
    size = 64
    pieces = packing.token_pieces(docs.where("doc_id IS NOT NULL"), f"{FILES}/word_bpe_49k.json", end_id=1, size=size)
    rows = packing.pack(pieces, size, items_per_task=100, fan_in=2).toPandas()
    ids = {}
    for doc, start, part in rows.drop_duplicates(["doc_id", "piece"]).sort_values(["doc_id", "piece"])[["doc_id", "start", "ids"]].itertuples(index=False):
        assert len(ids.setdefault(doc, [])) == start
        ids[doc] += array("I", part).tolist()
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= size
    at_once, _ = packing.best_fit(rows["length"].to_numpy(), size)
    assert rows["sequence_id"].nunique() <= 1.02 * (at_once.max() + 1)


def test_items_that_never_share_a_sequence(spark):
    items = spark.range(50).selectExpr("id AS doc_id", "60L AS length").repartition(4)
    packed = packing.pack(items, 100, items_per_task=10, fan_in=2)
    assert packed.select("sequence_id").distinct().count() == packed.count() == 50


def test_empty_tables(docs):
    none = docs.where("false")
    assert token_counts.count_tokens(none, f"{FILES}/byte_bpe_50k.json").count() == 0
    assert prefix_encoding.encode_texts(none, f"{FILES}/byte_bpe_multi_50k.tiktoken", BYTE_LEVEL_SPLIT).count() == 0
    assert packing.pack(packing.token_pieces(none, f"{FILES}/word_bpe_49k.json", 1, 64), 64).count() == 0


def test_packing_carries_columns_whatever_their_names(spark):
    items = spark.range(50).selectExpr("id", "id % 9 + 1 AS length", "'mine' AS space", "'mine' AS _free")
    assert set(packing.pack(items, 20).select("space", "_free").distinct().collect()) == {("mine", "mine")}
