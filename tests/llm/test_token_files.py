"""Token files hold what the tokenizers library gives, in the order of the documents."""

import os
from array import array

import pyarrow as pa
import pytest
from texts import ODD, noise, prose
from tokenizers import Tokenizer

from bondtape.llm import token_files
from bondtape.llm.packing import word_encoder

FILE = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.mark.parametrize("ids", [[], [7], list(range(70_000, 200_000)), [2**32 - 1, 0] * 40_000])
def test_planes_give_the_ids_back(ids):
    data = array("I", ids).tobytes()
    planes = token_files.to_planes(data)
    assert len(planes) == 4 * -(-len(ids) // token_files.BLOCK)
    assert token_files.from_planes(planes) == data


@pytest.mark.parametrize("chunk", [1, 500, token_files.BLOCK])
def test_files_keep_every_document_in_order(spark, tmp_path, chunk):
    # With a null id, a repeated row, and extra columns that clash with result columns.
    texts = ODD + noise(1000) + prose(20) + ["<|ENDOFTEXT|> A.B. c., d. .. 3.1, E.", "i\u0307. I\u0307, \xa0x.\xa0"]
    rows = [(3 * n - 50, t, 5, "x") for n, t in enumerate(texts)] + [(None, "no id", 5, "x"), (-50, texts[0], 5, "x"), (7, "a" * 300_000, 5, "x")]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, start int, ids string").repartition(3)
    token_files.write_token_ids(docs, FILE, 2, f"{tmp_path}/ids", chunk)
    found = [tuple(r) for r in token_files.read_token_ids(spark, f"{tmp_path}/ids").orderBy("start").collect()]
    library, expected, start = Tokenizer.from_file(FILE), [], 0
    for doc, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), array("I", ids).tobytes()))
        start += len(ids)
    assert found == expected


def test_texts_encode_alike_alone_and_together():
    encoder, texts = word_encoder(FILE), pa.array(ODD[1:] + noise(300) + prose(30))
    alone = [encoder.encode(t.as_py()) for t in texts]
    for together in (1, 500, 1 << 20):
        assert list(encoder.encode_all(texts, together)) == alone
    assert list(encoder.encode_all(texts.slice(0, 0))) == []


def test_an_empty_table_gives_no_documents(spark, tmp_path):
    token_files.write_token_ids(spark.createDataFrame([], "doc_id long, text string"), FILE, 2, f"{tmp_path}/ids")
    assert token_files.read_token_ids(spark, f"{tmp_path}/ids").count() == 0
