"""The stages of the corpus pipeline on made-up documents with odd rows among them."""

import random

from texts import ODD, prose

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    good, rng = prose(60, words=(80, 200)), random.Random(1)
    bad = [" ".join(rng.choices(["buy", "now", "$$$", "cheap!!"], k=90)) for _ in range(40)]
    texts = good + bad + ODD + [good[0], good[1] + " more words"]
    rows = [(i, t, 0, len(t or ""), "x", "y") for i, t in enumerate(texts)] + [(None, good[2], 0, 1, "x", "y"), (3, good[3], 0, 1, "x", "y")]
    # Columns that the stages use for themselves elsewhere.
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, n_chars int, rules string, component_id string").repartition(3)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 100, 2)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    def run(docs):
        kept = []
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, str(tmp_path))
            assert after.columns == docs.columns
            docs = after
            kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        return docs, kept

    docs, kept = run(docs)
    assert not kept[0] & set(range(60, 100)) and kept[0] >= set(range(60))
    assert kept[1] >= set(range(60)) and not kept[1] & set(range(100, 100 + len(ODD) - 2))
    assert kept[2] == {None, *range(60)} | {i for i in kept[1] if i is not None and 100 <= i < 100 + len(ODD)}
    packed = corpus_pipeline.packed_sequences(spark, docs, str(tmp_path)).toPandas()
    assert set(packed["doc_id"].dropna()) == kept[2] - {None}
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096

    none, kept = run(docs.where("false"))
    assert kept == [set()] * 3 and corpus_pipeline.packed_sequences(spark, none, str(tmp_path)).count() == 0
