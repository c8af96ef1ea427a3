"""Trained models on held-out texts, nearest neighbours against brute force, and preference pairs."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from texts import ODD, prose

from bondtape.llm import language_model, nearest, preferences, quality_classifier


def test_classifier_on_held_out_texts(spark):
    good = prose(80)
    bad = [" ".join(w + "$$$" for w in t.split()) for t in prose(80, seed=5)]  # made-up junk
    rows = [(i, t, 9.0) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160) if i % 2] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    odd = spark.createDataFrame([(None if i == 4 else 1000 + i, t, 9.0) for i, t in enumerate(ODD)], docs.schema)
    scored = quality_classifier.with_scores(docs.union(odd), model).collect()
    assert len(scored) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.doc_id < 80) for r in scored if r.doc_id is not None and r.doc_id < 160 and r.doc_id % 2 == 0)
    untrained = quality_classifier.train(docs, labels.where("false"))
    assert {r.score for r in quality_classifier.with_scores(docs, untrained).collect()} == {0.5}


def test_language_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 100)  # so that most words are joined
    texts = ODD + [" ".join(["one two three four"] * 20)] * 30 + prose(30)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    trained = docs.where("doc_id % 5 <> 1")
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(texts)}
    count = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    total = count.total() + 0.5 * (len(count) + 1)
    model = language_model.train(trained)
    every = np.arange(len(model.units))
    for one, two in [(0, 0), (1, 2), (every[-1], 3)]:
        assert math.isclose((10 ** language_model.log_mixed(model.network, model.tokens, one + 0 * every, two + 0 * every, every)).sum(), 1, abs_tol=1e-4)
    got = language_model.score_texts(docs, model).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_tokens, r.n_known) == (len(words[r.doc_id]), sum(w in count for w in words[r.doc_id]))
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.5) / total) for w in words[r.doc_id]), rel_tol=1e-9)
    held_out = [r for r in got if r.doc_id % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(docs, language_model.train(docs.where("false"))).count() == len(texts)


def test_language_model_learns_which_word_follows(spark):
    # Made-up pairs: all words are equally frequent and end alike, and each has a follower of its own.
    rng = np.random.default_rng(2)
    pairs = [(f"a{k}xyz", f"b{k}xyz") for k in range(100)]
    text = lambda: " ".join(w for k in rng.integers(0, 100, 100) for w in pairs[k])
    docs = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    model = language_model.train(docs)
    assert all(w.encode() in model.units for pair in pairs for w in pair)
    tried = spark.createDataFrame([(0, "a1xyz b1xyz"), (1, "a1xyz b2xyz")], docs.schema)
    follows, other = (r.score for r in language_model.score_texts(tried, model).orderBy("doc_id").collect())
    assert follows > other + 0.5
    assert len(language_model.train(docs.limit(30)).units) < len(model.units)


def test_neighbours(spark):
    rng = np.random.default_rng(6)
    points = np.round(rng.normal(size=(400, 8)) + 4 * rng.integers(0, 3, (400, 1)), 3).astype(np.float32)
    points[300:] = points[0]  # many equal vectors
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(500, None, "x"), (600, [0.0] * 8, "x"), (700, [float("nan")] * 8, "x"), (800, [1.0], "x"), (900, [None] + [1.0] * 7, "x"), (None, [1.0] * 8, "x"), rows[5]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    got = {}
    for r in nearest.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, share=1.0, codes=4, block=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == [0, 100, 200, 300]
    for q, found in got.items():
        score = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(400), score)) if i != q][:10]
        assert [i for i, _ in found] == best and np.allclose([s for _, s in found], score[best], rtol=1e-12)
    assert nearest.nearest_neighbours(vectors.where("vec_id = 100"), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(vectors.where("false"), F.lit(True)).count() == 0


def test_preferences(spark):
    # Made-up chat turns.
    rows = [(1, 1, "assistant", "hello", 0), (1, 0, "user", "hi", 0), (1, 0, "user", "hi", 0), (2, 0, None, None, 0), (None, 0, "user", "x", 0)]
    turns = preferences.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == {1: [("user", "hi"), ("assistant", "hello")], 2: [("", "")]}
    hi, a, b, more = ("user", "hi"), ("assistant", "good"), ("assistant", "bad"), ("user", "more")
    pairs = [(1, [hi, a, more], [hi, b]), (2, [hi], [hi]), (3, None, [a]), (4, [hi], [hi, a]), (5, [], None), (None, [hi], [b])]
    kind = "array<struct<role:string,text:string>>"
    got = preferences.format_preferences(spark.createDataFrame(pairs, f"pair_id long, chosen {kind}, rejected {kind}")).collect()
    shown = lambda turns: "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in turns)
    learnt = lambda side: [side.text[s.start : s.stop] for s in side.learn]
    by_id = {r.pair_id: r for r in got}
    assert [by_id[i].n_shared for i in (1, 2, 3, 4, 5, None)] == [1, 1, 0, 1, 0, 0]
    one = by_id[1]
    assert (one.prompt, one.chosen.text, one.rejected.text) == (shown([hi]), shown([a, more]), shown([b]))
    assert (learnt(one.chosen), learnt(one.rejected), learnt(by_id[2].chosen)) == (["good<|end|>"], ["bad<|end|>"], [])
