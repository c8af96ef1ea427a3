"""Near-duplicate groups and components against brute force."""

import random

import numpy as np
from texts import ODD, prose

from bondtape.llm import near_duplicates
from bondtape.llm.components import components


def groups(edges, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 140)] + [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(40)] + [(7, 7)]
    rows = [*edges, edges[0], (None, 3), (5, None)]
    got = {r.id: r.component for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    assert got == groups([e for e in edges if e[0] != e[1]], nodes)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    texts = ODD + prose(12)
    for base in prose(3, seed=8, words=(90, 110)):  # copies with 1 to 9 changed words, linked or not
        for k in range(25):
            words = base.split(" ")
            for at in rng.sample(range(len(words)), 1 + k % 9):
                words[at] = f"changed{rng.randint(0, 999)}"
            texts.append(" ".join(words))
    texts += [texts[-1], texts[-1].upper()]
    sets = list(map(shingle_set, texts))
    edges = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = groups(edges, range(len(sets)))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (len(texts) - 1, texts[-1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").repartition(3)
    got = near_duplicates.near_duplicate_groups(docs, firsts=2, block=10).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicate_groups(docs.where("false")).count() == 0


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = pool[:2000], pool[500:]
    ra, rb = near_duplicates.registers(a), near_duplicates.registers(b)
    assert (np.maximum(ra, rb) == near_duplicates.registers(pool)).all()
    estimate = near_duplicates.likeliest_jaccard(ra[None], rb[None], np.array([2000]), np.array([2500]))[0]
    assert abs(estimate - 1500 / 3000) < 0.15
