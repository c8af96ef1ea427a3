"""Hard negatives against a search over all pairs of made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bondtape.llm import hard_negatives
from bondtape.llm.hard_negatives import Tree


def expected(rows, positives, negatives):
    """``rows`` maps an id to its label and vector."""
    codes = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in rows.items()}
    out = []
    for a, (label, point) in codes.items():
        if a % 5:
            continue
        score = {i: sum(x * y for x, y in zip(point, v)) for i, (_, v) in codes.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if codes[i][0] == label and i != a][:positives]:
            near = [i for i in order if codes[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("tile,block", [(16_384, 512), (40, 7)])
def test_equals_a_search_over_all_pairs(spark, tile, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.2, (3, 6))
    rows = {i: (int(rng.integers(4)), [round(float(x), 2) for x in centres[i % 3] + rng.normal(0, 0.1, 6)]) for i in range(200)}
    rows |= {200 + i: (i % 4, rows[i % 3][1]) for i in range(30)}  # ties
    rows |= {500: (0, [0.0] * 6), 505: (1, [0.5, 0.5]), 506: (9, rows[0][1])}
    odd = [(None, 1, [1.0] * 6), (301, None, [1.0] * 6), (302, 1, None), (303, 1, [1.0, None]), (304, 1, [math.nan] * 6), (305, 1, [math.inf] * 6), (0, *rows[0])]
    table = [(i, *r) for i, r in rows.items()] + odd
    vectors = spark.createDataFrame([(*r, 1, "x") for r in table], "vec_id long, label int, embedding array<double>, rank int, id string").repartition(3)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0, 4, 2, tile=tile, block=block)
    assert sorted(map(tuple, found.collect())) == expected(rows, 4, 2)


def test_boxes_bound_the_scores_below_them():
    rng = np.random.default_rng(6)
    points, queries = rng.integers(-50, 50, (5000, 5)).astype(float), rng.integers(-50, 50, (20, 5)).astype(float)
    tree = Tree(points)
    assert sorted(tree.order) == list(range(5000))
    below = lambda node: tree.order[tree.members[node]].tolist() if node < tree.leaves else [r for child in tree.members[node] for r in below(child)]
    least, most = tree.bounds(queries)
    for node in range(len(tree.members)):
        scores = queries @ points[below(node)].T
        assert (least[:, node] <= scores.min(1)).all() and (scores.max(1) <= most[:, node]).all()
    assert len(below(len(tree.members) - 1)) == 5000
    assert max(len(tree.order[tree.members[leaf]]) for leaf in range(tree.leaves)) <= hard_negatives.LEAF


def test_tables_without_usable_rows_give_no_rows(spark):
    for rows in ([], [(5, None, [1.0]), (10, 1, None)], [(5, 1, [1.0])]):
        vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
        assert hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0).count() == 0
