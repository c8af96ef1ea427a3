"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Scores are inner products of whole-number vectors. Tiles of rows are packed into R-trees by sort-tile-recurse,
and blocks of anchors search every tile. A node's bounding box tells between which scores all its rows lie. A
queue opens the most promising node first; nodes outside the window of scores are never opened, and a search
ends when no node left can reach the last row found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondtape.llm.scratch import saved

LEAF, FAN_OUT = 256, 8


class Tree:
    """Rows packed into leaves of up to ``LEAF``, and nodes of up to ``FAN_OUT`` others above them.

    ``low`` and ``high`` are the corners of the nodes' boxes. ``members`` has the places of a leaf's rows in
    ``order``, or the nodes below another node. The last node is the root.
    """

    def __init__(self, points: np.ndarray):
        wide = np.argsort(-np.var(points, axis=0), kind="stable")
        groups = self._tiles(points, np.arange(len(points)), wide, LEAF)
        self.order = np.concatenate(groups)
        ends = np.cumsum([len(g) for g in groups]).tolist()
        self.members: list[slice | np.ndarray] = [slice(end - len(g), end) for end, g in zip(ends, groups)]
        self.low = np.array([points[g].min(0) for g in groups])
        self.high = np.array([points[g].max(0) for g in groups])
        self.leaves, level = len(groups), np.arange(len(groups))
        while len(level) > 1:
            middle = (self.low[level] + self.high[level]) / 2
            groups = [level[g] for g in self._tiles(middle, np.arange(len(level)), wide, FAN_OUT)]
            level = np.arange(len(self.members), len(self.members) + len(groups))
            self.members += groups
            self.low = np.vstack([self.low, *(self.low[g].min(0) for g in groups)])
            self.high = np.vstack([self.high, *(self.high[g].max(0) for g in groups)])

    def _tiles(self, points: np.ndarray, rows: np.ndarray, axes: np.ndarray, size: int) -> list[np.ndarray]:
        """Sorts ``rows`` along the first axis, cuts them into slabs, and goes on with the next axis in each."""
        count = -(-len(rows) // size)
        if count <= 1:
            return [rows]
        # Slabs hold whole tiles; with many axes two slabs each are enough.
        slabs = max(2, round(count ** (1 / len(axes)))) if len(axes) > 1 else count
        order = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        width = -(-count // slabs) * size
        return [tile for at in range(0, len(order), width) for tile in self._tiles(points, order[at : at + width], axes[1:] if len(axes) > 1 else axes, size)]

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each query can have with a row below each node."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def best(tree: Tree, least: np.ndarray, most: np.ndarray, scores_of, ids: np.ndarray, window: tuple[float, float], count: int) -> list[tuple[float, int]]:
    """The ``count`` rows of highest score within ``window``, ties to the smaller id, as (score, id).

    ``least`` and ``most`` bound the scores below each node. ``scores_of`` gives the scores of a leaf's rows, NaN
    for those that may not be taken.
    """
    low, high = window
    root = len(tree.members) - 1
    queue, found = [(-most[root], root)] if low <= high else [], []
    while queue:
        reach, node = heapq.heappop(queue)
        if len(found) == count and -reach < found[-1][0]:
            break
        if node >= tree.leaves:
            for child in tree.members[node].tolist():
                if least[child] <= high and most[child] >= low:
                    heapq.heappush(queue, (-min(most[child], high), child))
            continue
        scores = scores_of(node)
        inside = np.flatnonzero((scores >= (found[-1][0] if len(found) == count else low)) & (scores <= high))
        if len(inside):
            scores, names = scores[inside], ids[tree.members[node]][inside]
            order = np.lexsort((names, -scores))[:count]
            found = sorted(found + list(zip(scores[order].tolist(), names[order].tolist())), key=lambda f: (-f[0], f[1]))[:count]
    return found


def _matrix(values: Iterable, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(values), dims))
    for row, value in zip(out, values):
        row[: len(value)] = value
    return out


def _searched(rows: DataFrame, anchors: DataFrame, dims: int, same_label: bool, count: int, tile: int, block: int) -> DataFrame:
    """For each anchor and window the best rows of each tile: anchor_id, window (its place), id and score.

    ``anchors`` has id, label, point, and windows as pairs of a least and a greatest score.
    """
    tiles, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, tile), (anchors, block)))
    dealt = lambda df, own, parts, other, others: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            points = _matrix(rows["point"], dims)
            tree = Tree(points)
            points, ids, labels = points[tree.order], rows["id"].to_numpy()[tree.order], rows["label"].to_numpy()[tree.order]
            queries = _matrix(anchors["point"], dims)
            for query, least, most, anchor, label, windows in zip(queries, *tree.bounds(queries), anchors["id"], anchors["label"], anchors["windows"]):
                allowed = (labels == label) & (ids != anchor) if same_label else labels != label
                seen: dict[int, np.ndarray] = {}

                def scores_of(leaf: int) -> np.ndarray:
                    if leaf not in seen:
                        rows = tree.members[leaf]
                        seen[leaf] = np.where(allowed[rows], points[rows] @ query, np.nan)
                    return seen[leaf]

                for place, window in enumerate(windows):
                    out += [(anchor, place, other, score) for score, other in best(tree, least, most, scores_of, ids, tuple(window), count)]
        return pd.DataFrame(out, columns=["anchor_id", "window", "id", "score"])

    anchors = anchors.toDF(*anchors.columns)  # they come from the same table, but Spark must tell their columns apart
    left = dealt(anchors, "block", blocks, "tile", tiles).groupBy("tile", "block")
    right = dealt(rows, "tile", tiles, "block", blocks).groupBy("tile", "block")
    found = left.cogroup(right).applyInPandas(search, "anchor_id long, window int, id long, score double")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256, tile: int = 16_384, block: int = 512
) -> DataFrame:
    """For each anchor and each of its positives, the rows of another label that score a little less.

    ``vectors`` has vec_id, embedding and label. Numbers become floor(``scale`` * x), and scores are inner
    products of those, exact up to 2**53. An anchor's positives are the ``positives`` rows of its label with the
    highest scores, and a negative's score lies between the percentages ``window`` of the positive's. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score, at most
    ``negatives`` for each pair; scores from the highest, ties to the smaller vec_id.

    Rows take no part if vec_id, label or embedding is null or the embedding holds null or non-finite numbers.
    A vector shorter than others ends in zeros. Rows that repeat a vec_id count once, as the least of them.
    Other columns are ignored. Every anchor meets every row, in groups of ``tile`` rows and ``block`` anchors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.struct("label", point.alias("point"), F.coalesce(is_anchor, F.lit(False)).alias("asked")).alias("row"))
    rows = saved(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    dims = rows.agg(F.max(F.size("point"))).first()[0] or 1
    anchors, rows = rows.where("asked").drop("asked"), rows.drop("asked")

    every = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    near = saved(_searched(rows, anchors.withColumn("windows", every), dims, True, positives, tile, block))
    # The limits are whole numbers like the scores, so they are exact.
    low, high = F.ceil(F.col("score") * window[0] / 100), F.floor(F.col("score") * window[1] / 100)
    ranges = near.select("anchor_id", F.struct("rank", F.array(low.cast("double"), high.cast("double")).alias("range")).alias("range"))
    ranges = ranges.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("range"))["range"].alias("windows"))
    found = _searched(rows, anchors.join(ranges, "id"), dims, False, negatives, tile, block)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    return pairs.join(found, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score"))
