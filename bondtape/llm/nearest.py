"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised with a codebook of its own, so that two codebooks of K centroids
divide the space into K * K cells. A query visits cells in order of the summed distance of its halves
to the two centroids, taken from a heap, until enough vectors lie in them. Those are reranked by the
exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondtape.llm.scratch import saved


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """K-means from a spread of the points; empty clusters stay where they were."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by rising first[i] + second[j], until they hold ``enough`` vectors or none is left."""
    one, two, count = np.argsort(first, kind="stable"), np.argsort(second, kind="stable"), len(first)
    heap, cells, held = [(first[one[0]] + second[two[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(one[i]) * count + int(two[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        if j + 1 < count:
            heapq.heappush(heap, (first[one[i]] + second[two[j + 1]], i, j + 1))
        if j == 0 and i + 1 < count:
            heapq.heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
    return cells


def _usable(vector: Column, dims: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dims) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = 10, share: float = 0.55, codes: int = 64, sample: int = 20_000, block: int = 5000
) -> DataFrame:
    """For each row that ``is_query`` selects, its nearest other rows by Euclidean distance.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and score (the
    distance in double precision), ties to the smaller vec_id. Vectors that are null, zero, of another
    length than most, or hold null or non-finite numbers take no part, nor do null ids; repeated rows
    count once. All other vectors are indexed; the codebooks are fitted on up to ``sample`` of them,
    drawn by a hash of their ids. A query visits cells until they hold ``share`` of all vectors: on unit
    vectors without structure, where an index helps least, 0.55 finds over 95 % of the true neighbours;
    clustered vectors need far less.
    """
    rows = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asked")).where("vec_id IS NOT NULL AND size(embedding) > 0")
    lengths = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = lengths.dims if lengths else 1
    rows = rows.where(_usable(F.col("embedding"), dims)).dropDuplicates(["vec_id"])
    # Of equal vectors only the smallest ids can be among the nearest, whatever the query.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = saved(rows.withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).select("vec_id", "embedding"))
    count = points.count()
    drawn = np.array(points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()["embedding"].to_pylist() or [[0.0] * dims])
    half, codes, enough = dims // 2, min(codes, len(drawn)), max(neighbours + 1, share * count)
    books = [_centroids(part, codes) for part in (drawn[:, :half], drawn[:, half:])]

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1))
                cells = _squared(x[:, :half], books[0]).argmin(1) * codes + _squared(x[:, half:], books[1]).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], ["vec_id", "embedding", "cell"])

    index = saved(points.mapInArrow(place, "vec_id long, embedding array<float>, cell long"))
    sizes = np.zeros(codes * codes, np.int64)
    for cell, size in index.groupBy("cell").count().toLocalIterator():
        sizes[cell] = size

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, rows, shelves, cells = matrix(batch.column(1)), [], [], []
                for row, near in enumerate(zip(_squared(x[:, :half], books[0]), _squared(x[:, half:], books[1]))):
                    visited = np.sort(visited_cells(*near, sizes, enough))
                    for shelf in np.unique(visited // codes):
                        rows.append(row)
                        shelves.append(shelf)
                        cells.append(visited[visited // codes == shelf])
                repeated = batch.take(pa.array(rows)).columns
                yield pa.RecordBatch.from_arrays([*repeated, pa.array(shelves, pa.int32()), pa.array(cells, pa.list_(pa.int64()))], ["query_id", "query", "shelf", "cells"])

    # All cells of one first centroid form a shelf; large shelves are cut into blocks, and a query goes to each.
    asked = rows.where("asked").select("vec_id", "embedding").mapInArrow(visit, "query_id long, query array<float>, shelf int, cells array<long>")
    blocks = F.get(F.lit([max(1, -(-int(n) // block)) for n in sizes.reshape(codes, codes).sum(1)]), F.col("shelf"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), blocks - 1)))
    index = index.withColumn("shelf", F.floor(F.col("cell") / codes).cast("int")).withColumn("part", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))

    def rerank(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(found):
            ids, cells, points = found["vec_id"].to_numpy(), found["cell"].to_numpy(), np.stack(found["embedding"]).astype(np.float64)
            for query_id, query, visited in zip(queries["query_id"], queries["query"], queries["cells"]):
                seen = np.flatnonzero(np.isin(cells, visited) & (ids != query_id))
                score = np.sqrt(((points[seen] - np.asarray(query, np.float64)) ** 2).sum(1))
                out += [(query_id, ids[seen[k]], score[k]) for k in np.lexsort((ids[seen], score))[:neighbours]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    near = asked.groupBy("shelf", "part").cogroup(index.groupBy("shelf", "part")).applyInPandas(rerank, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
