"""Nearest vectors by cosine, through stable projections to few dimensions.

Vectors are scaled to length one and projected onto random normal directions. The squared
projected distance of two vectors, over their squared true distance, follows a chi-square
law. A kd-tree in the projected space hands out candidates from near to far, their true
distance is computed, and the search stops once the law makes a still nearer vector further
out unlikely. The upper part of the tree also deals the vectors out to tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commodex.llm.texts import read_table, saved

DIRECTIONS = 8
CONFIDENCE = 0.5  # that no nearer vector is left when a search stops; measured recall is higher, as most stop late
CELL_VECTORS = 20_000  # about, in one task
SAMPLE = 20_000  # vectors that the tree's upper part is fitted to, however many there are
LEAF_VECTORS = 1_000  # that are compared at once
QUERY_BLOCK = 50_000  # queries that a task holds at once


def directions(length: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((length, DIRECTIONS))


def chi_square_limit(confidence: float = CONFIDENCE) -> float:
    """The value that a chi-square variable of ``DIRECTIONS`` degrees stays below with that confidence."""
    low, high = 0.0, 1_000.0
    for _ in range(80):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(DIRECTIONS // 2))
        low, high = (middle, high) if 1 - above < confidence else (low, middle)
    return high


class KdTree:
    """Boxes of a projected space, halved at the median of their widest side."""

    def __init__(self, points: np.ndarray, depth: int):
        self.axes, self.cuts = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf)
        boxes, members = [(np.full(DIRECTIONS, -np.inf), np.full(DIRECTIONS, np.inf))], [np.arange(len(points))]
        for node in range(len(self.axes)):
            (low, high), rows = boxes[node], members[node]
            if len(rows):
                self.axes[node] = np.ptp(points[rows], axis=0).argmax()
                self.cuts[node] = np.median(points[rows, self.axes[node]])
            axis, cut = self.axes[node], self.cuts[node]
            left_high, right_low = high.copy(), low.copy()
            left_high[axis] = right_low[axis] = cut
            right = points[rows, axis] > cut
            boxes += [(low, left_high), (right_low, high)]
            members += [rows[~right], rows[right]]
        leaves = boxes[len(self.axes):]
        self.low, self.high = (np.array([b[side] for b in leaves]) for side in (0, 1))
        self.members = members[len(self.axes):]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        while len(node) and node[0] < len(self.axes):
            node = 2 * node + 1 + (points[rows, self.axes[node]] > self.cuts[node])
        return node - len(self.axes)

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        """From a point to every leaf's box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


def unit(vectors) -> np.ndarray:
    x = np.array([np.asarray(v, float) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # lengths of very large or small vectors stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def search(vectors: np.ndarray, queries: np.ndarray, reach: np.ndarray, wanted: int, limit: float, leaf_vectors: int):
    """Per query the places and cosines of the ``wanted`` nearest vectors found.

    ``reach`` holds the squared distance within which each query still looks for neighbours,
    ``limit`` how many times that a projected distance may be.
    """
    project = directions(vectors.shape[1])
    tree = KdTree(vectors @ project, max(0, math.ceil(math.log2(len(vectors) / leaf_vectors))))
    for query, point, bound in zip(queries, queries @ project, reach):
        places, cosines, away = np.zeros(0, np.int64), np.zeros(0), tree.squared_distances(point)
        for leaf in np.argsort(away, kind="stable"):
            if away[leaf] > limit * bound:
                break
            rows = tree.members[leaf]
            places, cosines = np.append(places, rows), np.append(cosines, vectors[rows] @ query)
            if len(places) > wanted:
                best = np.argpartition(-cosines, wanted - 1)[:wanted]
                places, cosines = places[best], cosines[best]
            if len(places) == wanted:
                bound = min(bound, max(0.0, 2 - 2 * cosines.min()))
        yield places, cosines, bound


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that have a direction and the commonest length; repeated rows once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & some)
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (length[0] if length else 0)).dropDuplicates()


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, confidence: float = CONFIDENCE,
            cell_vectors: int = CELL_VECTORS, leaf_vectors: int = LEAF_VECTORS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """For each query row the ``k`` nearest other rows found: query_id, rank, vec_id, score.

    ``score`` is the cosine in double precision; ties go to the smaller vec_id. Rows with a
    null id, and vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part. Fewer than ``k`` other rows are all returned.
    """
    rows = saved(usable(vectors), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
    ids = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (rows.withColumn("place", ids).where(F.col("place") <= k + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    total = rows.count()
    sample = unit([r[0] for r in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").collect()] or [[1.0]])
    tree = KdTree(sample @ directions(sample.shape[1]), max(0, math.ceil(math.log2(max(1, total) / cell_vectors))))
    shared, limit = rows.sparkSession.sparkContext.broadcast(tree), chi_square_limit(confidence)

    @F.pandas_udf("int")
    def cell_of(embedding: pd.Series) -> pd.Series:
        x = unit(embedding)
        return pd.Series(shared.value.leaf_of(x @ directions(x.shape[1])))

    @F.pandas_udf("array<int>")
    def other_cells(embedding: pd.Series, bound: pd.Series) -> pd.Series:
        x = unit(embedding)
        near = [np.flatnonzero(shared.value.squared_distances(p) <= limit * b)
                for p, b in zip(x @ directions(x.shape[1]), bound)]
        return pd.Series([n.tolist() for n in near])

    placed = saved(distinct.withColumn("cell", cell_of("embedding")), "placed_vectors")
    # A cell that holds far more than its share is dealt out to several tasks.
    parts = (1 + F.floor(F.count("*") / (2 * cell_vectors))).alias("parts")
    sizes = saved(placed.groupBy("cell").agg(parts), "cells")

    def look(queries: DataFrame) -> DataFrame:
        """Searches the cell of each row of query_id, embedding, bound and cell.

        Only a cell that more than ``query_block`` queries ask is copied, once for each such number.
        """
        queries = saved(queries, "cell_queries")
        blocks = (1 + F.floor(F.count("*") / query_block)).alias("blocks")
        plan = saved(queries.groupBy("cell").agg(blocks).join(sizes, "cell"), "cell_plan")
        stored = (placed.join(plan, "cell").withColumn("part", F.pmod(F.xxhash64("embedding"), "parts"))
                  .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("parts", "blocks"))
        asked = (queries.join(plan, "cell").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
                 .withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks")).drop("parts", "blocks"))

        def find(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(own) and len(asking):
                results = search(unit(own["embedding"]), unit(asking["embedding"]), asking["bound"].to_numpy(), k + 1,
                                 limit, leaf_vectors)
                for query_id, (places, cosines, bound) in zip(asking["query_id"], results):
                    found += [(query_id, own["ids"].iat[p], c, bound) for p, c in zip(places, cosines)]
            return pd.DataFrame(found, columns=["query_id", "ids", "score", "bound"])

        keys = ["cell", "part", "block"]
        return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
            find, "query_id bigint, ids array<bigint>, score double, bound double")

    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    at_home = saved(look(queries.withColumn("bound", F.lit(4.0)).withColumn("cell", cell_of("embedding"))), "near_vectors")
    bounds = at_home.groupBy("query_id").agg(F.min("bound").alias("bound"))
    further = (queries.join(bounds, "query_id").withColumn("home", cell_of("embedding"))
               .withColumn("cell", F.explode(other_cells("embedding", "bound"))).where("cell != home").drop("home"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (at_home.union(look(further.select("query_id", "embedding", "bound", "cell")))
            .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every row whose id is divisible by 50."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
