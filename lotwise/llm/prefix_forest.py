"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree is a sorted array of long bit strings, one per vector: on which
side of random planes it lies. A query descends every tree to its longest
matching prefix, then ascends in all trees at once, one bit at a time, until
the matching ranges hold enough candidates; only those are measured.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.vectors import as_matrix, usable_vectors

BITS = 30


class PrefixForest:
    """Sorted hash strings of some vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.vectors = vectors
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees, BITS))
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        sides = np.tensordot(vectors - self.centre, self.planes, axes=1) > 0
        return sides @ (1 << np.arange(BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query and tree the range of the sorted array to look at: ``least`` entries over all trees, or all."""
        codes = self._codes(queries)
        low, high = np.zeros(codes.shape, np.int64), np.full(codes.shape, len(self.vectors))
        open_ = np.arange(len(queries))
        for dropped in range(BITS + 1):
            prefix = codes[open_] >> dropped << dropped
            for tree in range(codes.shape[1]):
                low[open_, tree] = np.searchsorted(self.codes[:, tree], prefix[:, tree])
                high[open_, tree] = np.searchsorted(self.codes[:, tree], prefix[:, tree] + (1 << dropped))
            open_ = open_[(high[open_] - low[open_]).sum(axis=1) < least]
            if not len(open_):
                break
        return low, high

    def nearest(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, least: int) -> pd.DataFrame:
        """The ``k`` nearest candidates of each query by Euclidean distance, ties to the smaller id, never its own id."""
        low, high = self.candidates(queries, least)
        found = []
        for q, query in enumerate(queries):
            near = np.zeros(len(ids), bool)
            for tree in range(low.shape[1]):
                near[self.order[low[q, tree]:high[q, tree], tree]] = True
            rows = np.nonzero(near & (ids != query_ids[q]))[0]
            distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[rows], distance))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[q], "id": ids[rows[best]], "score": distance[best]}))
        return pd.concat(found)


def _one_of(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts))


def _each_of(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))


def nearest_neighbours(df: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                       trees: int = 32, share: float = 0.8, shard_rows: int = 20_000,
                       block_queries: int = 5_000) -> DataFrame:
    """``query_id, rank, <id_col>, score``: the ``k`` nearest vectors found for each query, by Euclidean distance.

    Every query meets every shard of ``df``; in a shard at least ``share`` of its
    size is gathered over all trees, where near vectors count once per tree.
    Candidates are all rows but those with the query's own id. Rows with a
    NULL id or an unusable vector take no part, vectors of different length
    never meet, and rows that repeat id and vector count once. Other columns are ignored.
    """
    index = usable_vectors(df, id_col, vector_col).filter("id IS NOT NULL").distinct()
    asked = usable_vectors(queries, id_col, vector_col).filter("id IS NOT NULL").distinct()
    shards = -(-max(1, df.count()) // shard_rows)
    blocks = -(-max(1, asked.count()) // block_queries)
    placed = index.withColumn("shard", _one_of(shards)).withColumn("block", _each_of(blocks))
    sent = asked.withColumn("block", _one_of(blocks)).withColumn("shard", _each_of(shards))

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        forest = PrefixForest(as_matrix(own["vector"]), trees)
        least = max(int(share * len(own)), (k + 1) * trees)  # so small shards give k others as well
        return forest.nearest(as_matrix(wanted["vector"]), wanted["id"].to_numpy(), own["id"].to_numpy(), k, least)

    keys = ["dim", "shard", "block"]
    found = (placed.groupBy(*keys).cogroup(sent.groupBy(*keys))
             .applyInPandas(search, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
