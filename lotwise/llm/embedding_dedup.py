"""Near-duplicate embeddings: links by cosine within a label, found through small-world graphs.

Each label's distinct vectors are cut into shards with a navigable graph
each. Every vector asks every shard of its label; how wide it searches is
audited against exact search on a sample of queries. Found pairs are
verified in double precision and joined to components.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.hnsw import Graph, audited_beam
from lotwise.llm.vectors import as_matrix, usable_vectors
from lotwise.session import checkpoint_root

SHARD_ROWS = 20_000
AUDITED_RECALL = 0.999
_SLACK = 1e-4  # graphs search in single precision


def _pack(shard: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard: ids, copies, unit vectors and the layers of its graph, as bytes."""
    vectors = as_matrix(shard["vector"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = Graph(vectors.astype(np.float32))
    return pd.DataFrame({
        "label": shard["label"].iloc[:1], "dim": shard["dim"].iloc[:1], "shard": shard["shard"].iloc[:1],
        "ids": [shard["id"].to_numpy(np.int64).tobytes()], "copies": [shard["copies"].to_numpy(np.int64).tobytes()],
        "vectors": [vectors.tobytes()], "entry": [graph.entry], "layers": [[layer.tobytes() for layer in graph.layers]]})


def _lowest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The lowest node each of ``n`` nodes reaches over the edges (a, b)."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = low[low]
        if (low == before).all():
            return low


def _find_links(least: float):
    """For one pair of shards: links per vector, and one edge from each to the lowest vector it reaches."""

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        row = pair.iloc[0]
        ids, own_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
        vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
        queries = np.frombuffer(row["q_vectors"]).reshape(len(own_ids), -1)
        graph = Graph.restore(vectors.astype(np.float32), row["entry"], row["layers"])
        single = queries.astype(np.float32)
        beam = audited_beam(graph, single, least - _SLACK, AUDITED_RECALL)
        q, v = graph.within(single, least - _SLACK, beam)
        same = row["shard"] == row["q_shard"]
        if same:  # a pair counts whichever side has found it
            q, v = np.unique(np.stack([np.minimum(q, v), np.maximum(q, v)])[:, q != v], axis=1)
        true = np.concatenate([(queries[q[i:i + 50_000]] * vectors[v[i:i + 50_000]]).sum(axis=1) >= least
                               for i in range(0, len(q), 50_000)] or [np.empty(0, bool)])
        q, v = q[true], v[true]
        offset = 0 if same else len(own_ids)
        all_ids = own_ids if same else np.concatenate([own_ids, ids])
        copies = np.frombuffer(row["q_copies"], np.int64)
        copies = copies if same else np.concatenate([copies, np.frombuffer(row["copies"], np.int64)])
        v = v + offset
        links = np.bincount(q, copies[v], len(all_ids)) + np.bincount(v, copies[q], len(all_ids))
        low = _lowest_reached(q, v, len(all_ids))
        linked = links > 0
        return pd.DataFrame({"id": all_ids[linked], "links": links[linked].astype(np.int64), "to": all_ids[low[linked]]})

    return search


def embedding_groups(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     least: float = 0.93, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``<id_col>, n_links, component_id, kept`` for every row: links to vectors with a cosine of ``least`` or more.

    Only vectors with equal labels are compared. NULL labels, NULL ids and
    unusable vectors link with nothing and are kept; vectors of different
    length never link. Exact copies link with each other and share one
    place in the graphs. Rows that repeat an id are counted as vectors of
    their own but share their links and component. Other columns are ignored.
    """
    checkpoint_root(df.sparkSession)
    rows = (usable_vectors(df, id_col, vector_col, F.col(label_col).alias("label"))
            .filter("id IS NOT NULL AND label IS NOT NULL"))
    same = ["label", "dim", "vector"]
    distinct = rows.groupBy(*same).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    parts = distinct.groupBy("label", "dim").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    kind = df.schema[label_col].dataType.simpleString()
    packed = (distinct.join(parts, ["label", "dim"])
              .select("label", "dim", F.pmod(F.xxhash64("id"), F.col("shards")).alias("shard"), "id", "copies", "vector")
              .groupBy("label", "dim", "shard")
              .applyInPandas(_pack, f"label {kind}, dim int, shard long, ids binary, copies binary, vectors binary, "
                                    "entry int, layers array<binary>").checkpoint())
    asking = packed.select("label", "dim", *[F.col(c).alias(f"q_{c}") for c in ("shard", "ids", "copies", "vectors")])
    found = (packed.join(asking, ["label", "dim"]).filter("q_shard <= shard")
             .groupBy("label", "dim", "shard", "q_shard")
             .applyInPandas(_find_links(least), "id long, links long, to long").checkpoint())
    classes = connected_components(found.select(F.col("id").alias("src"), F.col("to").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = (distinct.join(links, "id", "left").join(classes, F.col("id") == F.col("node"), "left")
              .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    grouped = (rows.join(judged, same).groupBy(F.col("id").alias("_id"))
               .agg(F.max("links").alias("links"), F.min("component").alias("component")))
    return df.select(F.col(id_col).alias("own")).join(grouped, F.col("own") == F.col("_id"), "left").select(
        F.col("own").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "own").alias("component_id"),
        F.coalesce(F.col("own") == F.coalesce("component", "own"), F.lit(True)).alias("kept"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
