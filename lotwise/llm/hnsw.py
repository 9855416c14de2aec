"""A hierarchical navigable small-world graph over unit vectors, searched in batches.

All searches run for a block of queries at once: every step expands the best
open candidates of each query and merges their neighbours into its beam.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

LINKS = 16
BUILD_BEAM = 32
_EXPAND = 4
_BLOCK = 512
_NONE = -1


def _cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The cosines of each query with its own row of vectors."""
    return (vectors @ queries[:, :, None])[:, :, 0]


class Graph:
    """Layer 0 holds all vectors with 2 * LINKS neighbours each, every layer above about one in LINKS of them."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        n = len(vectors)
        rng = np.random.default_rng(seed)
        order = rng.permutation(n)
        height = np.minimum((-np.log(1 - rng.random(n)) / np.log(LINKS)).astype(int), 6)
        if n:
            height[order[0]] = max(height.max(), 0)
        self.entry = int(order[0]) if n else _NONE
        self.layers = [np.full((n, LINKS * (2 if level == 0 else 1)), _NONE, np.int32)
                       for level in range(int(height.max(initial=0)) + 1)]
        done = 1
        while done < n:  # batches grow with the graph, so each finds its neighbours in what stands already
            batch = order[done:done + min(done, _BLOCK)]
            self._insert(batch, height[batch])
            done += len(batch)

    @classmethod
    def restore(cls, vectors: np.ndarray, entry: int, layers: list[bytes]) -> Graph:
        """A graph from its vectors and the bytes of its layers."""
        graph = cls(vectors[:0])
        graph.vectors, graph.entry = vectors, entry
        graph.layers = [np.frombuffer(layer, np.int32).reshape(len(vectors), -1) for layer in layers]
        return graph

    def _insert(self, batch: np.ndarray, height: np.ndarray) -> None:
        start = np.full((len(batch), 1), self.entry)
        for level in range(len(self.layers) - 1, -1, -1):
            new = height >= level
            found, near = self._beam(level, self.vectors[batch], start, BUILD_BEAM if new.any() else 1)
            start = found[:, :1]
            if new.any():
                kept = self._spread(self.vectors[batch[new]], found[new], near[new], self.layers[level].shape[1])
                self.layers[level][batch[new]] = kept
                self._link_back(level, batch[new], kept)

    def _spread(self, own: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Of candidates sorted by nearness, those nearer to the vector than to one already taken, then the nearest."""
        rivals = self.vectors[ids]
        sims = rivals @ rivals.swapaxes(1, 2)
        taken = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            rival = np.where(taken, sims[:, i], -np.inf).max(axis=1, initial=-np.inf)
            taken[:, i] = (ids[:, i] >= 0) & (near[:, i] > rival) & (taken.sum(axis=1) < most)
        rank = np.argsort(np.where(taken, 0, np.where(ids >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
        kept = np.take_along_axis(ids, rank, axis=1)
        return np.pad(kept, ((0, 0), (0, most - kept.shape[1])), constant_values=_NONE)

    def _link_back(self, level: int, batch: np.ndarray, kept: np.ndarray) -> None:
        table = self.layers[level]
        src, dst = np.repeat(batch, kept.shape[1]), kept.ravel()
        src, dst = src[dst >= 0], dst[dst >= 0]
        order = np.argsort(dst, kind="stable")
        src, dst = src[order], dst[order]
        nodes, first, count = np.unique(dst, return_index=True, return_counts=True)
        most = table.shape[1]
        for at in range(0, len(nodes), _BLOCK):
            some, width = nodes[at:at + _BLOCK], min(int(count[at:at + _BLOCK].max()), 2 * most)
            place = np.arange(width)
            index = np.minimum(first[at:at + _BLOCK, None] + place, len(src) - 1)
            added = np.where(place < count[at:at + _BLOCK, None], src[index], _NONE)
            ids = np.concatenate([table[some], added], axis=1)
            near = np.where(ids >= 0, _cosines(self.vectors[some], self.vectors[ids]), -np.inf)
            rank = np.argsort(-near, axis=1, kind="stable")
            ids, near = np.take_along_axis(ids, rank, axis=1), np.take_along_axis(near, rank, axis=1)
            table[some] = self._spread(self.vectors[some], ids, near, most)

    def _beam(self, level: int, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query, nearest first, and their cosines."""
        q, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((q, len(self.vectors) + 1), bool)  # the last column stands for "no neighbour"
        seen[:, _NONE] = True
        ids = np.full((q, max(beam, 1)), _NONE)
        ids[:, :1] = start
        near = np.where(ids >= 0, _cosines(queries, self.vectors[ids]), -np.inf)
        seen[rows, start] = True
        opened = ids < 0
        while not opened.all():
            pick = np.argsort(opened, axis=1, kind="stable")[:, :_EXPAND]  # ids are sorted by nearness
            fresh = ~np.take_along_axis(opened, pick, axis=1)
            np.put_along_axis(opened, pick, True, axis=1)
            next_ids = self.layers[level][np.take_along_axis(ids, pick, axis=1)]
            next_ids = np.where(fresh[:, :, None], next_ids, _NONE).reshape(q, -1)
            next_ids = np.sort(next_ids, axis=1)
            next_ids[:, 1:][next_ids[:, 1:] == next_ids[:, :-1]] = _NONE
            next_ids = np.where(seen[rows, next_ids], _NONE, next_ids)
            seen[rows, next_ids] = True
            more = np.where(next_ids >= 0, _cosines(queries, self.vectors[next_ids]), -np.inf)
            all_ids, all_near = np.concatenate([ids, next_ids], axis=1), np.concatenate([near, more], axis=1)
            all_open = np.concatenate([opened, next_ids < 0], axis=1)
            rank = np.argsort(-all_near, axis=1, kind="stable")[:, :ids.shape[1]]
            ids, near = np.take_along_axis(all_ids, rank, axis=1), np.take_along_axis(all_near, rank, axis=1)
            opened = np.take_along_axis(all_open, rank, axis=1)
        return ids, near

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.full((len(queries), 1), self.entry)
        for level in range(len(self.layers) - 1, 0, -1):
            start = self._beam(level, queries, start, 1)[0]
        return self._beam(0, queries, start, beam)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) index pairs with a cosine of at least ``least``.

        A query whose whole beam is near enough may have more to find, so its
        beam grows until it ends in a vector that is too far, or holds all.
        """
        found_q, found_v = [], []
        for at in range(0, len(queries), _BLOCK):
            todo, width = np.arange(at, min(at + _BLOCK, len(queries))), min(beam, len(self.vectors))
            while len(todo):
                if 4 * width >= len(self.vectors):
                    near = queries[todo] @ self.vectors.T
                    row, ids = np.nonzero(near >= least)
                    full = np.zeros(len(todo), bool)
                else:
                    all_ids, near = self.search(queries[todo], width)
                    full = near[:, -1] >= least
                    row, col = np.nonzero((near >= least) & ~full[:, None])
                    ids = all_ids[row, col]
                found_q.append(todo[row])
                found_v.append(ids)
                todo, width = todo[full], 4 * width
        return np.concatenate([*found_q, np.empty(0, int)]), np.concatenate([*found_v, np.empty(0, int)])


def audited_beam(graph: Graph, queries: np.ndarray, least: float, recall: float, sample: int = 200) -> int:
    """The smallest beam (from 16, doubling) that finds ``recall`` of the true links of some sampled vectors.

    Some are queries, some stored vectors, which at least have themselves to find.
    """
    some = np.concatenate([v[np.linspace(0, len(v) - 1, min(sample, len(v))).astype(int)] for v in (queries, graph.vectors)])
    true = int((some @ graph.vectors.T >= least).sum())
    beam = 16
    while 4 * beam < len(graph.vectors) and len(graph.within(some, least, beam)[0]) < recall * true:
        beam *= 2
    return beam


cloudpickle.register_pickle_by_value(sys.modules[__name__])
