"""Quality scores of documents from the company their words keep.

Every word gets a vector by random indexing: it sums up fixed random vectors
of the words that stand next to it, over the whole corpus. A document pools
the vectors of its words, and a network of two layers, trained on labelled
documents, turns the pooled vector into a probability, whose sharpness is
set on documents that the training did not see.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.word_buckets import WordBuckets

#: Runs of letters and digits, and runs of symbols, are the words.
WORD = re.compile(r"\w+|[^\w\s]+")
#: Words whose hashes fall together share a vector.
BUCKETS = 1 << 14
DIMENSIONS = 32
#: Words to either side that count as neighbours.
WINDOW = 2
#: Each random vector has two components of 1 and two of -1.
SIGNS = (1, 1, -1, -1)
THRESHOLD = 0.3


class WordReader:
    """Turns texts into the buckets of their words, in order."""

    def __init__(self) -> None:
        self.known = WordBuckets(BUCKETS)

    def __call__(self, text: str | None) -> np.ndarray:
        words = WORD.findall(text or "")
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def random_index(seed: int) -> np.ndarray:
    """For each bucket, the components of its random vector that are not 0, in the order of ``SIGNS``."""
    return np.random.default_rng(seed).integers(0, DIMENSIONS, (BUCKETS, len(SIGNS)))


def add_contexts(total: np.ndarray, words: np.ndarray, index: np.ndarray) -> None:
    """Add to ``total`` (buckets x dimensions, flat) the random vectors of each word's neighbours.

    ``words`` holds texts one after the other, each followed by ``WINDOW``
    entries of -1.
    """
    for distance in range(1, WINDOW + 1):
        left, right = words[:-distance], words[distance:]
        beside = (left >= 0) & (right >= 0)
        for a, b in ((left[beside], right[beside]), (right[beside], left[beside])):
            for place, sign in enumerate(SIGNS):
                total += sign * np.bincount(a * DIMENSIONS + index[b, place], minlength=len(total))


def word_vectors(docs: DataFrame, text_col: str = "text", seed: int = 1) -> np.ndarray:
    """Unit vectors of all words (buckets x dimensions) from every text of ``docs``."""
    components = [f"c{i}" for i in range(DIMENSIONS)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, index, total = WordReader(), random_index(seed), np.zeros(BUCKETS * DIMENSIONS, np.int64)
        gap, pending, held = np.full(WINDOW, -1), [], 0
        for batch in batches:
            for text in batch[text_col]:
                pending += [read(text), gap]
                held += len(pending[-2])
                if held > 500_000:
                    add_contexts(total, np.concatenate(pending), index)
                    pending, held = [], 0
        if pending:
            add_contexts(total, np.concatenate(pending), index)
        rows = total.reshape(BUCKETS, DIMENSIONS)
        used = np.flatnonzero(rows.any(axis=1))
        yield pd.DataFrame(rows[used], columns=components).assign(bucket=used)

    schema = ", ".join(f"{c} long" for c in components) + ", bucket int"
    sums = (docs.select(text_col).mapInPandas(count, schema).groupBy("bucket")
            .agg(*[F.sum(c).alias(c) for c in components]).toPandas())  # a row for each bucket
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    vectors[sums["bucket"]] = sums[components]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of a text's words, and how much they change from word to word; no words: zeros."""
    pooled = np.zeros(3 * DIMENSIONS)
    if len(words):
        own = vectors[words]
        pooled[:DIMENSIONS], pooled[DIMENSIONS:2 * DIMENSIONS] = own.mean(axis=0), own.std(axis=0)
    if len(words) > 1:
        pooled[2 * DIMENSIONS:] = np.abs(np.diff(own, axis=0)).mean(axis=0)
    return pooled


@dataclass(frozen=True)
class Network:
    """Standardised inputs, a layer of tanh units, one logit, and the temperature that the logit is divided by."""

    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.weights
        return np.tanh((inputs - self.mean) / self.spread @ inner + inner_bias) @ outer + outer_bias

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -500, 500)))


def train_network(inputs: np.ndarray, labels: np.ndarray, units: int = 16, epochs: int = 60, rate: float = 0.01,
                  decay: float = 1e-3, batch: int = 256, seed: int = 1) -> Network:
    """Fit by gradient descent with per-weight step sizes (Adam) on the logistic loss."""
    rng = np.random.default_rng(seed)
    mean, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    scaled = (inputs - mean) / spread
    weights = [rng.normal(0, len(mean) ** -0.5, (len(mean), units)), np.zeros(units), rng.normal(0, units ** -0.5, units),
               np.zeros(1)]
    slopes, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(scaled))
        for at in range(0, len(order), batch):
            x, y = scaled[order[at:at + batch]], labels[order[at:at + batch]]
            hidden = np.tanh(x @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -500, 500))) - y) / len(y)
            back = np.outer(error, weights[2]) * (1 - hidden ** 2)
            gradients = [x.T @ back + decay * weights[0], back.sum(axis=0), hidden.T @ error + decay * weights[2],
                         error.sum(keepdims=True)]
            step += 1
            for i, g in enumerate(gradients):
                slopes[i] = 0.9 * slopes[i] + 0.1 * g
                squares[i] = 0.999 * squares[i] + 0.001 * g ** 2
                weights[i] = weights[i] - rate * (slopes[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    return Network(mean, spread, tuple(weights))


def calibrate(network: Network, inputs: np.ndarray, labels: np.ndarray) -> Network:
    """The network with the temperature under which ``labels`` are likeliest.

    Each label counts as slightly unsure (as if one more example of either
    kind had been seen), or perfectly told examples would ask for certainty.
    """
    logits, good = network.logits(inputs), labels == 1
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    loss = {t: (np.logaddexp(0, logits / t) - target * logits / t).mean() for t in np.geomspace(0.25, 16, 97)}
    return Network(network.mean, network.spread, network.weights, min(loss, key=loss.__getitem__))


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network | None
    #: Score of every text when the examples were all of one kind.
    constant: float

    def score(self, text: Column) -> Column:
        """Likelihood, 0 to 1, that each text is good; NULL is an empty text."""

        def each(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            read = WordReader()
            for batch in texts:
                if self.network is None or not len(batch):
                    yield pd.Series([self.constant] * len(batch), dtype="float64")
                else:
                    yield pd.Series(self.network.probability(np.stack([pool(read(t), self.vectors) for t in batch])))

        each.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(each, "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", max_labelled: int = 20_000) -> QualityModel:
    """Learn word vectors from all ``docs`` and a network from ``labels`` (doc_id, quality 0/1).

    The network sees at most about ``max_labelled`` labelled documents,
    chosen by a hash of their id; a fifth of them set the temperature. NULL
    ids and labels are ignored, of contradicting labels the 0 counts, and
    copies of a text count once.
    """
    vectors = word_vectors(docs, text_col)
    known = (labels.select("doc_id", "quality").filter("doc_id IS NOT NULL AND quality IS NOT NULL")
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = WordReader()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "pooled": [pool(read(t), vectors) for t in batch["text"]]})

    examples = (docs.select("doc_id", F.col(text_col).alias("text"))
                .join(F.broadcast(sample), "doc_id")  # at most about max_labelled short rows
                .withColumn("doc_id", F.col("doc_id").cast("string"))
                .mapInPandas(pooled, "doc_id string, quality int, pooled array<double>").toPandas())
    examples = examples.sort_values("doc_id").reset_index(drop=True)
    inputs = np.stack(examples["pooled"]) if len(examples) else np.zeros((0, 3 * DIMENSIONS))
    _, once = np.unique(inputs, axis=0, return_index=True)
    inputs, good = inputs[np.sort(once)], (examples["quality"].to_numpy()[np.sort(once)] == 1).astype(float)
    constant = (good.sum() + 1) / (len(good) + 2)
    aside = np.arange(len(good)) % 5 == 4
    if len(np.unique(good[~aside])) < 2:
        return QualityModel(vectors, None, constant)
    network = train_network(inputs[~aside], good[~aside])
    return QualityModel(vectors, calibrate(network, inputs[aside], good[aside]) if aside.any() else network, constant)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
