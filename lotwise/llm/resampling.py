"""Drawing documents that resemble a target collection.

Texts are bags of hashed word runs. A bucket's gain is how much likelier it
is in the target than in the corpus, on a logarithmic scale; a document's
weight is the mean gain of its features. Adding Gumbel noise to the weights
and taking the highest scores draws without replacement in proportion to
the exponential of the weights.

The highest scores are found by sorting by regular sampling: runs are
sorted where they are, evenly spaced rows of them give the splitters, each
segment between two splitters is merged in one task, and the counts of the
segments before it give every row its exact rank.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.word_buckets import WordBuckets
from lotwise.session import checkpoint_root

#: Gains and scores are whole thousandths.
SCALE = 1000
#: Rows that all runs together send to the driver, at most, to choose splitters from.
SAMPLES = 100_000
ROWS_PER_SEGMENT = 1_000_000
#: Letters A to Z in lower case, letters, digits and bytes of other characters as they are, spaces for the rest.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


class FeatureHasher:
    """Buckets of all runs of 1 to ``longest`` consecutive words of a text, repeats included."""

    def __init__(self, buckets: int, longest: int):
        self.known = WordBuckets(buckets)
        self.longest = longest

    def __call__(self, text: str | None) -> tuple[int, list[int]]:
        """Number of words, and the features' buckets."""
        words = (text or "").encode().translate(_WORD_BYTES).split()
        found = [self.known[w] for w in words]
        for n in range(2, self.longest + 1):
            found += [crc32(b" ".join(words[i:i + n])) % self.known.buckets for i in range(len(words) - n + 1)]
        return len(words), found


def bucket_counts(texts: DataFrame, buckets: int, longest: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, total = FeatureHasher(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch[text_col]:
                total += np.bincount(hasher(text)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text_col).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():  # a row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    buckets, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(SCALE * math.log((int(t) + 1) * (of_corpus + buckets) / ((int(s) + 1) * (of_target + buckets))))
                     for s, t in zip(corpus, target)], dtype=np.int64)


def importance(text: Column, gains: np.ndarray, longest: int) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the features (none: 0)."""

    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = FeatureHasher(len(gains), longest)
        for batch in texts:
            rows = []
            for t in batch:
                n_words, found = hasher(t)
                rows.append((n_words, len(found), int(gains[found].sum()) // len(found) if found else 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    weigh.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(weigh, "n_words long, n_features long, weight long")(text)


def gumbel(row_id: Column, seed: int) -> Column:
    """Repeatable Gumbel noise of a row, in thousandths; NULL for a row without an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), row_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def rank_highest(rows: DataFrame, eligible: Column, quota: int, score: str = "score", tie: str = "doc_id") -> DataFrame:
    """Add ``rank``: 1 to ``quota`` for the eligible rows of highest ``score`` (ties: smaller ``tie``), else NULL.

    ``rows`` is read several times and should be stored. Both columns are
    integers; rows without one of them get no rank. Of rows that agree in
    both, any may come first.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_fits", F.coalesce(eligible & F.col(score).isNotNull() & F.col(tie).isNotNull(), F.lit(False)))
    fits = rows.filter("_fits")
    n = fits.count()
    every = max(1, -(-n // SAMPLES))

    def regular(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = every // 2
        for batch in batches:
            yield batch.iloc[at::every]
            at = at - len(batch) if at >= len(batch) else (at - len(batch)) % every

    key = np.dtype([("score", "i8"), ("tie", "i8")])

    def keys(scores: pd.Series, ties: pd.Series) -> np.ndarray:
        found = np.empty(len(scores), key)
        found["score"], found["tie"] = -scores.to_numpy(np.int64), ties.to_numpy(np.int64)
        return found

    runs = fits.select(F.col(score).cast("bigint").alias("score"), F.col(tie).cast("bigint").alias("tie")).sortWithinPartitions(
        F.desc("score"), "tie")
    samples = runs.mapInPandas(regular, "score long, tie long").toPandas()  # SAMPLES rows at most
    samples = np.sort(keys(samples["score"], samples["tie"]), order=["score", "tie"])
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // ROWS_PER_SEGMENT)
    splitters = samples[[i * len(samples) // segments for i in range(1, segments)]] if len(samples) else samples

    def segment(scores: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys(scores, ties), "right"))

    segment.__annotations__ = {"scores": pd.Series, "ties": pd.Series, "return": pd.Series}
    dealt = rows.withColumn("_segment", F.when(F.col("_fits"), F.pandas_udf(segment, "int")(
        F.coalesce(F.col(score).cast("bigint"), F.lit(0)), F.coalesce(F.col(tie).cast("bigint"), F.lit(0)))))
    counts = dict(dealt.filter("_fits").groupBy("_segment").count().collect())  # a row for each segment
    before = np.cumsum([0] + [counts.get(i, 0) for i in range(segments)])
    drawn = int(np.searchsorted(before, quota))  # later segments hold no drawn row and stay where they are
    offsets = spark.createDataFrame([(i, int(before[i])) for i in range(segments)], "_segment int, _before long")
    merge = Window.partitionBy("_segment").orderBy(F.desc(score), tie)
    ranked = (dealt.filter(F.col("_segment") < drawn).withColumn("rank", F.row_number().over(merge))
              .join(F.broadcast(offsets), "_segment").withColumn("rank", F.col("_before") + F.col("rank"))
              .withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank"))).drop("_before"))
    rest = dealt.filter(F.coalesce(F.col("_segment") >= drawn, F.lit(True))).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).drop("_fits", "_segment")


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, buckets: int = 10_000, longest: int = 1,
             least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those like ``target`` preferred.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``target`` has
    ``text``; NULL texts have no words. Returns all documents with
    ``n_features``, ``weight``, ``score`` and ``rank`` (NULL: not drawn).
    Documents without an id have no score and are never drawn.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = (docs.select("doc_id", importance(F.col("text"), gains, longest).alias("found"))
              .select("doc_id", "found.*").withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)).checkpoint())
    fits = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    quota = percent * scored.filter(fits).count() // 100
    return rank_highest(scored, fits, quota).select("doc_id", "n_features", "weight", "score", "rank")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
