"""How quality filters overlap, for every order in which they may be applied.

Whether a document survives a set of filters depends only on which filters
it fails. So each document becomes one word with a bit for every subset of
the filters, set if the document survives that subset. Counting how often
each bit is set (a positional popcount, by carry-save adders) gives the
survivors of all subsets in one pass; every count of every order follows
from them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word has 32 bits, one for each subset of the filters.
MOST_FILTERS = 5
SPACES = " \t\n\x0b\f\r"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """For each of 32 bits, how many of ``words`` have it set.

    Carry-save adders turn three words of one weight into a sum of that
    weight and a carry of twice the weight, 32 bits at once, until at most
    two words of each weight are left to look into.
    """
    counts = np.zeros(32, np.int64)
    weight, words = 1, words.astype(np.uint32)
    while len(words):
        carries = []
        while (third := len(words) // 3):
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def survival_words(filters: int) -> np.ndarray:
    """For each set of failed filters, the word of the subsets that such a document survives."""
    sets = range(1 << filters)
    return np.array([sum(1 << subset for subset in sets if not subset & failed) for failed in sets], dtype=np.uint32)


def subset_survivors(judged: DataFrame, filters: int) -> DataFrame:
    """Per part, and subset of the filters: documents, good ones and toxic ones that survive it.

    ``judged`` has ``part``, ``failed`` (bit i: fails filter i), ``good`` and
    ``toxic``. Each batch of rows is summed where it is, so that the shuffle
    carries 2^filters rows a batch and part, however many documents a part has.
    """
    words = survival_words(filters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows in batch.groupby("part"):
                own = words[rows["failed"]]
                counts = [positional_popcount(own[chosen])[:len(words)]
                          for chosen in (slice(None), rows["good"].to_numpy(), rows["toxic"].to_numpy())]
                yield pd.DataFrame({"part": part, "subset": range(len(words)), "documents": counts[0],
                                    "good": counts[1], "toxic": counts[2]})

    return (judged.select("part", "failed", "good", "toxic")
            .mapInPandas(count, "part string, subset int, documents long, good long, toxic long")
            .groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")]))


def order_report(part: str, names: str, documents: list[int], good: list[int], toxic: list[int]) -> pd.DataFrame:
    """One row for each order of the filters and step in it, from the survivors of all subsets."""
    everything = len(documents) - 1
    shares = {}
    for i, name in enumerate(names):
        before = [s for s in range(len(documents)) if not s >> i & 1]
        shares[name] = sum(factorial(s.bit_count()) * factorial(len(names) - 1 - s.bit_count())
                           * (documents[s] - documents[s | 1 << i]) for s in before)
    rows = []
    for order in permutations(names):
        applied = 0
        for step, name in enumerate(order, 1):
            own = 1 << names.index(name)
            now = applied | own
            removed = documents[applied] - documents[now]
            rows.append((part, "".join(order), step, documents[now], removed, documents[0] - documents[own] - removed,
                         documents[everything ^ own] - documents[everything], good[applied] - good[now],
                         toxic[applied] - toxic[now], shares[name]))
            applied = now
    return pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])


def audit_filters(judged: DataFrame, names: str) -> DataFrame:
    """Report every order of the filters ``names`` (a letter each, five at most) per part.

    ``judged`` is as for :func:`subset_survivors`. Counts are of documents in
    the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    its filter, but were removed earlier), ``unique_fails`` (fail its filter
    only), ``good_lost`` and ``toxic_lost`` of those removed, and ``shapley``,
    what its filter removes summed over all orders. No rows give no report.
    """
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters, not {len(names)}")

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, subsets in zip(batch["part"], batch["subsets"]):
                yield order_report(part, names, *[[s[c] for s in subsets] for c in ("documents", "good", "toxic")])

    return (subset_survivors(judged, len(names)).groupBy("part")
            .agg(F.sort_array(F.collect_list(F.struct("subset", "documents", "good", "toxic"))).alias("subsets"))
            .mapInPandas(report, REPORT))


def text_failures(text: Column) -> Column:
    """Bits of the text filters that a text fails; NULL is an empty text.

    A (bit 0): under 200 words. B: under half of the words are distinct.
    C: over 2 % capitals A to Z. D: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    inner = F.btrim(text, F.lit(SPACES))
    words = F.split(inner, "[ \\t-\\r]+")
    n_words = F.when(inner == "", 0).otherwise(F.size(words))
    n_distinct = F.when(inner == "", 0).otherwise(F.size(F.array_distinct(words)))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n_words < 200, 2 * n_distinct < n_words, 50 * capitals.cast("bigint") > F.char_length(text),
             text.rlike("[#$%&*|]")]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows for :func:`audit_filters`, with the text filters A to D and E: the text of an earlier document again.

    Earlier means a smaller ``doc_id`` in the whole table, whatever filters
    that document fails; rows without an id are neither earlier nor later.
    A missing ``source`` is the part "". ``labels`` (doc_id, quality, toxic)
    may lack documents; of contradicting labels the 1 counts.
    """
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    # A text with many copies shrinks to a row per task here, and the joins below are by document, not by text.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    again = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (rows.select("doc_id", "part", "digest", text_failures(F.col("text")).alias("failed"))
            .join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
            .select("doc_id", "part", (F.col("failed") + again.cast("int") * 16).alias("failed"),
                    *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
