"""Weights, scores and ranks equal a plain computation; documents like the target come first."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from lotwise.llm.resampling import rank_highest, resample

DOCS = "doc_id long, text string, rank string, score string"


def features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, seed, buckets, longest, least_words):
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    corpus = Counter(bucket(f) for _, t in docs for f in features(t, longest)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t, longest)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
             for b in range(buckets)]
    rows = {}
    for doc_id, text in docs:
        n_words, found = features(text, longest)
        weight = math.floor(sum(gains[bucket(f)] for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = (n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fits = sorted((-r[3], i) for i, r in rows.items() if r[0] >= least_words)
    drawn = {i: k for k, (_, i) in enumerate(fits[:percent * len(fits) // 100], 1)}
    return {i: (*r[1:], drawn.get(i)) for i, r in rows.items()}


def test_equals_a_plain_computation(spark):
    rng = random.Random(5)
    words = ["Rain", "sun", "Überall", "naïve", "x1", "é", "a_b", "don't", " z"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "-- !"), (903, "rain " * 5000), (904, docs[0][1])]
    target = ["rain sun " * 4, None, "Überall"]
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(5)
    for longest in (1, 2):
        got = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, seed=9, buckets=50,
                       longest=longest)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(docs, target, 30, 9, 50, longest, 20)


def test_ranks_with_ties_and_missing_values(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, 5, 5, 5, 7, -3])) for i in range(5000)] + [(None, 7)]
    table = spark.createDataFrame(rows, "doc_id long, score long").repartition(7)
    got = rank_highest(table, F.col("doc_id") % 3 != 0, 1500)
    fits = sorted((-s, i) for i, s in rows if s is not None and i is not None and i % 3)
    ranks = {i: k for k, (_, i) in enumerate(fits[:1500], 1)}
    assert sorted((r.doc_id is None, r.doc_id, r.rank) for r in got.collect()) == sorted(
        (i is None, i, ranks.get(i)) for i, _ in rows)
    assert rank_highest(table, F.lit(True), 0).filter("rank IS NOT NULL").count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert resample(none, none, percent=10, seed=1).count() == 0
    row = resample(spark.createDataFrame([(None, "a b", "", "")], DOCS), none, percent=100, seed=1, least_words=1).first()
    assert (row.n_features, row.score, row.rank) == (2, None, None)
