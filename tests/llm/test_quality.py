"""Word vectors equal a plain count of neighbours; the model tells junk from prose it has not seen."""

import random

import numpy as np

from lotwise.llm.quality import (BUCKETS, DIMENSIONS, SIGNS, WINDOW, WordReader, calibrate, fit_quality, random_index,
                                 train_network, word_vectors)

DOCS = "doc_id long, text string, quality string, score double"
LABELS = "doc_id long, quality int"


def test_word_vectors_sum_up_neighbours(spark):
    texts = ["a b c a", "b !! b", None, "", "a"]
    index, read = random_index(1), WordReader()
    plain = np.zeros((BUCKETS, DIMENSIONS))
    for text in texts:
        words = read(text)
        for i, word in enumerate(words):
            for other in [*words[max(0, i - WINDOW):i], *words[i + 1:i + 1 + WINDOW]]:
                for place, sign in zip(index[other], SIGNS):
                    plain[word, place] += sign
    plain /= np.maximum(np.linalg.norm(plain, axis=1, keepdims=True), 1e-9)
    got = word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert np.allclose(got, plain, atol=1e-6)


def sample(rng, good):
    """Text made up for the test: varied words, or few words with stray symbols."""
    words = [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}" for _ in range(rng.randrange(20, 80))]
    return " ".join(words) if good else " ".join(w + rng.choice(["##", "%%"]) for w in words)


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows = [(i, sample(rng, i % 5 != 0), "x", 0.5) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, "", 0.0), (901, "", "", 0.0), (None, "lone", "", 0.0)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(300)] + [(7, None), (None, 1), (5000, 0)], LABELS)
    model = fit_quality(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score(docs.text)).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    assert np.mean([(scores[i] >= 0.3) == (i % 5 != 0) for i in range(300, 600)]) > 0.98


def test_without_examples_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b", "", 0.0), (2, None, "", 0.0)], DOCS)
    for labels, score in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = fit_quality(docs, spark.createDataFrame(labels, LABELS))
        assert [r[0] for r in docs.select(model.score(docs.text)).collect()] == [score, score]
    assert docs.limit(0).select(fit_quality(docs.limit(0), spark.createDataFrame([], LABELS)).score(docs.text)).count() == 0


def test_temperature_softens_an_overconfident_network():
    rng = np.random.default_rng(2)
    inputs = rng.normal(size=(400, 3))
    noisy = (inputs[:, 0] + rng.normal(size=400) > 0).astype(float)
    network = train_network(inputs[:60], noisy[:60], epochs=400)
    assert calibrate(network, inputs[60:], noisy[60:]).temperature > 1
