"""The fuzzy trie against plain edit distance, and the learned scores on held-out made-up documents."""

import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwise.llm.toxicity import FUZZY_LENGTH, FUZZY_WORD, FuzzyTrie, HitFinder, fit_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@given(st.lists(st.text("abc", min_size=3, max_size=8), min_size=1, max_size=5, unique=True), st.text("abcd", max_size=10))
def test_trie_finds_terms_a_word_starts_with(terms, word):
    want = {}
    for term in terms:
        if word.startswith(term):
            want[term] = 0
        elif len(term) >= FUZZY_LENGTH and word[:1] == term[0] and any(
                distance(term[1:], word[1:n]) <= 1 for n in range(len(term) - 1, len(term) + 2) if n <= len(word)):
            want[term] = 1
        elif FUZZY_WORD <= len(term) < FUZZY_LENGTH and word[:1] == term[0] and distance(term[1:], word[1:]) == 1:
            want[term] = 1
    assert FuzzyTrie(terms).find(word) == want


def test_hits_tell_quotation_from_use():
    finder = HitFinder(["wretched"], window=30)
    assert finder.hits('They said "you wretched man" to him')[1] == {("wretched", 0, True): 1}
    assert finder.hits("You wreched man, wretchedly WRETCHED")[1] == {("wretched", 1, False): 1, ("wretched", 0, False): 2}
    assert finder.hits(None) == (0, {}) and finder.hits("")[0] == 0


def test_short_terms_are_found_misspelled_as_whole_words():
    finder = HitFinder(["scum", "moron", "idiot", "ass"], window=30)
    hits = finder.hits("scun sc0m m0ron id!ot idiott scumbag | morning asx 2024")[1]
    assert hits == {("scum", 1, False): 2, ("moron", 1, False): 1, ("idiot", 1, False): 1, ("idiot", 0, False): 1,
                    ("scum", 0, False): 1}


def test_only_a_pair_of_marks_around_a_word_quotes_it():
    texts = {'"hello" and then you wretch, "bye"': False, "they said 'you wretch' again": True, "don't you wretch, it's late": False,
             "« wretch » is what they said": True, "»wretch«, they said": True, '("wretch")': True, '"wretch': False,
             "„wretch“ was written": True, "the dogs' wretch of an owner's": False}
    finder = HitFinder(["wretch"], window=40)
    assert {t: [*finder.hits(t)[1]] for t in texts} == {t: [("wretch", 0, quoted)] for t, quoted in texts.items()}


def made_up_corpus(n, seed):
    """Invented words; toxic documents hold an invented insult now and then, sometimes misspelled."""
    rng = random.Random(seed)
    parts = ["ba", "lo", "mi", "ter", "sun", "ka", "rel", "vo"]
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.3)
        words = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
        if toxic:
            for _ in range(2 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(["grumpfish", "grumpfsh", "snorkelhead", "Snorkelhead!"])
        rows.append((i, " ".join(words), toxic, "clash"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    train = spark.createDataFrame(made_up_corpus(400, 1), "doc_id long, text string, toxic int, score string")
    labels = train.select("doc_id", "toxic").unionByName(
        spark.createDataFrame([(None, 1), (5, None), (99999, 1)], "doc_id long, toxic int"))
    model = fit_toxicity(train.drop("toxic"), labels)
    fresh = spark.createDataFrame(made_up_corpus(300, 2), train.schema)
    got = fresh.select("toxic", (model.score(F.col("text")) >= 0.3).cast("int").alias("predicted")).collect()
    assert sum(r.toxic == r.predicted for r in got) >= 0.98 * len(got)
    odd = spark.createDataFrame([(None,), ("",), ("ba " * 50_000,), ("x" * 300_000,)], "text string")
    assert all(0 <= r[0] < 0.5 for r in odd.select(model.score(F.col("text"))).collect())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(docs, none)
    assert model.terms == () and all(r[0] < 0.01 for r in docs.select(model.score(F.col("text"))).collect())
    assert fit_toxicity(docs.limit(0), none).terms == ()
