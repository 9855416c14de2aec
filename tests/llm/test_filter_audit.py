"""The audit equals applying the filters one after the other, and the popcount equals looking at every bit."""

import re
from itertools import permutations

import numpy as np

from lotwise.llm.filter_audit import audit_filters, judge_documents, positional_popcount

DOCS = "doc_id long, text string, source string, part string, failed int, good string"
LABELS = "doc_id long, quality int, toxic int"
LONG = " ".join(f"w{i}" for i in range(200))
# Texts made up for the test: (doc_id, text, source)
ROWS = [(1, LONG, "a"), (2, LONG, "a"), (3, LONG, "b"), (4, LONG + " #", "a"), (5, "w " * 250, "a"), (6, None, None), (7, "", ""),
        (8, LONG.upper(), "b"), (9, "short", "b"), (10, "short", "b"), (11, " \x1c\t\x0bä ö ", "a"), (None, LONG, "a"),
        (12, "A" + "a" * 49, "b"), (13, "A" + "a" * 48, "b"), (14, " ".join(f"w{i // 2}" for i in range(400)), "b")]
KNOWN = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, 1, None), (9, None, 1), (9, 1, 0), (None, 1, 1), (99, 1, 1)]


def test_popcount_counts_every_bit():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 4, 100, 1000):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_popcount(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def failures(doc_id, text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in ROWS)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": earlier}


def simulated():
    known = {}
    for doc_id, quality, toxic in KNOWN:
        good, bad = known.get(doc_id, (False, False))
        known[doc_id] = (good or quality == 1, bad or toxic == 1)
    rows = {}
    for part in {s or "" for _, _, s in ROWS}:
        docs = [(i, failures(i, t), *(known.get(i, (False, False)) if i is not None else (False, False)))
                for i, t, s in ROWS if (s or "") == part]
        steps = {}
        for order in map("".join, permutations("ABCDE")):
            left = list(docs)
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[1][name]]
                left = [d for d in left if not d[1][name]]
                steps[order, step] = (name, len(left), len(gone), sum(d[1][name] for d in docs) - len(gone),
                                      sum(d[1][name] and sum(d[1].values()) == 1 for d in docs),
                                      sum(d[2] for d in gone), sum(d[3] for d in gone))
        for (order, step), found in steps.items():
            shares = sum(s[2] for s in steps.values() if s[0] == found[0])
            rows[part, order, step] = (*found[1:], shares)
    return rows


def test_audit_equals_applying_the_filters_in_turn(spark):
    docs = spark.createDataFrame([(*r, "x", 7, "y") for r in ROWS], DOCS)
    report = audit_filters(judge_documents(docs, spark.createDataFrame(KNOWN, LABELS)), "ABCDE")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in report.collect()}
    assert got == simulated()


def test_fewer_filters_and_no_documents(spark):
    judged = spark.createDataFrame([("p", 1, True, False), ("p", 3, False, True), ("p", 0, False, False)],
                                   "part string, failed int, good boolean, toxic boolean")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
           for r in audit_filters(judged, "XY").collect()}
    assert got == {("XY", 1): (1, 2, 0, 1, 1, 1, 3), ("XY", 2): (1, 0, 1, 0, 0, 0, 1),
                   ("YX", 1): (2, 1, 0, 0, 0, 1, 1), ("YX", 2): (1, 1, 1, 1, 1, 0, 3)}
    none = spark.createDataFrame([], DOCS)
    assert audit_filters(judge_documents(none, spark.createDataFrame([], LABELS)), "ABCDE").count() == 0
