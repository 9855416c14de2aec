"""Every word is packed once, no sequence overflows, and little space is wasted."""

import random

import numpy as np

from lotwise.llm.packing import pack, pack_documents, split_text

COSTS = {8: 8, 16: 16.5, 32: 34}


def test_best_fit_matches_a_plain_search():
    rng = random.Random(2)
    for _ in range(30):
        lengths = [rng.randrange(33) for _ in range(rng.randrange(60))]
        bins, offsets, capacity = pack(np.array(lengths, dtype=np.int64), COSTS)
        opened = []  # capacity and use of each sequence, as a plain search fills them
        for n in sorted(lengths, reverse=True):
            room = [(c - u, i) for i, (c, u) in enumerate(opened) if c - u >= n]
            if room:
                i = min(room)[1]
                opened[i] = (opened[i][0], opened[i][1] + n)
            else:
                opened.append((min((c for c in COSTS if c >= n), key=COSTS.get), n))
        by = {}
        for b, o, c, n in zip(bins, offsets, capacity, lengths):
            by.setdefault(int(b), []).append((int(o), n, int(c)))
        assert len(by) == len(opened)  # which of two equally full sequences is filled may differ
        for own in by.values():
            used = sum(n for _, n, _ in own)
            assert {c for _, _, c in own} == {min(c for c in COSTS if c >= used)}
            spans = sorted((o, o + n) for o, n, _ in own if n)
            assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_pieces_cover_whole_texts(spark):
    texts = ["a b c", None, "", "  \n ", " lead" + " w" * 100, "x" * 50_000, "a b c"]
    rows = [(i if i != 2 else None, t, 0) for i, t in enumerate(texts)] + [(0, "a b c", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, words int")
    got = pack_documents(df, costs=COSTS, group_size=4).collect()
    by = {}
    for r in got:
        by.setdefault(r.doc_id, []).append(r)
    assert len(by) == len(texts) and len(by[0]) == 2
    cut = sorted(by[4], key=lambda r: r.piece)
    assert "".join(texts[4][r.start_char:r.end_char] for r in cut) == texts[4]
    assert [r.words for r in cut] == [32, 32, 32, 5] and all(r.words <= r.capacity - r.bin_offset for r in got)
    assert [p[2] for p in split_text(" ".join("ab" * 8), 16)] == [16]
    assert pack_documents(df.limit(0), costs=COSTS).count() == 0
