"""Fingerprints and groups against brute force over all pairs."""

import random
import re

import xxhash

from lotwise.llm.simhash import fingerprint, fingerprint_links, keep_one_per_group, simhash_groups
from tests.llm.test_components import brute_components

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text, k=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    runs = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def odd_documents():
    rng = random.Random(3)
    words = ["Alpha", "beta", "GÄMMA", "delta", "x\u00a0y", "zeta", "1", "\x1c"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 60, 300]))) for _ in range(60)]
    texts += [t + " end" for t in texts[:25]] + texts[:10] + [None, "", " \t\n\x0b", "w " * 70_000]
    return [(i, t, "clash") for i, t in enumerate(texts)]


def test_fingerprint_matches_the_definition():
    for _, text, _ in odd_documents():
        assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_links_find_every_pair_within_three_bits(spark):
    rng = random.Random(11)
    prints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(5):
            flipped = base
            for bit in rng.sample(range(64), rng.randrange(6)):
                flipped ^= 1 << bit
            prints.add(flipped - 2**64 if flipped >= 2**63 else flipped)
    rows = sorted(prints)
    want = {(a, b) for a in rows for b in rows if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    got = fingerprint_links(spark.createDataFrame([(p,) for p in rows], "fingerprint long"))
    assert {tuple(r) for r in got.collect()} == want and want


def test_groups_equal_brute_force(spark):
    rows = odd_documents()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a <= b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = brute_components(links)
    df = spark.createDataFrame(rows, SCHEMA)
    got = simhash_groups(df).collect()
    assert {r.doc_id: r.component_id for r in got} == want and len(got) == len(rows)
    kept = keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_null_and_repeated_ids_and_no_rows(spark):
    one, two = "one two three four", "five six seven eight"
    rows = [(None, one, ""), (4, one, ""), (4, one, ""), (4, two, ""), (None, "nine ten", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_groups(df).collect()) == [
        (0, 0), (0, 4), (4, 4), (4, 4), (4, 4)]
    assert sorted(r.text for r in keep_one_per_group(df).collect()) == [two, "nine ten", one]
    assert keep_one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0
