"""The curve visits neighbouring cells in turn, and shards are even runs of it."""

import itertools

import pytest
from pyspark.sql import functions as F

from lotwise.llm.hilbert import category_level, hilbert_index, hilbert_shards, magnitude_level


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2), (3, 3), (2, 1)])
def test_curve_visits_every_cell_and_only_steps_to_neighbours(spark, dims, bits):
    cells = list(itertools.product(range(1 << bits), repeat=dims))
    names = [f"c{i}" for i in range(dims)]
    df = spark.createDataFrame(cells, ", ".join(f"{n} long" for n in names))
    rows = df.select(*names, hilbert_index([F.col(n) for n in names], bits).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(len(cells)))
    for a, b in zip(rows, rows[1:]):
        assert sum(abs(a[n] - b[n]) for n in names) == 1


def shards(df, n):
    levels = [category_level(F.col("lang"), 2), magnitude_level(F.col("size"), 2)]
    return hilbert_shards(df, levels, 2, ["id"], n)


def test_shards_are_even_gapless_and_follow_the_curve(spark):
    # One language holds most rows; ids repeat, some values are null, and a column clashes with an added one.
    rows = [(i // 2 if i % 9 else None, "en" if i % 7 else None, i * i % 5000 if i % 11 else None, i) for i in range(503)]
    out = shards(spark.createDataFrame(rows, "id long, lang string, size long, slot int"), 7).collect()
    assert len(out) == len(rows)
    by = {}
    for r in out:
        by.setdefault(r.shard, []).append(r)
    sizes = [len(v) for v in by.values()]
    assert set(by) == set(range(7)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())
    ordered = sorted(out, key=lambda r: (r.shard, r.slot))
    assert all(a.curve <= b.curve for a, b in zip(ordered, ordered[1:]))


def test_fewer_rows_than_shards_and_no_rows(spark):
    schema = "id long, lang string, size long"
    three = shards(spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 9)], schema), 10).collect()
    assert len(three) == 3 and len({r.shard for r in three}) == 3 and {r.slot for r in three} == {0}
    assert shards(spark.createDataFrame([], schema), 10).count() == 0
