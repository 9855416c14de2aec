"""Sharding along a Hilbert curve, so that shards are compact in several metadata dimensions.

Each row's metadata is quantised to a small grid, the grid cell is mapped to
its position on a Hilbert curve, and the curve is cut into runs of equal row
count. Neighbours on the curve are neighbours in every dimension, so a
filter on any of them can skip most shards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ordering slices per curve cell: a cell with a third of all rows is ranked in this many tasks.
SLICES = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hilbert_index(coords: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a grid cell with ``bits`` bits per dimension.

    The inverse-undo and Gray-code steps of Skilling's transform, folded over
    a coordinate array.
    """
    n = len(coords)
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    x = F.array(*[c.cast("bigint") for c in coords])
    if levels:
        steps = F.array(*[F.struct(F.lit(q).cast("bigint").alias("q"), F.lit(i).alias("i"))
                          for q in levels for i in range(n)])

        def undo(acc: Column, step: Column) -> Column:
            low = step["q"] - 1
            own, first = F.get(acc, step["i"]), F.get(acc, F.lit(0))
            swap = first.bitwiseXOR(own).bitwiseAND(low)
            return F.transform(acc, lambda v, j: F.when(
                own.bitwiseAND(step["q"]) != 0, F.when(j == 0, v.bitwiseXOR(low)).otherwise(v)
            ).otherwise(F.when((j == 0) | (j == step["i"]), v.bitwiseXOR(swap)).otherwise(v)))

        x = F.aggregate(steps, x, undo)
    zero = F.lit(0).cast("bigint")
    gray = _let(x, lambda y: F.transform(y, lambda _, j: F.aggregate(
        F.slice(y, F.lit(1), j + 1), zero, lambda acc, v: acc.bitwiseXOR(v))))
    qs = F.array(*[F.lit(q).cast("bigint") for q in levels]) if levels else F.array(zero)

    def interleave(y: Column) -> Column:
        flip = F.aggregate(qs, zero, lambda acc, q: F.when(
            F.get(y, F.lit(n - 1)).bitwiseAND(q) != 0, acc.bitwiseXOR(q - 1)).otherwise(acc))
        places = F.array(*[F.struct(F.lit(1 << b).cast("bigint").alias("bit"), F.lit(i).alias("i"))
                           for b in range(bits - 1, -1, -1) for i in range(n)])
        return _let(flip, lambda t: F.aggregate(places, zero, lambda acc, p: acc * 2 + F.when(
            F.get(y, p["i"]).bitwiseXOR(t).bitwiseAND(p["bit"]) != 0, 1).otherwise(0)))

    return _let(gray, interleave)


def category_level(value: Column, bits: int) -> Column:
    """A stable grid level for a category: equal values share a level; NULL has one too."""
    return F.pmod(F.xxhash64(value), F.lit(1 << bits))


def magnitude_level(value: Column, bits: int, octaves: int = 3) -> Column:
    """A grid level per ``octaves`` doublings of a count; NULL and negatives are level 0."""
    level = F.floor(F.log2(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)) + 1) / octaves)
    return F.least(level, F.lit((1 << bits) - 1))


def hilbert_shards(df: DataFrame, levels: list[Column], bits: int, order: list[str], n_shards: int) -> DataFrame:
    """Add ``curve`` (cell on the curve), ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... in the shard).

    Shards hold runs of the curve and differ by one row at most; with fewer
    rows than shards the last ones stay empty. ``order`` names columns that
    tell rows of one cell apart; rows equal in all of them are
    interchangeable. Ranks come from a count per cell and slice (at most
    2^(bits * dimensions) * SLICES of them), so no task sees a whole cell.
    Input columns named like an added one are replaced.
    """
    kept = [c for c in df.columns if c not in ("curve", "shard", "slot")]
    placed = df.withColumns({"curve": hilbert_index(levels, bits),
                             "_slice": F.pmod(F.xxhash64(*order), F.lit(SLICES))})
    group = ["curve", "_slice"]
    so_far = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(*group, F.coalesce(F.sum("_n").over(so_far), F.lit(0)).alias("_start"),
                           F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1 + F.col("_start")
    shard = F.call_function("div", F.col("_rank") * n_shards, F.col("_total"))
    first = F.call_function("div", F.col("shard") * F.col("_total") + (n_shards - 1), F.lit(n_shards).cast("bigint"))
    return (placed.join(starts, group).withColumn("_rank", rank.cast("bigint"))
            .withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") - first)
            .select(*kept, "curve", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in curve order, for readers that prune by file statistics."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
