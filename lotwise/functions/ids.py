"""Assigning new surrogate ids without a global window.

New rows (alerts, lots, products, offers) need ids that are unique, unused
and repeatable for the same input. A single ``row_number()`` over the
whole frame would run in one task, so ranks are taken inside hash buckets
of the row key and shifted by the sizes of the buckets before them: one
shuffle by bucket, plus a tiny per-bucket count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 1 << 16


def assign_ids(df: DataFrame, key_cols: list[str], out_col: str, start: Column | int = 0,
               buckets: int = ID_BUCKETS, block: int | None = None) -> DataFrame:
    """Add ``out_col`` = start + 1 .. start + n, a dense id per row of ``df``.

    ``key_cols`` must identify rows uniquely; ids depend only on them, so a
    rerun on the same rows gives the same ids. ``start`` is usually the
    largest id already in use (a scalar column or a number).

    With ``block`` ids follow the order of the keys: a bucket then holds the
    rows of ``block`` consecutive values of the first key, an integer.
    """
    bucket = (F.pmod(F.xxhash64(*key_cols), F.lit(buckets)) if block is None
              else F.floor(F.col(key_cols[0]) / block))
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key_cols))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        keyed.withColumn("_rank", local)
        .join(F.broadcast(offsets) if block is None else offsets, "_bucket")  # blocks grow in number with the keys
        .withColumn(out_col, (start_col + F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_bucket", "_rank", "_offset")
    )


def max_id(df: DataFrame, col: str, *references: tuple[DataFrame, str]) -> int:
    """Largest id in use (0 for an empty table): one small aggregate.

    ``references`` are columns of other tables that refer to these ids. They
    may point at missing records, whose ids no new record may take.
    """
    ids = df.select(F.col(col).alias("id"))
    for table, column in references:
        ids = ids.unionByName(table.select(F.col(column).alias("id")))
    value = ids.agg(F.max("id")).first()[0]
    return max(0, int(value)) if value is not None else 0
