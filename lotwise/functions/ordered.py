"""Ordered scans per key that stay distributed when one key is huge.

A window partitioned by a business key alone (``partitionBy(product)``)
sends every row of that key to one task; a best-selling product or a busy
scanner would then serialise the whole job. These helpers run the window
inside (key, bucket) partitions instead, where the bucket is a coarse,
monotone function of the sort order (a day, a second, a block of
positions), and stitch buckets together through a small per-bucket
summary: one aggregate, one window over bucket summaries, one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def running_total(df: DataFrame, keys: list[str], order: list[Column | str], buckets: list[str],
                  value: str, out: str) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``keys`` in ``order``, inclusive.

    ``buckets`` are columns whose values never decrease along ``order``
    within a key; each (key, bucket) group must fit one task. Rows are dealt
    by key and bucket first: input that comes from a join on the keys is
    already grouped by them, and Spark would leave a hot key in one task.
    """
    df = df.repartition(*keys, *buckets)
    local_w = Window.partitionBy(*keys, *buckets).orderBy(*order).rowsBetween(_UNB, Window.currentRow)
    local = df.withColumn("_local_sum", F.sum(value).over(local_w))
    totals = df.groupBy(*keys, *buckets).agg(F.sum(value).alias("_bucket_sum"))
    prev_w = Window.partitionBy(*keys).orderBy(*buckets).rowsBetween(_UNB, -1)
    offsets = totals.select(*keys, *buckets,
                            F.coalesce(F.sum("_bucket_sum").over(prev_w), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*keys, *buckets])
            .withColumn(out, F.col("_local_sum") + F.col("_offset"))
            .drop("_local_sum", "_offset"))


def sessionize(df: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_us: int,
               bucket_ms: int = 60_000) -> DataFrame:
    """Split each key's rows, ordered by (ts, tiebreak), into gap sessions.

    A row starts a new session when it comes more than ``gap_us``
    microseconds after the previous row of its key (exactly ``gap_us``
    stays in). Adds ``session_start`` (ts of the session's first row) and
    ``session_pos`` (1-based position inside the session). Buckets are
    ``bucket_ms`` of event time: a minute bounds a bucket by a key's rows
    per minute and the stitching summary by one row per minute with rows.

    Inside a bucket every row but the first knows whether it starts a
    session; the bucket summary (first and last time, row count, last
    session start) resolves the first rows and carries the open session
    into later buckets, so one window over summaries and one join suffice.
    """
    base = (df.withColumn("_t", F.unix_micros(F.col(ts)))
            .withColumn("_b", F.call_function("div", F.col("_t"), F.lit(bucket_ms * 1000))))
    kb = [*keys, "_b"]
    w = Window.partitionBy(*kb).orderBy("_t", tiebreak)
    local = base.withColumn("_prev", F.lag("_t").over(w)).withColumn("_rn", F.row_number().over(w))
    inner_start = F.when(F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > gap_us),
                         F.struct(F.col("_t").alias("t"), F.col("_rn").alias("rn")))
    local = (local.withColumn("_ls", inner_start)
             .withColumn("_fill", F.last("_ls", ignorenulls=True).over(w.rowsBetween(_UNB, 0))))
    sw = Window.partitionBy(*keys).orderBy("_b")
    summary = (local.groupBy(*kb).agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                                      F.count(F.lit(1)).alias("_n"), F.max("_ls").alias("_last_ls"))
               .withColumn("_prev_last", F.lag("_last").over(sw))
               .withColumn("_before", F.coalesce(F.sum("_n").over(sw.rowsBetween(_UNB, -1)), F.lit(0)))
               .withColumn("_first_starts", F.col("_prev_last").isNull()
                           | (F.col("_first") - F.col("_prev_last") > gap_us)))

    def start_at(t: Column, rn: Column) -> Column:
        return F.struct(t.alias("t"), (F.col("_before") + rn).alias("g"))

    bucket_last_start = F.coalesce(
        F.when(F.col("_last_ls").isNotNull(), start_at(F.col("_last_ls.t"), F.col("_last_ls.rn"))),
        F.when(F.col("_first_starts"), start_at(F.col("_first"), F.lit(1))))
    summary = (summary.withColumn("_bs", bucket_last_start)
               .withColumn("_carry", F.last("_bs", ignorenulls=True).over(sw.rowsBetween(_UNB, -1)))
               .select(*kb, "_first", "_before", "_first_starts", "_carry"))
    start = (F.when(F.col("_fill").isNotNull(), start_at(F.col("_fill.t"), F.col("_fill.rn")))
             .when(F.col("_first_starts"), start_at(F.col("_first"), F.lit(1)))
             .otherwise(F.col("_carry")))
    out = (local.join(summary, kb).withColumn("_s", start)
           .withColumn("session_start", F.timestamp_micros(F.col("_s.t")))
           .withColumn("session_pos", (F.col("_before") + F.col("_rn") - F.col("_s.g") + 1).cast("bigint")))
    return out.drop("_t", "_b", "_prev", "_rn", "_ls", "_fill", "_first", "_before", "_first_starts", "_carry",
                    "_s")


def next_at_or_after(events: DataFrame, keys: list[str], pos: str, block: int,
                     lookups: dict[str, str]) -> DataFrame:
    """For each event, the first non-null value of each lookup column at or after ``pos``.

    ``lookups`` maps a source column (NULL on rows that do not carry it) to
    the output column. Positions of rows carrying one source column are
    strictly increasing within a key, so a block of ``block`` positions
    holds at most ``block`` such rows: the per-block window stays bounded
    however large a key is.
    """
    blk = F.call_function("div", F.col(pos).cast("bigint"), F.lit(block).cast("bigint"))
    base = events.withColumn("_blk", blk)
    kb = [*keys, "_blk"]
    # Descending order with a growing frame (peers included): Spark updates
    # it incrementally, where a frame reaching "unbounded following" would
    # be re-aggregated for every row.
    w = Window.partitionBy(*kb).orderBy(F.col(pos).desc()).rangeBetween(_UNB, 0)
    local = base
    for src, dst in lookups.items():
        local = local.withColumn(f"_l_{dst}", F.last(src, ignorenulls=True).over(w))
    firsts = base.groupBy(*kb).agg(*[F.min_by(src, F.when(F.col(src).isNotNull(), F.col(pos)))
                                     .alias(f"_f_{dst}") for src, dst in lookups.items()])
    sw = Window.partitionBy(*keys).orderBy(F.col("_blk").desc()).rowsBetween(_UNB, -1)
    carry = firsts.select(*kb, *[F.last(f"_f_{dst}", ignorenulls=True).over(sw).alias(f"_c_{dst}")
                                 for dst in lookups.values()])
    out = local.join(carry, kb)
    for dst in lookups.values():
        out = out.withColumn(dst, F.coalesce(f"_l_{dst}", f"_c_{dst}")).drop(f"_l_{dst}", f"_c_{dst}")
    return out.drop("_blk")
