"""SimHash near-duplicate detection over segment bit counts.

A fingerprint is mapped to the bit counts of its two-bit segments. The
Manhattan distance of two count vectors never exceeds the number of
differing bits, so fingerprints up to three bits apart have count vectors up
to three steps apart, and then one half of the vector is at most one step
apart. Joining the one-step neighbourhood of each half on equality finds
every such pair; the bits themselves are compared inside the join.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.session import checkpoint_root

MAX_BITS = 3
_BLOCK = 1 << 16
_PAIRS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 (seed 42).

    Words are runs without ASCII white space, A-Z lower-cased. A text shorter
    than a shingle is one shingle; a text without words is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, total, _BLOCK):
        block = words[at:at + _BLOCK + shingle_words - 1]
        runs = zip(*(block[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [block]
        hashes = b"".join([digest(join(run), 42) for run in runs])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprint_column(shingle_words: int):
    """A column function that gives the fingerprint of a text column."""

    def each(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    each.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(each, "bigint")


def _segment_counts(fp: Column) -> Column:
    """Bit counts of the 32 two-bit segments, packed into two bits each."""
    upper = F.shiftrightunsigned(fp, 1)
    both, one = upper.bitwiseAND(fp).bitwiseAND(F.lit(_PAIRS)), upper.bitwiseXOR(fp).bitwiseAND(F.lit(_PAIRS))
    return F.shiftleft(both, 1).bitwiseOR(one)


def _one_step(half: Column) -> Column:
    """All count vectors (16 packed counts of 0 to 2) at most one step from ``half``."""
    units = F.array(*[F.lit(1 << (2 * i)).cast("bigint") for i in range(16)])
    up = F.transform(F.filter(units, lambda u: half.bitwiseAND(u * 2) == 0), lambda u: half + u)
    down = F.transform(F.filter(units, lambda u: half.bitwiseAND(u * 3) != 0), lambda u: half - u)
    return F.concat(F.array(half), up, down)


def fingerprint_links(fingerprints: DataFrame, column: str = "fingerprint", max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (src < dst) of distinct fingerprints that differ in at most ``max_bits`` (up to 3) bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    counts = _segment_counts(F.col(column))
    low = F.lit(0xFFFFFFFF).cast("bigint")
    halves = fingerprints.select(F.col(column).alias("fp"), F.posexplode(
        F.array(F.shiftrightunsigned(counts, 32), counts.bitwiseAND(low))).alias("half", "cell"))
    near = halves.select(F.col("fp").alias("src"), "half", F.explode(_one_step(F.col("cell"))).alias("cell"))
    exact = halves.withColumnRenamed("fp", "dst")
    return near.join(exact, (near["half"] == exact["half"]) & (near["cell"] == exact["cell"])
                     & (near["src"] < exact["dst"])
                     & (F.bit_count(near["src"].bitwiseXOR(exact["dst"])) <= max_bits)).select("src", "dst")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``id, fingerprint, class, component_id``: a class is named by its smallest fingerprint."""
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"),
                         fingerprint_column(shingle_words)(F.col(text_col)).alias("fingerprint")).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    classes = connected_components(fingerprint_links(first, max_bits=max_bits))
    labelled = first.join(classes, first["fingerprint"] == classes["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("class"))
    lowest = labelled.groupBy("class").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(lowest, "class").drop("first_id"), "fingerprint")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """``<id_col>, fingerprint, component_id``: groups of documents linked by near fingerprints.

    ``component_id`` is the smallest id reachable through links. Exact copies
    meet in one fingerprint before any pair is looked for. NULL texts count
    as empty; repeated ids give a row each; rows with a NULL id belong to
    their group but never name it, unless it has no other row. Other
    columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only one document of each near-duplicate group: the one with the smallest id.

    Keeps the columns of ``docs``. Of rows with the same id in one group one
    stays; a row with a NULL id stays only if its group has no other.
    """
    chosen = _grouped(docs, id_col, text_col, shingle_words, max_bits).groupBy("class").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "fingerprint")).alias("pick"))
    picks = chosen.select(F.col("pick.id").alias("_pick_id"), F.col("pick.fingerprint").alias("_pick_print"))
    printed = docs.withColumn("_print", fingerprint_column(shingle_words)(F.col(text_col)))
    return (printed.join(picks, printed[id_col].eqNullSafe(picks["_pick_id"])
                         & (printed["_print"] == picks["_pick_print"]), "left_semi")
            .dropDuplicates([id_col, "_print"]).select(*docs.columns))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
