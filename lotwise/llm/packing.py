"""Packing documents into training sequences of several permitted lengths.

Best fit, longest pieces first: a piece goes to the open sequence it fills
best; if none has room, the cheapest sequence length that holds it is
opened. At the end every sequence shrinks to the smallest permitted length
that holds its contents.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Permitted sequence lengths in words, and what a sequence of each length costs to train on: its
#: words plus attention, which grows with the square of the length.
COSTS = {c: c * (1 + c / 16384) for c in (512, 1024, 2048, 4096, 8192)}
PIECES_PER_GROUP = 50_000
_WORD = re.compile(r"\S+")


def split_text(text: str | None, longest: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, words) of consecutive pieces of at most ``longest`` words that cover the text."""
    text = text or ""
    words = len(text.split())
    if words <= longest:
        yield 0, len(text), words
        return
    start = n = 0
    for m in _WORD.finditer(text):
        if n == longest:
            yield start, m.start(), n
            start, n = m.start(), 0
        n += 1
    yield start, len(text), n


def pack(lengths: np.ndarray, costs: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number, offset in the bin and bin capacity of each length.

    Open bins are kept by free space; the spaces in use are the bits of one
    number, so the tightest fit is its lowest bit at or above the length.
    """
    sizes = sorted(costs)
    opens = [min((c for c in sizes if c >= n), key=costs.__getitem__) for n in range(sizes[-1] + 1)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: dict[int, list[int]] = {}
    spaces, used, size = 0, [], []
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        if room := spaces >> n:
            space = n + (room & -room).bit_length() - 1
            own = by_space[space]
            at = own.pop()
            if not own:
                spaces ^= 1 << space
        else:
            at, space = len(used), opens[n]
            used.append(0)
            size.append(space)
        bins[i], offsets[i] = at, used[at]
        used[at] += n
        left = space - n
        by_space.setdefault(left, []).append(at)
        spaces |= 1 << left
    shrunk = np.array([next(c for c in sizes if c >= u) for u in used] or [0], np.int64)
    return bins, offsets, shrunk[bins]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   costs: dict[int, float] | None = None, group_size: int = PIECES_PER_GROUP) -> DataFrame:
    """Assign every word of every document to a training sequence.

    Returns one row per piece: ``<id_col>, piece, start_char, end_char, words, bin_id, capacity,
    bin_offset``. A document longer than the largest permitted length is cut
    between words into several pieces; pieces of a document cover its text
    without gaps. NULL and empty texts are pieces of 0 words; repeated rows and NULL
    ids are packed like any other. Other columns are ignored. Documents are packed
    in groups of about ``group_size``, dealt by a hash, so each group fits
    a task and costs at most a few half-filled sequences.
    """
    costs = costs or COSTS
    longest = max(costs)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(i, g, k, *p) for i, g, t in zip(batch["id"].astype(object).where(batch["id"].notna(), None),
                                                  batch["pack_group"], batch["text"])
                 for k, p in enumerate(split_text(t, longest))],
                columns=["id", "pack_group", "piece", "start_char", "end_char", "words"])

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["words", "id", "piece"], ascending=[False, True, True], kind="stable")
        number, offset, capacity = pack(group["words"].to_numpy(), costs)
        name = group["pack_group"].astype(str) + "-" + pd.Series(number, index=group.index).astype(str)
        return group.drop(columns="pack_group").assign(bin_id=name, capacity=capacity, bin_offset=offset)

    groups = -(-max(1, docs.count()) // group_size)
    dealt = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    dealt = dealt.withColumn("pack_group", F.pmod(F.xxhash64("id", F.length("text")), F.lit(groups)))
    kind = docs.schema[id_col].dataType.simpleString()
    row = f"id {kind}, {{}}piece int, start_char long, end_char long, words long"
    return (dealt.mapInPandas(cut, row.format("pack_group long, "))
            .groupBy("pack_group").applyInPandas(fill, row.format("") + ", bin_id string, capacity long, bin_offset long")
            .withColumnRenamed("id", id_col))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
