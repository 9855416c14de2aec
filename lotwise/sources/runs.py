"""Runs of jobs that change shop tables.

Parquet tables cannot be updated in place, and a job changes several of them
together. So each run writes into a folder of its own below the shop's
folder and puts a marker there last. Later jobs read a table as the marked
runs left it, in order; what a broken-off run wrote is never read. A run
writes a table anew or adds rows to it. This assumes one writer per shop.

The price history grows by a day at a time and is kept by day instead.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"
_ADDED = "-added"
_HISTORY = "price_history"


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match, sorted; none if a parent folder is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath()) for status in found or [])


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_glob(spark, path))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files in a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


class Run:
    """A run's tables, each in a folder below ``<root>/runs/<number>-<label>``."""

    def __init__(self, spark: SparkSession, root: str, label: str, folder: str | None = None):
        self.spark, self.root = spark, root
        last = _glob(spark, os.path.join(root, "runs", "*"))[-1:]
        number = int(os.path.basename(last[0]).split("-")[0]) + 1 if last else 1
        self.folder = folder or os.path.join(root, "runs", f"{number:08d}-{label}")
        self.rows: dict[str, int] = {}

    @classmethod
    def finished(cls, spark: SparkSession, root: str, label: str) -> Run | None:
        """The latest finished run with this label."""
        marks = _glob(spark, os.path.join(root, "runs", f"*-{label}", MARKER))
        return cls(spark, root, label, os.path.dirname(marks[-1])) if marks else None

    def path(self, table: str) -> str:
        return os.path.join(self.folder, table)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table of the run, or a whole shop table anew, and read it back; its rows are counted on the way."""
        counted = Observation()
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(self.path(table))
        self.rows[table] = counted.get.get("rows", 0)
        return self.read(table)

    def add(self, table: str, df: DataFrame) -> DataFrame:
        """Write rows that a shop table gains, and read them back."""
        return self.write(table + _ADDED, df)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def commit(self) -> Run:
        """Mark the run as finished, so that later jobs see its tables."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(MARKER))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()
        return self


def current(spark: SparkSession, root: str, table: str, original: DataFrame | None = None) -> DataFrame | None:
    """A shop table as the finished runs left it; ``original`` is what it was before the first of them."""
    done = {os.path.dirname(mark) for mark in _glob(spark, os.path.join(root, "runs", "*", MARKER))}
    parts = [p for p in _glob(spark, os.path.join(root, "runs", "*", f"{{{table},{table}{_ADDED}}}"))
             if os.path.dirname(p) in done]
    anew = [i for i, p in enumerate(parts) if not p.endswith(_ADDED)]
    found = original
    for part in parts[anew[-1] if anew else 0:]:
        rows = spark.read.parquet(part)
        found = rows if found is None or not part.endswith(_ADDED) else found.unionByName(rows)
    return found


def price_history(spark: SparkSession, root: str, original: DataFrame) -> DataFrame:
    """The price history with the days that jobs have written in place of the original ones."""
    folder = os.path.join(root, _HISTORY)
    days = [dt.date.fromisoformat(p.rsplit("=", 1)[1]) for p in _glob(spark, os.path.join(folder, "as_of=*"))]
    if not days:
        return original
    written = spark.read.schema(original.schema).parquet(folder).select(original.columns)
    return original.filter(~F.col("as_of").isin(days)).unionByName(written)


def write_history_day(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Replace the days in ``rows`` (usually one); files of other days stay as they are."""
    (rows.repartition("as_of", F.pmod(F.xxhash64("product_id"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of")
     .parquet(os.path.join(root, _HISTORY)))
