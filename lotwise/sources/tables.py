"""Loading shop tables and conforming them to the data model."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.schemas import RAW_TEXT, TABLES
from lotwise.sources import runs


def conform(df: DataFrame, name: str) -> DataFrame:
    """Lower-case column names, cast to the table's schema, right-trim text.

    Right-trimming removes trailing blanks only (blank-padded columns of the
    source database); leading spaces, tabs, case and empty strings are kept.
    Columns listed as raw input are passed through unchanged.
    """
    lowered = {c.lower(): c for c in df.columns}
    schema = TABLES.get(name)
    if schema is None:
        return df.select([F.col(f"`{orig}`").alias(low) for low, orig in lowered.items()])
    raw = RAW_TEXT.get(name, frozenset())
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in lowered:
            raise ValueError(f"table {name!r} has no column {field.name!r}")
        col = F.col(f"`{lowered[field.name]}`").cast(field.dataType)
        if field.dataType.typeName() == "string" and field.name not in raw:
            col = F.rtrim(col)
        cols.append(col.alias(field.name))
    return df.select(cols)


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan ``<source>/<name>.parquet`` and conform it to the data model."""
    return conform(spark.read.parquet(os.path.join(source, f"{name}.parquet")), name)


class Tables:
    """Lazily loaded, conformed tables of one data folder, as earlier jobs have changed them.

    Changes are looked for in ``changes``, the shop's folder, which defaults
    to ``lotwise.output.dir``; without either every job sees the data folder
    as it is.
    """

    def __init__(self, spark: SparkSession, source: str, changes: str | None = None):
        self.spark = spark
        self.source = source
        self.changes = changes or spark.conf.get("lotwise.output.dir", None)

    def load(self, name: str) -> DataFrame:
        table = load_table(self.spark, self.source, name)
        return runs.current(self.spark, self.changes, name, table) if self.changes else table

    def not_in(self, rows: DataFrame, record: str, key: list[str]) -> DataFrame:
        """``rows`` without those that earlier runs have recorded as handled in the table ``record``."""
        handled = runs.current(self.spark, self.changes, record) if self.changes else None
        return rows if handled is None else rows.join(handled, key, "left_anti")

    @cached_property
    def products(self) -> DataFrame:
        return self.load("products")

    @cached_property
    def lots(self) -> DataFrame:
        return self.load("lots")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.load("suppliers")

    @cached_property
    def alerts(self) -> DataFrame:
        return self.load("alerts")

    @cached_property
    def sale_requests(self) -> DataFrame:
        return self.load("sale_requests")

    @cached_property
    def scan_reads(self) -> DataFrame:
        return self.load("scan_reads")

    @cached_property
    def price_history(self) -> DataFrame:
        table = load_table(self.spark, self.source, "price_history")
        return runs.price_history(self.spark, self.changes, table) if self.changes else table

    @cached_property
    def purchases(self) -> DataFrame:
        return self.load("purchases")

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return self.load("purchase_lines")

    @cached_property
    def category_rules(self) -> DataFrame:
        return self.load("category_rules")

    @cached_property
    def staff_signups(self) -> DataFrame:
        return self.load("staff_signups")

    @cached_property
    def inbox_lines(self) -> DataFrame:
        return self.load("inbox_lines")
