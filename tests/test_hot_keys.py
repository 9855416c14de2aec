"""A key with a large share of all rows is split over tasks, also when nothing can be broadcast."""

from __future__ import annotations

import re

import pytest

from lotwise.functions.ordered import running_total
from lotwise.operators import costing


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_total_deals_rows_by_key_and_bucket(spark, no_broadcast):
    rows = spark.range(100).selectExpr("id % 2 AS k", "id", "id div 10 AS b", "1 AS n")
    total = running_total(rows.join(spark.range(2).withColumnRenamed("id", "k"), "k"), ["k"], ["id"], ["b"], "n", "t")
    assert re.search(r"hashpartitioning\(k#\d+L, b#\d+L, \d+\), REPARTITION_BY_COL", plan_of(total))
    assert max(r.t for r in total.collect()) == 50


def test_lots_are_summed_up_before_they_meet_the_catalog(spark, no_broadcast):
    lots = spark.range(10).selectExpr("id % 2 AS product_id", "1 AS quantity", "CAST(1 AS decimal(10,2)) AS unit_cost")
    products = spark.range(3).selectExpr("id AS product_id", "CAST(1 AS decimal(5,2)) AS markup_pct")
    join_input = plan_of(costing.weighted_average_cost(lots, products)).split("SortMergeJoin")[1]
    assert "partial_sum(" in join_input
