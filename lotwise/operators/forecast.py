"""Daily demand forecast per product, to order stock from.

Each product is expected to sell its mean daily units of the recent history,
shifted by how busy the shop is on that day of the week. Means add up, so the
forecast of any group of products or days is the demand expected of it. (A
median would have a smaller error per day, but is zero for most products.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.dates import utc_date
from lotwise.operators.sales import unique_requests

HISTORY_DAYS = 28
HORIZON_DAYS = 14


def daily_units(requests: DataFrame) -> DataFrame:
    """Units requested per product and UTC day (repeated ids once, quantity > 0 only)."""
    return (unique_requests(requests).filter(F.col("quantity") > 0)
            .groupBy("product_id", utc_date("ts").alias("day"))
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def forecast_start(requests: DataFrame, horizon_days: int = HORIZON_DAYS) -> dt.date | None:
    """The first forecast day: the last request day minus ``horizon_days - 1`` (one scalar)."""
    last = unique_requests(requests).filter(F.col("quantity") > 0).agg(F.max(utc_date("ts"))).first()[0]
    return None if last is None else last - dt.timedelta(days=horizon_days - 1)


def demand_forecast(requests: DataFrame, start: dt.date, history_days: int = HISTORY_DAYS,
                    horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """forecast_units per product and day in [start, start + horizon) from the days before ``start``.

    Products need a request in the ``history_days`` (whole weeks) before ``start``.
    """
    first = start - dt.timedelta(days=history_days)
    daily = daily_units(requests).filter((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(start)))
    level = daily.groupBy("product_id").agg((F.sum("units") / F.lit(history_days)).alias("_level"))
    weekday = daily.groupBy(F.weekday("day").alias("_weekday")).agg(F.sum("units").alias("_units"))
    total = Window.partitionBy(F.lit(1))  # over seven rows
    factor = weekday.select("_weekday", (7 * F.col("_units") / F.sum("_units").over(total)).alias("_factor"))
    days = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=horizon_days - 1)))
    return (level.select("product_id", "_level", F.explode(days).alias("day")).withColumn("_weekday", F.weekday("day"))
            .join(F.broadcast(factor), "_weekday", "left")
            .select("product_id", "day", (F.col("_level") * F.coalesce("_factor", F.lit(0.0))).alias("forecast_units")))


def baseline_forecast(requests: DataFrame, start: dt.date, history_days: int = HISTORY_DAYS,
                      horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """The reference forecast: each product's mean daily units over the history window."""
    first = start - dt.timedelta(days=history_days)
    daily = daily_units(requests).filter((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(start)))
    level = daily.groupBy("product_id").agg((F.sum("units") / F.lit(history_days)).alias("forecast_units"))
    days = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=horizon_days - 1)))
    return level.select("product_id", F.explode(days).alias("day"), "forecast_units")


def forecast_error(forecast: DataFrame, requests: DataFrame) -> float:
    """Total absolute error of a forecast against the actual daily units."""
    joined = forecast.join(daily_units(requests), ["product_id", "day"], "left").fillna(0, ["units"])
    return float(joined.agg(F.sum(F.abs(F.col("forecast_units") - F.col("units")))).first()[0] or 0.0)


# Reference SQL (DuckDB) over the raw tables, used by the tests.

DEMAND_FORECAST_SQL = """
WITH r AS (SELECT product_id, quantity, CAST(timezone('UTC', ts) AS DATE) AS day
           FROM (SELECT DISTINCT ON (request_id) * FROM sale_requests ORDER BY request_id) WHERE quantity > 0),
c AS (SELECT CAST(MAX(day) - INTERVAL 13 DAY AS DATE) AS start FROM r),
d AS (SELECT r.product_id, r.day, SUM(r.quantity) AS units FROM r, c
      WHERE r.day >= c.start - INTERVAL 28 DAY AND r.day < c.start GROUP BY 1, 2),
m AS (SELECT product_id, SUM(units) / 28.0 AS level FROM d GROUP BY product_id),
w AS (SELECT isodow(day) AS weekday, 7.0 * SUM(units) / (SELECT SUM(units) FROM d) AS factor FROM d GROUP BY 1)
SELECT m.product_id, CAST(f.day AS DATE) AS day, CAST(m.level * COALESCE(w.factor, 0) AS DOUBLE) AS forecast_units
FROM m CROSS JOIN c, generate_series(c.start, c.start + INTERVAL 13 DAY, INTERVAL 1 DAY) f(day)
LEFT JOIN w ON w.weekday = isodow(f.day)
"""
