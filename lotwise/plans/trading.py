"""A whole shop cycle on shared tables: goods come in, sales go out, the night is closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import stock
from lotwise.plans import batches, nightly
from lotwise.sources.runs import Run
from lotwise.sources.tables import Tables


def trading_day(spark: SparkSession, source: str, root: str, as_of: dt.date) -> DataFrame:
    """Receive purchases, fill sale requests and close the night of ``as_of``; one row per product.

    Every step reads the tables in the shop folder ``root`` as the step
    before left them. Purchase lines and requests are handled once and a night
    is closed once, so running it again changes nothing: it then receives and
    sells 0 units, and reports the costs and alerts of the finished close.
    """
    received = batches.purchase_intake(Tables(spark, source, root), Run(spark, root, "intake"), as_of)
    sold = batches.sales_batch(Tables(spark, source, root), Run(spark, root, "sales"))
    close = nightly.run_nightly_close(Tables(spark, source, root), root, as_of)
    now = Tables(spark, source, root)
    alerts = close.read("new_alerts").join(now.lots.select("lot_id", "product_id"), "lot_id")
    per_product = [
        received.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("received_units")),
        sold.groupBy("product_id").agg(F.sum("units").cast("bigint").alias("sold_units"),
                                       F.sum("line_total").cast("decimal(22,2)").alias("revenue")),
        stock.stock_on_hand(now.products, now.lots),
        close.read("costs").select("product_id", F.col("avg_cost").cast("decimal(10,2)").alias("avg_cost")),
        alerts.groupBy("product_id").agg(F.count(F.lit(1)).alias("new_alerts"))]
    report = now.products.select("product_id", "sale_price")
    for part in per_product:
        report = report.join(part, "product_id", "left")
    return report.na.fill(0, ["received_units", "sold_units", "new_alerts"]).select(
        "product_id", "received_units", "sold_units", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"),
        "stock", "avg_cost", "sale_price", "new_alerts")
