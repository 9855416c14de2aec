"""Sales ledger kept current as sale requests stream in.

Each micro-batch is allocated first-expired-first-out, in (ts, request_id)
order, against the stock left by earlier micro-batches, so a late request
draws on what is left when it arrives. Every output is an epoch log: a
replayed micro-batch overwrites its own epoch and reads only earlier
epochs, so a restart from the checkpoint neither repeats nor loses a
request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators import sales
from lotwise.streaming.epoch_log import EpochLog, run_to_end

REQUESTS = "request_id bigint, product_id bigint, user_id bigint, quantity int, ts timestamp"
TAKEN = "lot_id bigint, taken bigint"  # units taken per lot by all epochs up to one, written now and then
#: A micro-batch reads the last totals and the sale lines of fewer epochs than this.
EPOCHS_PER_TOTAL = 50
LINES = ("request_id bigint, lot_id bigint, product_id bigint, user_id bigint, units int, "
         "sale_price decimal(10,2), unit_cost decimal(10,2), line_total decimal(20,2), cost_total decimal(20,2)")
HEADERS = "sale_id bigint, user_id bigint, units bigint, subtotal decimal(20,2), total decimal(20,2)"
SHORT = "request_id bigint, product_id bigint, short_units int"


class SalesLedger:
    """State and outputs of the ledger under one folder."""

    def __init__(self, products: DataFrame, lots: DataFrame, folder: str):
        spark = products.sparkSession
        self.products, self.lots = products, lots
        self.requests = EpochLog(spark, os.path.join(folder, "requests"), REQUESTS)
        self.taken = EpochLog(spark, os.path.join(folder, "taken"), TAKEN)
        self.lines = EpochLog(spark, os.path.join(folder, "sale_lines"), LINES)
        self.headers = EpochLog(spark, os.path.join(folder, "sales"), HEADERS)
        self.short = EpochLog(spark, os.path.join(folder, "shortfall"), SHORT)

    def taken_before(self, epoch: int) -> DataFrame:
        """Units taken per lot by all earlier micro-batches: the latest totals and the sale lines after them."""
        last = (epoch - 1) // EPOCHS_PER_TOTAL * EPOCHS_PER_TOTAL if epoch else 0
        totals = self.taken.before(epoch).filter(F.col("epoch") == last).drop("epoch")
        later = self.lines.before(epoch).filter(F.col("epoch") > last).select("lot_id", F.col("units").alias("taken"))
        return totals.unionByName(later).groupBy("lot_id").agg(F.sum("taken").cast("bigint").alias("taken"))

    def stock_before(self, epoch: int) -> DataFrame:
        """The lots with the units taken by earlier micro-batches removed."""
        taken = self.taken_before(epoch).withColumnRenamed("taken", "_taken")
        return (self.lots.join(taken, "lot_id", "left")
                .withColumn("quantity", (F.col("quantity") - F.coalesce("_taken", F.lit(0))).cast("int"))
                .drop("_taken"))

    def seen_before(self, epoch: int, batch: DataFrame) -> DataFrame:
        """Earlier requests that ``batch`` may repeat: a repeat has the time of the first, so only its period is read."""
        first, last = batch.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
        near = F.col("ts").isNull()
        if first is not None:
            near |= F.col("ts").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        return self.requests.before(epoch).filter(near).select("request_id")

    def process(self, batch: DataFrame, epoch: int) -> None:
        fresh = (sales.unique_requests(batch).select("request_id", "product_id", "user_id", "quantity", "ts")
                 .join(self.seen_before(epoch, batch), "request_id", "left_anti"))
        self.requests.write(fresh, epoch)
        fresh = self.requests.read().filter(F.col("epoch") == epoch).drop("epoch")
        # Sale lines and shortfall are written from one allocation.
        allocations = sales.allocate_sales(fresh, self.products, self.stock_before(epoch), detail=True,
                                           unique=True).checkpoint()
        self.lines.write(sales.sales_batch(allocations, fresh), epoch)
        written = self.lines.read().filter(F.col("epoch") == epoch).drop("epoch")
        if epoch % EPOCHS_PER_TOTAL == 0:
            own = written.select("lot_id", F.col("units").cast("bigint").alias("taken"))
            self.taken.write(self.taken_before(epoch).unionByName(own).groupBy("lot_id")
                             .agg(F.sum("taken").cast("bigint").alias("taken")), epoch)
        self.headers.write(
            written.groupBy(F.col("request_id").alias("sale_id"), "user_id")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("line_total").cast("decimal(20,2)").alias("subtotal"))
            .withColumn("total", F.col("subtotal")), epoch)
        self.short.write(sales.shortfall(allocations), epoch)

    def sale_lines(self) -> DataFrame:
        return self.lines.read().drop("epoch")


def run_sales_ledger(requests: DataFrame, products: DataFrame, lots: DataFrame, folder: str,
                     checkpoint: str) -> DataFrame:
    """Run the ledger over the available requests; return every (request, lot) line so far."""
    ledger = SalesLedger(products, lots, folder)
    query = (requests.writeStream.foreachBatch(ledger.process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return ledger.sale_lines()
