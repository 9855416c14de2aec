"""First-expired-first-out (FEFO) sales: allocation, stock depletion, posting, reports.

Allocating unit by unit is the same as laying out, per product, the usable
lots end to end in FEFO order and the requests end to end in (ts, id)
order: lot i owns the units (L_start, L_end] and request j the units
(R_start, R_end]; the pair gets the length of the overlap. Positions come
from bucketed running totals, and each overlapping pair is found from the
right end of the overlap with a bounded "next at or after" lookup, so no
single task ever sees all rows of a hot product and no lot is compared
with every request of its product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.dates import utc_date, utc_midnight
from lotwise.functions.ordered import next_at_or_after, running_total
from lotwise.functions.text import category_key
from lotwise.session import checkpoint_root

# Lots are bucketed by (undated, expiry, block of lot ids); requests by the
# second of their timestamp; positions by blocks of units.
LOT_ID_BLOCK = 1 << 20
POSITION_BLOCK = 1 << 20
ENDLESS = 1 << 62
FAR_FUTURE = dt.date(9999, 12, 31)


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: repeated deliveries are identical copies."""
    return requests.dropDuplicates(["request_id"])


def usable_lots(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Lots that can be sold from: stock > 0, a cost, a catalogued product. Status and expiry ignored."""
    return (lots.filter((F.col("quantity") > 0) & F.col("unit_cost").isNotNull())
            .join(products.select("product_id"), "product_id", "left_semi"))


def allocate_sales(requests: DataFrame, products: DataFrame, lots: DataFrame,
                   position_block: int = POSITION_BLOCK, lot_id_block: int = LOT_ID_BLOCK,
                   detail: bool = False, unique: bool = False) -> DataFrame:
    """Allocate every request to lots FEFO, one unit at a time in (ts, request_id) order.

    Rows: one per (request, lot) with units > 0, and one with a NULL lot
    carrying the shortfall. A request for <= 0 units takes nothing; an
    unknown product or a NULL sale price makes the whole request shortfall.
    Columns: request_id, product_id, lot_id, units, sale_price, unit_cost.
    ``position_block`` and ``lot_id_block`` size the buckets of the ordered
    scans; they change the work split, never the result. With ``detail``
    the rows also carry the request's ts and user_id and the lot's
    supplier_id, which reports would otherwise join back. ``unique`` says
    that no request is repeated, which spares a search for repeats.
    """
    reqs = (requests if unique else unique_requests(requests)).select("request_id", "product_id", "user_id", "quantity", "ts")
    priced = products.filter(F.col("sale_price").isNotNull()).select("product_id", "sale_price")
    live = reqs.filter(F.col("quantity") > 0).join(priced, "product_id", "left")
    sellable = live.filter(F.col("sale_price").isNotNull())

    stock = usable_lots(lots, products).select(
        "product_id", "lot_id", "supplier_id", "quantity", "unit_cost", "expiry_date",
        F.col("expiry_date").isNull().alias("_undated"),
        F.coalesce("expiry_date", F.lit(FAR_FUTURE)).alias("_expiry"),
        F.floor(F.col("lot_id") / F.lit(lot_id_block)).alias("_lot_block"))
    lot_pos = running_total(stock, ["product_id"], ["_undated", "_expiry", "lot_id"],
                            ["_undated", "_expiry", "_lot_block"], "quantity", "_end")
    checkpoint_root(requests.sparkSession)
    # Positions feed the matching, the stock totals and the shortfall: they
    # are checkpointed once to the shared checkpoint folder, which also cuts
    # the lineage a lost executor would have to replay.
    lot_pos = lot_pos.select("product_id", "lot_id", "supplier_id", "unit_cost",
                             F.col("_end").cast("bigint").alias("l_end"),
                             (F.col("_end") - F.col("quantity")).cast("bigint").alias("l_start")).checkpoint()

    req_in = sellable.withColumn("_second", F.date_trunc("second", "ts"))
    req_pos = running_total(req_in, ["product_id"], ["ts", "request_id"], ["_second"], "quantity", "_end")
    req_pos = req_pos.select("product_id", "request_id", "user_id", "ts", "quantity", "sale_price",
                             F.col("_end").cast("bigint").alias("r_end"),
                             (F.col("_end") - F.col("quantity")).cast("bigint").alias("r_start"))
    # Requests without a price hold no position: all of one is short. They are kept beside the others, so that
    # the requests are read and compared once.
    unpriced = live.filter(F.col("sale_price").isNull()).select(
        "product_id", "request_id", "user_id", "ts", "quantity", "sale_price",
        F.col("quantity").cast("bigint").alias("r_end"), F.lit(0).cast("bigint").alias("r_start"))
    placed = req_pos.unionByName(unpriced).checkpoint()
    req_pos = placed.filter(F.col("sale_price").isNotNull())

    # Behind a product's last lot lies an endless one without an id: what falls there is short.
    endless = lot_pos.groupBy("product_id").agg(F.max("l_end").alias("l_start")).select(
        "product_id", F.lit(None).cast("bigint").alias("lot_id"), F.lit(None).cast("bigint").alias("supplier_id"),
        F.lit(None).cast("decimal(10,2)").alias("unit_cost"), F.lit(ENDLESS).alias("l_end"), "l_start")

    lot_struct = F.struct("lot_id", "supplier_id", "unit_cost", "l_start", "l_end")
    req_struct = F.struct("request_id", "user_id", "ts", "sale_price", "r_start", "r_end")
    events = (
        lot_pos.unionByName(endless).select("product_id", F.col("l_end").alias("pos"), lot_struct.alias("lot"),
                                            F.lit(None).cast(req_struct_type()).alias("req"))
        .unionByName(req_pos.select("product_id", F.col("r_end").alias("pos"),
                                    F.lit(None).cast(lot_struct_type()).alias("lot"), req_struct.alias("req")))
    )
    matched = next_at_or_after(events, ["product_id"], "pos", position_block,
                               {"lot": "next_lot", "req": "next_req"})
    # Each overlapping pair is emitted once, at the right end of the overlap:
    # by the lot when it ends first, else by the request. A product without
    # lots has none to pair with, and the whole request is short.
    by_lot = F.col("lot").isNotNull() & (F.col("lot.l_end") < F.col("next_req.r_end"))
    pairs = (matched.select("product_id",
                            F.when(F.col("lot").isNotNull(), F.col("lot")).otherwise(F.col("next_lot")).alias("l"),
                            F.when(F.col("req").isNotNull(), F.col("req")).otherwise(F.col("next_req")).alias("r"),
                            (F.col("req").isNotNull() | by_lot).alias("_emit"))
             .filter("_emit"))
    units = F.least("l.l_end", "r.r_end") - F.greatest("l.l_start", "r.r_start")
    allocated = (pairs.select(F.col("r.request_id").alias("request_id"), "product_id",
                              F.col("l.lot_id").alias("lot_id"), units.alias("units"),
                              F.col("r.sale_price").alias("sale_price"), F.col("l.unit_cost").alias("unit_cost"),
                              F.col("r.ts").alias("ts"), F.col("r.user_id").alias("user_id"),
                              F.col("l.supplier_id").alias("supplier_id"))
                 .filter(F.col("units") > 0).withColumn("units", F.col("units").cast("int")))

    shortfall = placed.filter(F.col("sale_price").isNull()).select(
        "request_id", "product_id", F.lit(None).cast("bigint").alias("lot_id"), F.col("quantity").alias("units"),
        "sale_price", F.lit(None).cast("decimal(10,2)").alias("unit_cost"), "ts", "user_id",
        F.lit(None).cast("bigint").alias("supplier_id"))
    rows = allocated.unionByName(shortfall)
    return rows if detail else rows.select(*ALLOCATION_COLUMNS)


ALLOCATION_COLUMNS = ["request_id", "product_id", "lot_id", "units", "sale_price", "unit_cost"]


def lot_struct_type() -> str:
    return "struct<lot_id:bigint,supplier_id:bigint,unit_cost:decimal(10,2),l_start:bigint,l_end:bigint>"


def req_struct_type() -> str:
    return ("struct<request_id:bigint,user_id:bigint,ts:timestamp,sale_price:decimal(10,2),"
            "r_start:bigint,r_end:bigint>")


def deplete_lots(lots: DataFrame, allocations: DataFrame) -> DataFrame:
    """Every lot with its quantity before and after the allocated units; status unchanged."""
    taken = (allocations.filter(F.col("lot_id").isNotNull())
             .groupBy("lot_id").agg(F.sum("units").alias("_taken")))
    return (lots.join(taken, "lot_id", "left")
            .select("lot_id", "product_id", F.col("quantity").alias("quantity_before"),
                    (F.col("quantity") - F.coalesce("_taken", F.lit(0))).cast("int").alias("quantity_after"),
                    "status"))


def depleted_table(lots: DataFrame, allocations: DataFrame) -> DataFrame:
    """The lots table with quantities after the allocation, ready to write."""
    after = deplete_lots(lots, allocations).select("lot_id", "quantity_after")
    return (lots.join(after, "lot_id").withColumn("quantity", F.col("quantity_after"))
            .select(lots.columns))


def sale_lines(allocations: DataFrame, per_unit: bool = False) -> DataFrame:
    """Sale lines: one per allocation with a lot, carrying the lot and its cost.

    With ``per_unit`` each sold unit is its own line of quantity 1, the
    shape of selling one scanned item at a time.
    """
    lines = allocations.filter(F.col("lot_id").isNotNull()).select(
        F.col("request_id").alias("sale_id"), "product_id", "lot_id", F.col("units").alias("quantity"),
        "sale_price", "unit_cost")
    if per_unit:
        lines = (lines.withColumn("_unit", F.explode(F.sequence(F.lit(1), F.col("quantity"))))
                 .withColumn("quantity", F.lit(1)).drop("_unit"))
    return lines.select("sale_id", "product_id", "lot_id", "quantity", "sale_price",
                        (F.col("quantity") * F.col("unit_cost")).cast("decimal(20,2)").alias("total_cost"))


def post_sales(allocations: DataFrame, requests: DataFrame) -> DataFrame:
    """Sale headers: one per request with units sold; subtotal = total = sum(units * price)."""
    filled = allocations.filter(F.col("lot_id").isNotNull())
    if "user_id" not in allocations.columns:
        filled = filled.join(unique_requests(requests).select("request_id", "user_id"), "request_id")
    sold = (filled.groupBy("request_id", "user_id")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum(F.col("units") * F.col("sale_price")).cast("decimal(20,2)").alias("subtotal")))
    return (sold
            .select(F.col("request_id").alias("sale_id"), "user_id", "units", "subtotal",
                    F.col("subtotal").alias("total")))


def sales_batch(allocations: DataFrame, requests: DataFrame) -> DataFrame:
    """Filled (request, lot) rows with user, line total and cost total."""
    filled = allocations.filter(F.col("lot_id").isNotNull())
    if "user_id" not in allocations.columns:
        filled = filled.join(unique_requests(requests).select("request_id", "user_id"), "request_id")
    return (filled
            .select("request_id", "lot_id", "product_id", "user_id", "units", "sale_price", "unit_cost",
                    (F.col("units") * F.col("sale_price")).cast("decimal(20,2)").alias("line_total"),
                    (F.col("units") * F.col("unit_cost")).cast("decimal(20,2)").alias("cost_total")))


def shortfall(allocations: DataFrame) -> DataFrame:
    """Units requested but not filled, per request."""
    return (allocations.filter(F.col("lot_id").isNull())
            .select("request_id", "product_id", F.col("units").alias("short_units")))


def daily_sales_report(allocations: DataFrame, requests: DataFrame, products: DataFrame,
                       lots: DataFrame) -> DataFrame:
    """Requests, units, revenue, cost and margin per UTC day, category and supplier."""
    filled = allocations.filter(F.col("lot_id").isNotNull())
    if "ts" not in allocations.columns:
        filled = filled.join(unique_requests(requests).select("request_id", "ts"), "request_id")
    if "supplier_id" not in allocations.columns:
        filled = filled.join(lots.select("lot_id", "supplier_id"), "lot_id")
    filled = filled.join(products.select("product_id", "category"), "product_id")
    report = filled.groupBy(utc_date("ts").alias("day"), category_key(F.col("category")).alias("category"),
                            "supplier_id").agg(
        F.count_distinct("request_id").alias("requests"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum(F.col("units") * F.col("sale_price")).cast("decimal(22,2)").alias("revenue"),
        F.sum(F.col("units") * F.col("unit_cost")).cast("decimal(22,2)").alias("cost"))
    return report.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(23,2)"))


def top_sellers(allocations: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the ``k`` products with most units sold (ties by product id), with revenue."""
    per_product = (allocations.filter(F.col("lot_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.sum("units").cast("bigint").alias("units"),
                        F.sum(F.col("units") * F.col("sale_price")).cast("decimal(22,2)").alias("revenue"))
                   .join(products.select("product_id", category_key(F.col("category")).alias("category")),
                         "product_id"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("units"), "product_id"))
    return (per_product.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "product_id", "units", "revenue"))


def slow_movers(products: DataFrame, lots: DataFrame, requests: DataFrame, as_of: dt.date,
                days: int = 30) -> DataFrame:
    """Products with stock that no request asked for in [as_of - days, as_of)."""
    start = utc_midnight(as_of - dt.timedelta(days=days))
    end = utc_midnight(as_of)
    asked = unique_requests(requests).filter((F.col("quantity") > 0) & (F.col("ts") < end))
    per_product = asked.groupBy("product_id").agg(
        F.max("ts").alias("last_request_ts"),
        F.count_if(F.col("ts") >= start).alias("_recent"))
    stock = lots.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("stock"))
    return (products.select("product_id", "name").join(stock, "product_id")
            .filter(F.col("stock") > 0)
            .join(per_product, "product_id", "left")
            .filter(F.coalesce("_recent", F.lit(0)) == 0)
            .select("product_id", "name", "stock", "last_request_ts"))


# Reference SQL (DuckDB) over the raw tables, used by the tests: the same
# allocation as a plain range join between running totals.

ALLOCATE_SALES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM sale_requests ORDER BY request_id),
pr AS (SELECT product_id, sale_price FROM products WHERE sale_price IS NOT NULL),
live AS (SELECT r.request_id, r.product_id, r.quantity, r.ts, pr.sale_price
         FROM r LEFT JOIN pr ON pr.product_id = r.product_id WHERE r.quantity > 0),
rp AS (SELECT *, SUM(quantity) OVER (PARTITION BY product_id ORDER BY ts, request_id
                                     ROWS UNBOUNDED PRECEDING) AS r_end
       FROM live WHERE sale_price IS NOT NULL),
ul AS (SELECT * FROM lots WHERE quantity > 0 AND unit_cost IS NOT NULL
                            AND product_id IN (SELECT product_id FROM products)),
lp AS (SELECT *, SUM(quantity) OVER (PARTITION BY product_id ORDER BY expiry_date ASC NULLS LAST, lot_id
                                     ROWS UNBOUNDED PRECEDING) AS l_end FROM ul),
alloc AS (
  SELECT rp.request_id, rp.product_id, lp.lot_id,
         CAST(LEAST(lp.l_end, rp.r_end) - GREATEST(lp.l_end - lp.quantity, rp.r_end - rp.quantity) AS INTEGER)
           AS units,
         rp.sale_price, lp.unit_cost
  FROM rp JOIN lp ON lp.product_id = rp.product_id
   AND lp.l_end - lp.quantity < rp.r_end AND rp.r_end - rp.quantity < lp.l_end),
tot AS (SELECT product_id, SUM(quantity) AS stock FROM ul GROUP BY product_id),
short AS (
  SELECT rp.request_id, rp.product_id, CAST(NULL AS BIGINT) AS lot_id,
         CAST(rp.r_end - GREATEST(rp.r_end - rp.quantity, COALESCE(tot.stock, 0)) AS INTEGER) AS units,
         rp.sale_price, CAST(NULL AS DECIMAL(10,2)) AS unit_cost
  FROM rp LEFT JOIN tot ON tot.product_id = rp.product_id
  UNION ALL
  SELECT request_id, product_id, NULL, quantity, sale_price, NULL FROM live WHERE sale_price IS NULL)
SELECT * FROM alloc WHERE units > 0
UNION ALL SELECT * FROM short WHERE units > 0
"""

DEPLETE_LOTS_SQL = f"""
WITH a AS ({ALLOCATE_SALES_SQL}),
t AS (SELECT lot_id, SUM(units) AS taken FROM a WHERE lot_id IS NOT NULL GROUP BY lot_id)
SELECT l.lot_id, l.product_id, l.quantity AS quantity_before,
       CAST(l.quantity - COALESCE(t.taken, 0) AS INTEGER) AS quantity_after, rtrim(l.status) AS status
FROM lots l LEFT JOIN t ON t.lot_id = l.lot_id
"""

POST_SALES_SQL = f"""
WITH a AS ({ALLOCATE_SALES_SQL}),
u AS (SELECT DISTINCT ON (request_id) request_id, user_id FROM sale_requests ORDER BY request_id)
SELECT a.request_id AS sale_id, u.user_id, CAST(SUM(a.units) AS BIGINT) AS units,
       CAST(SUM(a.units * a.sale_price) AS DECIMAL(20,2)) AS subtotal,
       CAST(SUM(a.units * a.sale_price) AS DECIMAL(20,2)) AS total
FROM a JOIN u ON u.request_id = a.request_id WHERE a.lot_id IS NOT NULL
GROUP BY a.request_id, u.user_id
"""

SALES_BATCH_SQL = f"""
WITH a AS ({ALLOCATE_SALES_SQL}),
u AS (SELECT DISTINCT ON (request_id) request_id, user_id FROM sale_requests ORDER BY request_id)
SELECT a.request_id, a.lot_id, a.product_id, u.user_id, a.units, a.sale_price, a.unit_cost,
       CAST(a.units * a.sale_price AS DECIMAL(20,2)) AS line_total,
       CAST(a.units * a.unit_cost AS DECIMAL(20,2)) AS cost_total
FROM a JOIN u ON u.request_id = a.request_id WHERE a.lot_id IS NOT NULL
"""

DAILY_SALES_REPORT_SQL = f"""
WITH a AS ({ALLOCATE_SALES_SQL}),
r AS (SELECT DISTINCT ON (request_id) request_id, ts FROM sale_requests ORDER BY request_id)
SELECT CAST(timezone('UTC', r.ts) AS DATE) AS day,
       CASE WHEN regexp_matches(rtrim(p.category), '^\\s*$') THEN NULL ELSE rtrim(p.category) END AS category,
       l.supplier_id, COUNT(DISTINCT a.request_id) AS requests, CAST(SUM(a.units) AS BIGINT) AS units,
       CAST(SUM(a.units * a.sale_price) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(a.units * a.unit_cost) AS DECIMAL(22,2)) AS cost,
       CAST(SUM(a.units * a.sale_price) - SUM(a.units * a.unit_cost) AS DECIMAL(23,2)) AS margin
FROM a JOIN r ON r.request_id = a.request_id JOIN lots l ON l.lot_id = a.lot_id
JOIN products p ON p.product_id = a.product_id
GROUP BY 1, 2, 3
"""

TOP_SELLERS_SQL = f"""
WITH a AS ({ALLOCATE_SALES_SQL}),
pp AS (SELECT a.product_id, CAST(SUM(a.units) AS BIGINT) AS units,
              CAST(SUM(a.units * a.sale_price) AS DECIMAL(22,2)) AS revenue
       FROM a WHERE a.lot_id IS NOT NULL GROUP BY a.product_id),
c AS (SELECT pp.*, CASE WHEN regexp_matches(rtrim(p.category), '^\\s*$') THEN NULL
                        ELSE rtrim(p.category) END AS category
      FROM pp JOIN products p ON p.product_id = pp.product_id)
SELECT category, rank, product_id, units, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS INTEGER) AS rank
  FROM c) WHERE rank <= 5
"""

SLOW_MOVERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM sale_requests ORDER BY request_id),
asked AS (SELECT product_id, MAX(ts) AS last_request_ts,
                 COUNT(CASE WHEN ts >= CAST({as_of} - INTERVAL 30 DAY AS TIMESTAMPTZ) THEN 1 END) AS recent
          FROM r WHERE quantity > 0 AND ts < CAST({as_of} AS TIMESTAMPTZ) GROUP BY product_id),
s AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS stock FROM lots GROUP BY product_id)
SELECT p.product_id, rtrim(p.name) AS name, s.stock, a.last_request_ts
FROM products p JOIN s ON s.product_id = p.product_id LEFT JOIN asked a ON a.product_id = p.product_id
WHERE s.stock > 0 AND COALESCE(a.recent, 0) = 0
"""
