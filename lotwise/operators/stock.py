"""Stock reports over lots: what is on hand, where, and how old.

Lots are aggregated per product before they meet the catalog, so every
join sees one row per product, and partial (map-side) aggregation keeps a
best-selling product from landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.money import as_units, cents_sql, div_half_up, from_units, half_up_sql
from lotwise.functions.text import category_key

NO_DATE = "SIN_FECHA"


def in_stock() -> F.Column:
    """Lots that still hold units."""
    return F.col("quantity") > 0


def _days_left(as_of: dt.date) -> F.Column:
    return F.datediff(F.col("expiry_date"), F.lit(as_of)).cast("int")


def cost_inputs(lots: DataFrame, products: DataFrame) -> DataFrame:
    """In-stock lots of catalogued products with the product's markup.

    One row per lot with quantity > 0; lots of unknown products are left out.
    """
    return (lots.filter(in_stock())
            .join(products.select("product_id", "markup_pct"), "product_id")
            .select("product_id", "lot_id", "markup_pct", "quantity", "unit_cost"))


def stock_on_hand(products: DataFrame, lots: DataFrame) -> DataFrame:
    """Units per product over all its lots (negative included); 0 without lots."""
    per_product = lots.groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    return (products.select("product_id").join(per_product, "product_id", "left")
            .select("product_id", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock")))


def fefo_next_lot(products: DataFrame, lots: DataFrame) -> DataFrame:
    """Per product, the in-stock lot sold first: earliest expiry, undated last, then lot id.

    A min over a struct (null-flag, expiry, lot) is an aggregate, so a hot
    product is combined map-side rather than sorted in one task.
    """
    order_key = F.struct(
        F.col("expiry_date").isNull().alias("undated"),
        F.col("expiry_date"),
        F.col("lot_id"),
        F.col("quantity"),
        F.col("unit_cost"),
        F.col("location"),
    )
    first = lots.filter(in_stock()).groupBy("product_id").agg(F.min(order_key).alias("lot"))
    return (first.join(products.select("product_id", "sale_price"), "product_id")
            .select("product_id", "lot.lot_id", "lot.expiry_date", "lot.quantity", "lot.unit_cost",
                    "lot.location", "sale_price"))


def price_sheet(products: DataFrame, lots: DataFrame) -> DataFrame:
    """Every product with in-stock units, lot count, average cost, expiry and locations.

    avg_cost divides the value of all lots (any quantity, NULL costs ignored)
    by the in-stock units, rounded half-up to cents; NULL without stock.
    Ordered by name, then product id.
    """
    agg = lots.groupBy("product_id").agg(
        F.sum(F.when(in_stock(), F.col("quantity"))).alias("stock"),
        F.count(F.when(in_stock(), F.lit(1))).alias("lots_in_stock"),
        F.min(F.when(in_stock(), F.col("expiry_date"))).alias("next_expiry"),
        F.min(F.when(in_stock(), F.col("location"))).alias("first_location"),
        F.sum(as_units(F.col("quantity") * F.col("unit_cost"))).alias("value_cents"),
    )
    fefo = fefo_next_lot(products, lots).select("product_id", F.col("location").alias("fefo_location"))
    stock = F.coalesce(F.col("stock"), F.lit(0)).cast("bigint")
    avg = F.when(stock > 0, from_units(div_half_up(F.coalesce("value_cents", F.lit(0)), stock),
                                       "decimal(12,2)"))
    return (products.join(agg, "product_id", "left").join(fefo, "product_id", "left")
            .select("product_id", "name", "category", "barcode", "sale_price", "markup_pct",
                    stock.alias("stock"),
                    F.coalesce("lots_in_stock", F.lit(0)).alias("lots_in_stock"),
                    avg.alias("avg_cost"), "next_expiry", "first_location", "fefo_location")
            .orderBy("name", "product_id"))


def product_summary(products: DataFrame, lots: DataFrame) -> DataFrame:
    """Products with earliest in-stock expiry, count of all lots and their total quantity.

    stock is NULL (not 0) for a product without lots. Ordered by name, product id.
    """
    agg = lots.groupBy("product_id").agg(
        F.min(F.when(in_stock(), F.col("expiry_date"))).alias("next_expiry"),
        F.count(F.lit(1)).alias("total_lots"),
        F.sum("quantity").cast("bigint").alias("stock"),
    )
    return (products.join(agg, "product_id", "left")
            .select("product_id", "name", "category", "sale_price", "next_expiry",
                    F.coalesce("total_lots", F.lit(0)).alias("total_lots"), "stock")
            .orderBy("name", "product_id"))


def lot_detail(lots: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every lot of a known supplier, with the supplier's name; per product by expiry, lot."""
    return (lots.join(suppliers.select("supplier_id", F.col("name").alias("supplier_name")), "supplier_id")
            .select("lot_id", "product_id", "supplier_id", "supplier_name", "quantity", "unit_cost",
                    "expiry_date", "location", "received_date", "status")
            .orderBy("product_id", F.col("expiry_date").asc_nulls_last(), "lot_id"))


def warehouse_view(lots: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """In-stock lots by location with days to expiry and a state.

    state: SIN_FECHA (undated), VENCIDO (< 0 days), PROXIMO (0-15), OK.
    Ordered by location (NULL as 'ZZZ'), expiry (undated last), lot.
    """
    days = _days_left(as_of)
    state = (F.when(F.col("expiry_date").isNull(), F.lit(NO_DATE))
             .when(days < 0, F.lit("VENCIDO"))
             .when(days <= 15, F.lit("PROXIMO"))
             .otherwise(F.lit("OK")))
    return (lots.filter(in_stock())
            .join(products.select("product_id", "name", "category"), "product_id")
            .select("lot_id", "product_id", "name", "category", "location", "expiry_date", "quantity",
                    days.alias("days_left"), state.alias("state"))
            .orderBy(F.coalesce(F.col("location"), F.lit("ZZZ")), F.col("expiry_date").asc_nulls_last(),
                     "lot_id"))


def stock_valuation(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Stock on hand per category, valued at cost and at current sale price."""
    joined = lots.filter(in_stock()).join(
        products.select("product_id", "category", "sale_price"), "product_id")
    return (joined.groupBy(category_key(F.col("category")).alias("category"))
            .agg(F.count(F.lit(1)).alias("lots"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0))
                 .cast("decimal(22,2)").alias("cost_value"),
                 F.coalesce(F.sum(F.col("quantity") * F.col("sale_price")), F.lit(0))
                 .cast("decimal(22,2)").alias("sale_value")))


def location_zone(location: F.Column) -> F.Column:
    """Zone of a 'ZONE-SLOT' location: text before the first '-', upper-cased, trimmed."""
    return F.upper(F.trim(F.substring_index(location, "-", 1)))


def expired_stock_value(lots: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Stock still on hand past its expiry date, per category and zone."""
    expired = (lots.filter(in_stock() & (F.col("expiry_date") < F.lit(as_of)))
               .join(products.select("product_id", "category"), "product_id"))
    return (expired.groupBy(category_key(F.col("category")).alias("category"),
                            location_zone(F.col("location")).alias("zone"))
            .agg(F.count(F.lit(1)).alias("lots"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0))
                 .cast("decimal(22,2)").alias("cost_value"),
                 F.min("expiry_date").alias("oldest_expiry")))


def supplier_expiry_losses(lots: DataFrame, suppliers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per supplier found in lots: all its lots, and the stock left to expire on them."""
    expired = in_stock() & (F.col("expiry_date") < F.lit(as_of))
    agg = lots.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count(F.when(expired, F.lit(1))).alias("expired_lots"),
        F.coalesce(F.sum(F.when(expired, F.col("quantity"))), F.lit(0)).cast("bigint").alias("expired_units"),
        F.coalesce(F.sum(F.when(expired, F.col("quantity") * F.col("unit_cost"))), F.lit(0))
        .cast("decimal(22,2)").alias("expired_cost"),
    )
    return (agg.join(suppliers.select("supplier_id", "name"), "supplier_id", "left")
            .select("supplier_id", "name", "lots", "expired_lots", "expired_units", "expired_cost"))


def expiry_days_quantiles(lots: DataFrame, products: DataFrame, as_of: dt.date,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of days to expiry per category.

    One value per in-stock dated lot. ``percentile_approx`` keeps a bounded
    sketch per group and returns values that occur in the data, with rank
    error at most 1/accuracy of the group size.
    """
    dated = (lots.filter(in_stock() & F.col("expiry_date").isNotNull())
             .join(products.select("product_id", "category"), "product_id")
             .select(category_key(F.col("category")).alias("category"), _days_left(as_of).alias("d")))
    q = F.percentile_approx("d", [0.1, 0.5, 0.9], accuracy)
    return (dated.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lots"), q.alias("q"))
            .select("category", "lots", F.col("q")[0].cast("int").alias("p10"),
                    F.col("q")[1].cast("int").alias("p50"), F.col("q")[2].cast("int").alias("p90")))


def lot_aging(lots: DataFrame, products: DataFrame, as_of: dt.date, bucket_days: int = 30) -> DataFrame:
    """Stock on hand by age since receipt, in ``bucket_days`` buckets, per category.

    Slow rotation shows up here before it shows up as expired stock. Lots
    received after ``as_of`` fall in negative buckets.
    """
    age = F.datediff(F.lit(as_of), F.col("received_date"))
    bucket = F.floor(age / F.lit(bucket_days)).cast("int")
    held = lots.filter(in_stock()).join(products.select("product_id", "category"), "product_id")
    return (held.groupBy(category_key(F.col("category")).alias("category"), bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("lots"), F.sum("quantity").cast("bigint").alias("units"),
                 F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0)).cast("decimal(22,2)")
                 .alias("cost_value"))
            .select("category", "age_bucket", (F.col("age_bucket") * bucket_days).alias("age_from_days"),
                    "lots", "units", "cost_value"))


def shrinkage_report(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Oversold stock: lots below zero per product and zone, with the units and cost missing."""
    short = lots.filter(F.col("quantity") < 0).groupBy("product_id", location_zone(F.col("location")).alias("zone"))
    return (short
            .agg(F.count(F.lit(1)).alias("lots"), (-F.sum("quantity")).cast("bigint").alias("missing_units"),
                 F.coalesce(-F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0)).cast("decimal(22,2)")
                 .alias("missing_cost"))
            .join(products.select("product_id", "name"), "product_id")
            .select("product_id", "name", "zone", "lots", "missing_units", "missing_cost"))


def supplier_lead_quality(lots: DataFrame, suppliers: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per supplier, lots received in [as_of - days, as_of) and the share that expired unsold.

    A lot expired unsold when it still holds units and its expiry date is
    before ``as_of``; expired_cost values those units at lot cost. The
    share is NULL for a supplier without received lots in the window.
    """
    window = (F.col("received_date") >= F.lit(as_of - dt.timedelta(days=days))) & (
        F.col("received_date") < F.lit(as_of))
    expired = in_stock() & (F.col("expiry_date") < F.lit(as_of))
    agg = lots.filter(window).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("received_lots"),
        F.count(F.when(expired, F.lit(1))).alias("expired_lots"),
        F.coalesce(F.sum(F.when(expired, F.col("quantity") * F.col("unit_cost"))), F.lit(0))
        .cast("decimal(22,2)").alias("expired_cost"))
    share = F.round(F.col("expired_lots") / F.col("received_lots"), 4)
    return (agg.join(suppliers.select("supplier_id", "name"), "supplier_id", "left")
            .select("supplier_id", "name", "received_lots", "expired_lots",
                    share.alias("expired_share"), "expired_cost"))


# Reference SQL (DuckDB) over the raw tables, used by the tests. ``{as_of}``
# stands for the business date literal.

LOAD_PRODUCTS_SQL = """
SELECT product_id, rtrim(barcode) AS barcode, rtrim(name) AS name, rtrim(category) AS category,
       sale_price, markup_pct
FROM products
"""

COST_INPUTS_SQL = """
SELECT l.product_id, l.lot_id, p.markup_pct, l.quantity, l.unit_cost
FROM lots l JOIN products p ON p.product_id = l.product_id
WHERE l.quantity > 0
"""

STOCK_ON_HAND_SQL = """
SELECT p.product_id, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS stock
FROM products p LEFT JOIN lots l ON l.product_id = p.product_id
GROUP BY p.product_id
"""

_FEFO_SQL = """
SELECT * FROM (
  SELECT l.product_id, l.lot_id, l.expiry_date, l.quantity, l.unit_cost, rtrim(l.location) AS location,
         p.sale_price,
         row_number() OVER (PARTITION BY l.product_id ORDER BY l.expiry_date ASC NULLS LAST, l.lot_id) AS rn
  FROM lots l JOIN products p ON p.product_id = l.product_id
  WHERE l.quantity > 0) WHERE rn = 1
"""

FEFO_NEXT_LOT_SQL = f"""
SELECT product_id, lot_id, expiry_date, quantity, unit_cost, location, sale_price FROM ({_FEFO_SQL})
"""

PRICE_SHEET_SQL = f"""
WITH agg AS (
  SELECT product_id,
         SUM(CASE WHEN quantity > 0 THEN quantity END) AS stock,
         COUNT(CASE WHEN quantity > 0 THEN 1 END) AS lots_in_stock,
         MIN(CASE WHEN quantity > 0 THEN expiry_date END) AS next_expiry,
         MIN(CASE WHEN quantity > 0 THEN rtrim(location) END) AS first_location,
         SUM(CAST(quantity * unit_cost * 100 AS HUGEINT)) AS value_cents
  FROM lots GROUP BY product_id),
fefo AS ({_FEFO_SQL})
SELECT p.product_id, rtrim(p.name) AS name, rtrim(p.category) AS category, rtrim(p.barcode) AS barcode,
       p.sale_price, p.markup_pct,
       CAST(COALESCE(a.stock, 0) AS BIGINT) AS stock,
       CAST(COALESCE(a.lots_in_stock, 0) AS BIGINT) AS lots_in_stock,
       CASE WHEN COALESCE(a.stock, 0) > 0
            THEN {cents_sql(half_up_sql("COALESCE(a.value_cents, 0)", "a.stock"), "DECIMAL(12,2)")} END
         AS avg_cost,
       a.next_expiry, a.first_location, f.location AS fefo_location
FROM products p LEFT JOIN agg a ON a.product_id = p.product_id
LEFT JOIN fefo f ON f.product_id = p.product_id
"""

PRODUCT_SUMMARY_SQL = """
SELECT p.product_id, rtrim(p.name) AS name, rtrim(p.category) AS category, p.sale_price,
       MIN(CASE WHEN l.quantity > 0 THEN l.expiry_date END) AS next_expiry,
       COUNT(l.lot_id) AS total_lots,
       CAST(SUM(l.quantity) AS BIGINT) AS stock
FROM products p LEFT JOIN lots l ON l.product_id = p.product_id
GROUP BY p.product_id, p.name, p.category, p.sale_price
"""

LOT_DETAIL_SQL = """
SELECT l.lot_id, l.product_id, l.supplier_id, rtrim(s.name) AS supplier_name, l.quantity, l.unit_cost,
       l.expiry_date, rtrim(l.location) AS location, l.received_date, rtrim(l.status) AS status
FROM lots l JOIN suppliers s ON s.supplier_id = l.supplier_id
"""

WAREHOUSE_VIEW_SQL = """
SELECT l.lot_id, l.product_id, rtrim(p.name) AS name, rtrim(p.category) AS category,
       rtrim(l.location) AS location, l.expiry_date, l.quantity,
       CAST(l.expiry_date - {as_of} AS INTEGER) AS days_left,
       CASE WHEN l.expiry_date IS NULL THEN 'SIN_FECHA'
            WHEN l.expiry_date - {as_of} < 0 THEN 'VENCIDO'
            WHEN l.expiry_date - {as_of} <= 15 THEN 'PROXIMO' ELSE 'OK' END AS state
FROM lots l JOIN products p ON p.product_id = l.product_id
WHERE l.quantity > 0
"""

CATEGORY_SQL = "CASE WHEN regexp_matches(rtrim(p.category), '^\\s*$') THEN NULL ELSE rtrim(p.category) END"

STOCK_VALUATION_SQL = f"""
SELECT {CATEGORY_SQL} AS category, COUNT(*) AS lots, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.quantity * l.unit_cost), 0) AS DECIMAL(22,2)) AS cost_value,
       CAST(COALESCE(SUM(l.quantity * p.sale_price), 0) AS DECIMAL(22,2)) AS sale_value
FROM lots l JOIN products p ON p.product_id = l.product_id
WHERE l.quantity > 0
GROUP BY 1
"""

EXPIRED_STOCK_VALUE_SQL = f"""
SELECT {CATEGORY_SQL} AS category,
       upper(trim(split_part(rtrim(l.location), '-', 1))) AS zone,
       COUNT(*) AS lots, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.quantity * l.unit_cost), 0) AS DECIMAL(22,2)) AS cost_value,
       MIN(l.expiry_date) AS oldest_expiry
FROM lots l JOIN products p ON p.product_id = l.product_id
WHERE l.quantity > 0 AND l.expiry_date < {{as_of}}
GROUP BY 1, 2
"""

SUPPLIER_EXPIRY_LOSSES_SQL = """
WITH e AS (SELECT *, quantity > 0 AND expiry_date < {as_of} AS expired FROM lots)
SELECT e.supplier_id, rtrim(s.name) AS name, COUNT(*) AS lots,
       COUNT(CASE WHEN expired THEN 1 END) AS expired_lots,
       CAST(COALESCE(SUM(CASE WHEN expired THEN quantity END), 0) AS BIGINT) AS expired_units,
       CAST(COALESCE(SUM(CASE WHEN expired THEN quantity * unit_cost END), 0) AS DECIMAL(22,2)) AS expired_cost
FROM e LEFT JOIN suppliers s ON s.supplier_id = e.supplier_id
GROUP BY e.supplier_id, s.name
"""

LOT_AGING_SQL = f"""
SELECT {CATEGORY_SQL} AS category, CAST(floor(({{as_of}} - l.received_date) / 30) AS INTEGER) AS age_bucket,
       CAST(floor(({{as_of}} - l.received_date) / 30) AS INTEGER) * 30 AS age_from_days,
       COUNT(*) AS lots, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.quantity * l.unit_cost), 0) AS DECIMAL(22,2)) AS cost_value
FROM lots l JOIN products p ON p.product_id = l.product_id
WHERE l.quantity > 0
GROUP BY 1, 2
"""

SHRINKAGE_REPORT_SQL = """
SELECT l.product_id, rtrim(p.name) AS name, upper(trim(split_part(rtrim(l.location), '-', 1))) AS zone,
       COUNT(*) AS lots, CAST(-SUM(l.quantity) AS BIGINT) AS missing_units,
       CAST(COALESCE(-SUM(l.quantity * l.unit_cost), 0) AS DECIMAL(22,2)) AS missing_cost
FROM lots l JOIN products p ON p.product_id = l.product_id
WHERE l.quantity < 0
GROUP BY 1, 2, 3
"""

SUPPLIER_LEAD_QUALITY_SQL = """
WITH w AS (SELECT *, quantity > 0 AND expiry_date < {as_of} AS expired FROM lots
           WHERE received_date >= {as_of} - INTERVAL 90 DAY AND received_date < {as_of})
SELECT w.supplier_id, rtrim(s.name) AS name, COUNT(*) AS received_lots,
       COUNT(CASE WHEN expired THEN 1 END) AS expired_lots,
       round(COUNT(CASE WHEN expired THEN 1 END) / COUNT(*), 4) AS expired_share,
       CAST(COALESCE(SUM(CASE WHEN expired THEN quantity * unit_cost END), 0) AS DECIMAL(22,2)) AS expired_cost
FROM w LEFT JOIN suppliers s ON s.supplier_id = w.supplier_id
GROUP BY w.supplier_id, s.name
"""
