"""Following records to the ones they belong to: lots to their sales, ids to their tables, suppliers to their doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.dates import utc_date
from lotwise.operators.catalog import tax_key
from lotwise.operators.sales import ALLOCATE_SALES_SQL

#: (table, column, table that it refers to, column there)
REFERENCES = [
    ("lots", "product_id", "products", "product_id"),
    ("sale_requests", "product_id", "products", "product_id"),
    ("price_history", "product_id", "products", "product_id"),
    ("lots", "supplier_id", "suppliers", "supplier_id"),
    ("purchases", "supplier_id", "suppliers", "supplier_id"),
    ("alerts", "lot_id", "lots", "lot_id"),
    ("sale_requests", "user_id", "staff_signups", "signup_id"),
    ("purchase_lines", "purchase_id", "purchases", "purchase_id"),
]
#: Columns in which rows of a table agree if they are copies of one.
COPIES = {"sale_requests": ["request_id"], "purchase_lines": ["purchase_id", "line_no"]}


def trace_lots(lots: DataFrame, allocations: DataFrame) -> DataFrame:
    """Every lot with the sales that drew on it and the units sold after its expiry date.

    ``allocations`` carry their request's ``ts``. A sale on the expiry date
    is in time; undated lots never expire.
    """
    sold = (allocations.filter(F.col("lot_id").isNotNull()).groupBy("lot_id", utc_date("ts").alias("_day"))
            .agg(F.count(F.lit(1)).alias("_sales"), F.sum("units").alias("_units"), F.min("ts").alias("_first"),
                 F.max("ts").alias("_last"))
            .join(lots.select("lot_id", "expiry_date"), "lot_id")
            .groupBy("lot_id")
            .agg(F.sum("_sales").alias("sales"), F.sum("_units").alias("units_sold"), F.min("_first").alias("first_sale"),
                 F.max("_last").alias("last_sale"),
                 F.sum(F.when(F.col("_day") > F.col("expiry_date"), F.col("_units"))).alias("expired_units")))
    return (lots.select("lot_id", "product_id", "supplier_id", "quantity").join(sold, "lot_id", "left")
            .na.fill(0, ["sales", "units_sold", "expired_units"])
            .select("lot_id", "product_id", "supplier_id", "sales", "units_sold", "first_sale", "last_sale", "expired_units",
                    (F.col("quantity") - F.col("units_sold")).alias("units_left")))


def audit_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids that point at missing records, and how many rows do.

    ``unclaimed`` ids lie above all that the table referred to holds: the
    next records added there could take them. Copies of a row count once.
    """
    used = known = None
    for table, column, target, key in REFERENCES:
        rows = tables[table].dropDuplicates(COPIES[table]) if table in COPIES else tables[table]
        ids = (rows.filter(F.col(column).isNotNull())
               .groupBy(F.lit(f"{table}.{column}").alias("reference"), F.lit(target).alias("_target"),
                        F.col(column).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows")))
        used = ids if used is None else used.unionByName(ids)
    for target, key in sorted({(t, k) for _, _, t, k in REFERENCES}):
        ids = tables[target].select(F.lit(target).alias("_target"), F.col(key).alias("missing_id"))
        known = ids if known is None else known.unionByName(ids)
    tops = known.groupBy("_target").agg(F.max("missing_id").alias("_top"))  # a row for each table
    return (used.join(known, ["_target", "missing_id"], "left_anti").join(F.broadcast(tops), "_target", "left")
            .select("reference", "missing_id", "rows",
                    F.coalesce(F.col("missing_id") > F.col("_top"), F.lit(True)).alias("unclaimed")))


def surviving_ids(suppliers: DataFrame) -> DataFrame:
    """For each supplier the id that survives: the smallest with the same tax number, written with dashes or without."""
    keyed = suppliers.select("supplier_id", tax_key(F.col("tax_number")).alias("_key"))
    first = keyed.filter(F.col("_key") != "").groupBy("_key").agg(F.min("supplier_id").alias("_first"))
    return keyed.join(first, "_key", "left").select("supplier_id", F.coalesce("_first", "supplier_id").alias("survivor"))


def merged_suppliers(suppliers: DataFrame, survivors: DataFrame) -> DataFrame:
    """One record per survivor: its own name and tax number, and the first phone of its group that is not blank."""
    phone = F.trim("phone")
    own = F.col("supplier_id") == F.col("survivor")
    return (suppliers.join(survivors, "supplier_id").groupBy(F.col("survivor").alias("supplier_id"))
            .agg(F.max(F.when(own, F.trim("name"))).alias("name"), F.max(F.when(own, F.col("tax_number"))).alias("tax_number"),
                 F.min_by(phone, F.when(phone != "", F.col("supplier_id"))).alias("phone"),
                 F.count(F.lit(1)).alias("records")))


def point_at_survivors(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """``rows`` with the ids of merged suppliers replaced; missing and unknown ids stay."""
    moved = survivors.filter(F.col("supplier_id") != F.col("survivor"))
    return (rows.join(moved, "supplier_id", "left").withColumn("supplier_id", F.coalesce("survivor", "supplier_id"))
            .select(rows.columns))


# Reference SQL (DuckDB) over the raw tables, used by the tests.

TRACE_LOTS_SQL = f"""
WITH a AS ({ALLOCATE_SALES_SQL}),
r AS (SELECT DISTINCT ON (request_id) request_id, ts FROM sale_requests ORDER BY request_id)
SELECT l.lot_id, l.product_id, l.supplier_id, COUNT(a.request_id) AS sales,
       CAST(COALESCE(SUM(a.units), 0) AS BIGINT) AS units_sold, MIN(r.ts) AS first_sale, MAX(r.ts) AS last_sale,
       CAST(COALESCE(SUM(CASE WHEN CAST(r.ts AS DATE) > l.expiry_date THEN a.units END), 0) AS BIGINT) AS expired_units,
       CAST(l.quantity - COALESCE(SUM(a.units), 0) AS BIGINT) AS units_left
FROM lots l LEFT JOIN a ON a.lot_id = l.lot_id LEFT JOIN r ON r.request_id = a.request_id
GROUP BY l.lot_id, l.product_id, l.supplier_id, l.quantity
"""


def _reference_sql(table: str, column: str, target: str, key: str) -> str:
    rows = f"(SELECT DISTINCT ON ({', '.join(COPIES[table])}) * FROM {table})" if table in COPIES else table
    return f"""SELECT '{table}.{column}' AS reference, {column} AS missing_id, COUNT(*) AS rows,
    {column} > COALESCE((SELECT MAX({key}) FROM {target}), {column} - 1) AS unclaimed
    FROM {rows} WHERE {column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL) GROUP BY {column}"""


AUDIT_REFERENCES_SQL = "\nUNION ALL ".join(_reference_sql(*r) for r in REFERENCES)

CONSOLIDATE_SUPPLIERS_SQL = """
WITH k AS (SELECT *, regexp_replace(tax_number, '[^0-9]', '', 'g') AS k FROM suppliers),
g AS (SELECT *, CASE WHEN COALESCE(k, '') = '' THEN supplier_id ELSE MIN(supplier_id) OVER (PARTITION BY k) END AS survivor FROM k)
SELECT survivor AS supplier_id, trim(MAX(CASE WHEN supplier_id = survivor THEN name END)) AS name,
       arg_min(trim(phone), supplier_id) FILTER (WHERE trim(phone) <> '') AS phone, COUNT(*) AS records,
       CAST(SUM((SELECT COUNT(*) FROM lots l WHERE l.supplier_id = g.supplier_id)) AS BIGINT) AS lots,
       CAST(SUM((SELECT COUNT(*) FROM purchases p WHERE p.supplier_id = g.supplier_id)) AS BIGINT) AS purchases
FROM g GROUP BY survivor
"""
