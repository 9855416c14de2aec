"""Weighted average costing, repricing and the cost history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.money import (
    apply_markup,
    as_units,
    cents_sql,
    div_half_up,
    div_trunc,
    from_units,
    half_up_sql,
)

HISTORY_KEY = ["product_id", "as_of", "origin"]
WEB_ORIGIN = "BATCH COBOL"
CLI_ORIGIN = "COBOL_BATCH"


def weighted_average_cost(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: sum(quantity * unit_cost) / sum(quantity), half-up to cents, exactly.

    Lots without stock or cost are ignored; products without other lots get
    no row. Lots are summed up before they meet the catalog, so those of a
    best seller are combined where they are read. A product listed several
    times in the catalog counts its lots as often, with its highest markup.
    """
    costed = lots.filter((F.col("quantity") > 0) & F.col("unit_cost").isNotNull())
    agg = costed.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("_quantity"),
        F.sum(as_units(F.col("quantity") * F.col("unit_cost"))).alias("_value_cents"))
    listed = products.groupBy("product_id").agg(F.max("markup_pct").alias("markup_pct"),
                                                F.count(F.lit(1)).alias("_listed"))
    return agg.join(listed, "product_id").select(
        "product_id", (F.col("_quantity") * F.col("_listed")).alias("total_quantity"),
        from_units(div_half_up("_value_cents", "_quantity")).alias("avg_cost"), "markup_pct")


def reprice_products(products: DataFrame, costs: DataFrame) -> DataFrame:
    """New sale price = rounded average cost * (1 + markup/100), half-up to cents.

    Products without a cost row or without a markup keep their price.
    ``changed`` treats NULL as different from any value.
    """
    joined = products.select("product_id", F.col("sale_price").alias("old_price"), "markup_pct").join(
        costs.select("product_id", "avg_cost"), "product_id", "left")
    new = F.when(F.col("avg_cost").isNotNull() & F.col("markup_pct").isNotNull(),
                 apply_markup(F.col("avg_cost"), F.col("markup_pct"))).otherwise(F.col("old_price"))
    return (joined.withColumn("new_price", new)
            .select("product_id", "old_price", "new_price",
                    (~F.col("new_price").eqNullSafe(F.col("old_price"))).alias("changed")))


def repriced_catalog(products: DataFrame, prices: DataFrame) -> DataFrame:
    """The catalog with sale_price replaced by ``prices.new_price``."""
    return (products.join(prices.select("product_id", "new_price"), "product_id", "left")
            .withColumn("sale_price", F.coalesce("new_price", "sale_price"))
            .select(products.columns))


def history_rows(costs: DataFrame, as_of: dt.date, origin: str) -> DataFrame:
    """Price history rows for one run: product, date, cost, markup and origin."""
    return costs.select("product_id", F.lit(as_of).alias("as_of"), "avg_cost", "markup_pct",
                        F.lit(origin).alias("origin"))


def replace_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """History without the keys of ``new_rows``, plus ``new_rows``.

    Rows of other keys, repeated rows included, stay as they are, so running
    it twice with the same inputs gives the same table.
    """
    keep = history.join(new_rows.select(*HISTORY_KEY).distinct(), HISTORY_KEY, "left_anti")
    return keep.select(*new_rows.columns).unionByName(new_rows)


def append_price_history(history: DataFrame, costs: DataFrame, as_of: dt.date,
                         origin: str = WEB_ORIGIN) -> DataFrame:
    """Add one row per costed product for ``as_of``, replacing same-day rows of that origin."""
    return replace_history(history, history_rows(costs, as_of, origin))


def history_duplicates(history: DataFrame) -> DataFrame:
    """Keys (product, date, origin) written more than once, with their cost spread."""
    return (history.groupBy(*HISTORY_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("avg_cost").alias("distinct_costs"),
                 F.min("avg_cost").alias("min_cost"),
                 F.max("avg_cost").alias("max_cost"))
            .filter(F.col("rows") > 1))


def margin_hundredths(cost: F.Column, price: F.Column) -> F.Column:
    """Margin over price in hundredths of a percent, truncated toward zero; 0 at price 0."""
    gain = as_units(price) - as_units(cost)
    return F.when(price == 0, F.lit(0).cast("bigint")).otherwise(
        div_trunc(gain * F.lit(10000), as_units(price)))


def sales_margins(feed: DataFrame, legacy: bool = False) -> DataFrame:
    """Cost total and margin per valid sales feed record.

    margin_pct = (price - cost) / price * 100 truncated to hundredths; losses
    stay negative. ``legacy`` reproduces the unsigned three-digit field of
    the old report: absolute value modulo 1000.
    """
    valid = feed.filter(F.col("reject_reason").isNull())
    hundredths = margin_hundredths(F.col("cost"), F.col("price"))
    if legacy:
        hundredths = F.pmod(F.abs(hundredths), F.lit(100000))
    return valid.select(
        "path", "line_no",
        (F.col("cost") * F.col("quantity")).cast("decimal(22,2)").alias("total_cost"),
        from_units(hundredths, "decimal(13,2)").alias("margin_pct"),
    )


# Lenient numbers as a browser's parseFloat reads them: leading white space,
# then the longest decimal number; the first comma is taken as the point.
_LEADING_NUMBER = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))"


def lenient_number(raw: F.Column) -> F.Column:
    """'12a' is 12, '$ 40' is 0, '1.234,50' is 1.234, NULL or '' is 0 (decimal(30,6)); NULL beyond 24 digits."""
    pointed = F.regexp_replace(F.coalesce(raw, F.lit("")), r"^([^,]*),", "$1.")
    text = F.regexp_extract(pointed, _LEADING_NUMBER, 1)
    return F.when(text != "", text.try_cast("decimal(30,6)")).otherwise(F.lit(0).cast("decimal(30,6)"))


def _if_fits(estimate: F.Column, units: F.Column) -> F.Column:
    """Hundredths as decimal(12,2), NULL when too wide; ``estimate`` keeps the exact division in range."""
    return F.when(F.abs(estimate) < 1e10, from_units(units, "decimal(12,2)", safe=True))


def _two_places(value: F.Column) -> F.Column:
    """A decimal(30,6) value rounded half-up to two places, exactly; NULL when too wide."""
    return _if_fits(value.cast("double"), div_half_up(as_units(value, 6), F.lit(10 ** 4)))


def complete_price_list(lines: DataFrame) -> DataFrame:
    """Fill a purchase line's price from cost and markup, or its markup from cost and price.

    If cost > 0 and markup > 0: price = cost * (1 + markup/100). Else if
    cost > 0 and price > 0: markup = (price - cost) / cost * 100. Values are
    rounded half-up to two decimals exactly; results of more than ten digits
    before the point are NULL.
    """
    cost = lenient_number(F.col("unit_cost"))
    markup = lenient_number(F.col("markup_pct"))
    price = lenient_number(F.col("sale_price"))
    micros = 1_000_000
    c_u, m_u, p_u = as_units(cost, 6), as_units(markup, 6), as_units(price, 6)
    cost_d, markup_d, price_d = (v.cast("double") for v in (cost, markup, price))
    from_price = _if_fits(cost_d * (markup_d / 100 + 1),
                          div_half_up(c_u * (m_u + F.lit(100 * micros)), F.lit(10 ** 12)))
    from_markup = _if_fits((price_d - cost_d) / cost_d * 100, div_half_up((p_u - c_u) * F.lit(10000), c_u))
    sale = F.when((cost > 0) & (markup > 0), from_price).otherwise(_two_places(price))
    mark = F.when((cost > 0) & ~(markup > 0) & (price > 0), from_markup).otherwise(_two_places(markup))
    return lines.select("purchase_id", "line_no", _two_places(cost).alias("unit_cost"),
                        mark.alias("markup_pct"), sale.alias("sale_price"))


# Reference SQL (DuckDB) over the raw tables, used by the tests.

WEIGHTED_AVERAGE_COST_SQL = f"""
SELECT l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS total_quantity,
       {cents_sql(half_up_sql("SUM(CAST(l.quantity * l.unit_cost * 100 AS HUGEINT))", "SUM(l.quantity)"))}
         AS avg_cost,
       MAX(p.markup_pct) AS markup_pct
FROM lots l JOIN products p ON p.product_id = l.product_id
WHERE l.quantity > 0 AND l.unit_cost IS NOT NULL
GROUP BY l.product_id
"""

_MARKUP_PRICE_SQL = cents_sql(half_up_sql(
    "CAST(c.avg_cost * 100 AS HUGEINT) * (CAST(p.markup_pct * 100 AS HUGEINT) + 10000)", "10000"))

REPRICE_PRODUCTS_SQL = f"""
WITH c AS ({WEIGHTED_AVERAGE_COST_SQL}),
r AS (
  SELECT p.product_id, p.sale_price AS old_price,
         CASE WHEN c.avg_cost IS NOT NULL AND p.markup_pct IS NOT NULL THEN {_MARKUP_PRICE_SQL}
              ELSE p.sale_price END AS new_price
  FROM products p LEFT JOIN c ON c.product_id = p.product_id)
SELECT product_id, old_price, new_price, new_price IS DISTINCT FROM old_price AS changed FROM r
"""

APPEND_PRICE_HISTORY_SQL = f"""
WITH c AS ({WEIGHTED_AVERAGE_COST_SQL}),
n AS (SELECT product_id, {{as_of}} AS as_of, avg_cost, markup_pct, 'BATCH COBOL' AS origin FROM c)
SELECT h.product_id, h.as_of, h.avg_cost, h.markup_pct, rtrim(h.origin) AS origin
FROM price_history h
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.product_id = h.product_id AND n.as_of = h.as_of
                                    AND n.origin = rtrim(h.origin))
UNION ALL SELECT * FROM n
"""

HISTORY_DUPLICATES_SQL = """
SELECT product_id, as_of, rtrim(origin) AS origin, COUNT(*) AS rows,
       COUNT(DISTINCT avg_cost) AS distinct_costs, MIN(avg_cost) AS min_cost, MAX(avg_cost) AS max_cost
FROM price_history GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""

_LENIENT_SQL = ("COALESCE(TRY_CAST(NULLIF(regexp_extract(regexp_replace(COALESCE({c}, ''), '^([^,]*),', '\\1.'), "
                "'^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))', 1), '') AS DECIMAL(30,6)), 0)")


def _two_places_sql(value: str) -> str:
    return cents_sql(half_up_sql(f"CAST(({value}) * 1000000 AS HUGEINT)", "10000"), "DECIMAL(12,2)")


COMPLETE_PRICE_LIST_SQL = f"""
WITH v AS (
  SELECT purchase_id, line_no, {_LENIENT_SQL.format(c="unit_cost")} AS c,
         {_LENIENT_SQL.format(c="markup_pct")} AS m, {_LENIENT_SQL.format(c="sale_price")} AS p
  FROM purchase_lines)
SELECT purchase_id, line_no, {_two_places_sql("c")} AS unit_cost,
       CASE WHEN c > 0 AND NOT (m > 0) AND p > 0
            THEN {cents_sql(half_up_sql("(CAST(p * 1000000 AS HUGEINT) - CAST(c * 1000000 AS HUGEINT)) * 10000",
                                        "CAST(c * 1000000 AS HUGEINT)"), "DECIMAL(12,2)")}
            ELSE {_two_places_sql("m")} END AS markup_pct,
       CASE WHEN c > 0 AND m > 0
            THEN {cents_sql(half_up_sql("CAST(c * 1000000 AS HUGEINT) * (CAST(m * 1000000 AS HUGEINT) + 100000000)",
                                        "1000000000000"), "DECIMAL(12,2)")}
            ELSE {_two_places_sql("p")} END AS sale_price
FROM v
"""
