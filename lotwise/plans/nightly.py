"""The nightly cost and expiry batch.

Weighted average cost per product, repricing, the price history, alerts
for expiring lots and control totals, over one snapshot of the tables and
published together. Two settings exist: the web batch (30-day horizon,
any status, reprices, origin 'BATCH COBOL') and the command-line batch
(15 days, 'en_stock' lots only, no repricing, origin 'COBOL_BATCH').
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.ids import max_id
from lotwise.functions.money import apply_markup, cents_sql, half_up_sql
from lotwise.operators import costing, expiry
from lotwise.plans.batches import replace_history_day
from lotwise.sources.runs import Run
from lotwise.sources.tables import Tables


@dataclass(frozen=True)
class NightlySettings:
    horizon_days: int = expiry.WEB_HORIZON_DAYS
    status: str | None = None
    reprice: bool = True
    origin: str = costing.WEB_ORIGIN


WEB = NightlySettings()
CLI = NightlySettings(expiry.CLI_HORIZON_DAYS, expiry.CLI_STATUS, False, costing.CLI_ORIGIN)


def close_prices(products: DataFrame, costs: DataFrame, reprice: bool) -> DataFrame:
    """Per costed product: avg_cost, markup_pct, old_price and new_price."""
    rows = costs.select("product_id", "avg_cost", "markup_pct").join(
        products.select("product_id", F.col("sale_price").alias("old_price")), "product_id")
    new = F.col("old_price")
    if reprice:
        new = F.when(F.col("markup_pct").isNotNull(), apply_markup(F.col("avg_cost"), F.col("markup_pct"))) \
            .otherwise(F.col("old_price"))
    return rows.select("product_id", "avg_cost", "markup_pct", "old_price", new.cast("decimal(10,2)").alias("new_price"))


def control_totals(costs: DataFrame, expiring: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """One row counting cost records, expiring-lot records and new alerts; zeros on empty input.

    A single aggregate over the tagged union, so no join is needed.
    """
    tagged = (costs.select(F.lit("cost").alias("kind"))
              .unionByName(expiring.select(F.lit("expiring").alias("kind")))
              .unionByName(new_alerts.select(F.lit("alert").alias("kind"))))
    return tagged.agg(F.count_if(F.col("kind") == "cost").alias("cost_records"),
                      F.count_if(F.col("kind") == "expiring").alias("expiring_records"),
                      F.count_if(F.col("kind") == "alert").alias("new_alerts"))


def nightly_frames(t: Tables, as_of: dt.date, settings: NightlySettings = WEB) -> dict[str, DataFrame]:
    """The batch's results as lazy frames (nothing written)."""
    costs = costing.weighted_average_cost(t.lots, t.products)
    expiring = expiry.expiring_lots(t.lots, as_of, settings.horizon_days, settings.status)
    new_alerts = expiry.raise_alerts(t.alerts, expiring, max_id(t.alerts, "alert_id"))
    return {"costs": costs, "expiring": expiring, "new_alerts": new_alerts}


def run_nightly_close(t: Tables, root: str, as_of: dt.date, settings: NightlySettings = WEB) -> Run:
    """Close the night of ``as_of`` in the shop folder ``root``; a night that is closed stays as it is.

    The control totals are counted while the tables are written.
    """
    label = f"close-{settings.origin.replace(' ', '_')}-{as_of.isoformat()}"
    if done := Run.finished(t.spark, root, label):
        return done
    run = Run(t.spark, root, label)
    frames = nightly_frames(t, as_of, settings)
    costs = run.write("costs", frames["costs"])
    prices = run.write("prices", close_prices(t.products, costs, settings.reprice))
    if settings.reprice:
        run.write("products", costing.repriced_catalog(t.products, prices))
    replace_history_day(t, run, costs, as_of, settings.origin)
    run.write("expiring_lots", frames["expiring"])
    run.write("new_alerts", frames["new_alerts"])
    run.add("alerts", run.read("new_alerts").select("alert_id", "lot_id", "status"))
    run.write("control_totals", t.spark.createDataFrame(
        [(run.rows["costs"], run.rows["expiring_lots"], run.rows["new_alerts"])],
        "cost_records bigint, expiring_records bigint, new_alerts bigint"))
    return run.commit()


def nightly_close(t: Tables, root: str, as_of: dt.date) -> DataFrame:
    """Web batch; returns product_id, avg_cost, markup_pct, old_price, new_price."""
    return run_nightly_close(t, root, as_of, WEB).read("prices")


def nightly_close_cli(t: Tables, root: str, as_of: dt.date) -> DataFrame:
    """Command-line batch; returns the price history rows it writes."""
    costs = run_nightly_close(t, root, as_of, CLI).read("costs")
    return costing.history_rows(costs, as_of, CLI.origin)


# Reference SQL (DuckDB) over the raw tables, used by the tests.

_COSTS_SQL = costing.WEIGHTED_AVERAGE_COST_SQL
_MARKUP_SQL = cents_sql(half_up_sql(
    "CAST(c.avg_cost * 100 AS HUGEINT) * (CAST(c.markup_pct * 100 AS HUGEINT) + 10000)", "10000"))

NIGHTLY_CLOSE_SQL = f"""
WITH c AS ({_COSTS_SQL})
SELECT c.product_id, c.avg_cost, c.markup_pct, p.sale_price AS old_price,
       CASE WHEN c.markup_pct IS NOT NULL THEN {_MARKUP_SQL} ELSE p.sale_price END AS new_price
FROM c JOIN products p ON p.product_id = c.product_id
"""

NIGHTLY_CLOSE_CLI_SQL = f"""
SELECT product_id, {{as_of}} AS as_of, avg_cost, markup_pct, 'COBOL_BATCH' AS origin FROM ({_COSTS_SQL})
"""

CONTROL_TOTALS_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({_COSTS_SQL})) AS cost_records,
       (SELECT COUNT(*) FROM ({expiry.EXPIRING_LOTS_SQL})) AS expiring_records,
       (SELECT COUNT(DISTINCT e.lot_id) FROM ({expiry.EXPIRING_LOTS_SQL}) e
        WHERE e.lot_id NOT IN (SELECT lot_id FROM alerts)) AS new_alerts
"""
