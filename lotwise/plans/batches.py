"""Batch jobs that load, validate and publish: sales, purchases, offers,
cost history, staff and suppliers. Each writes the shop tables it changes and
a quarantine of rejected input as one run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.ids import assign_ids, max_id
from lotwise.operators import bundles, catalog, costing, purchasing, sales, staff, tracing
from lotwise.sources import fixed_width, offers_json
from lotwise.sources.runs import Run, current, write_history_day
from lotwise.sources.tables import Tables


def sell(t: Tables, run: Run, per_unit: bool = False) -> DataFrame:
    """Fill open requests FEFO; deplete lots and post headers and lines from that one allocation.

    A request is handled once, also when it is left short: requests that an
    earlier run has handled are left out. Returns the allocations.
    """
    requests = run.write("requests", t.not_in(sales.unique_requests(t.sale_requests), "handled_requests", ["request_id"]))
    allocations = run.write("allocations", sales.allocate_sales(requests, t.products, t.lots, detail=True, unique=True))
    run.write("lots", sales.depleted_table(t.lots, allocations))
    run.add("sales", sales.post_sales(allocations, requests))
    run.add("sale_lines", sales.sale_lines(allocations, per_unit))
    run.add("shortfall", sales.shortfall(allocations))
    run.add("handled_requests", requests.select("request_id"))
    run.commit()
    return allocations


def sales_batch(t: Tables, run: Run, per_unit: bool = False) -> DataFrame:
    """The filled (request, lot) rows of :func:`sell`."""
    return sales.sales_batch(sell(t, run, per_unit), t.sale_requests)


def new_lots(t: Tables, run: Run, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Add one lot for each of ``lines``; no alert may refer to its id yet."""
    last = max_id(t.lots, "lot_id", (t.alerts, "lot_id"))
    received = run.write("received", purchasing.receive_lots(lines, t.purchases, as_of, last))
    run.add("lots", purchasing.new_lot_rows(received))
    run.add("received_lines", received.select("purchase_id", "line_no"))
    return received


def purchase_intake(t: Tables, run: Run, as_of: dt.date) -> DataFrame:
    """Normalise and validate purchases, add one lot per accepted line, update prices. Goods are received once."""
    normalized = run.write("normalized_lines", purchasing.normalize_purchases(t.purchase_lines))
    decisions = run.write("decisions", purchasing.validate_purchases(t.purchases, normalized, t.products))
    run.write("quarantine", decisions.filter(~F.col("accepted")))
    lines = t.not_in(purchasing.accepted_lines(normalized, decisions), "received_lines", ["purchase_id", "line_no"])
    received = new_lots(t, run, lines, as_of)
    run.write("products", purchasing.apply_purchase_prices(t.products, lines))
    run.commit()
    return received


def last_offer_id(run: Run) -> int:
    """Highest id of the offers that earlier runs have saved."""
    saved = current(run.spark, run.root, "offers")
    return 0 if saved is None else max_id(saved, "offer_id")


def expiry_offers(t: Tables, run: Run, pick: int = bundles.DEFAULT_PICK,
                  markup_pct: float = bundles.DEFAULT_MARKUP) -> DataFrame:
    """A priced clearance bundle for every pending alert that has candidates and no bundle yet."""
    pending = t.not_in(bundles.pending_only(t.alerts), "offered_alerts", ["alert_id"])
    candidates = bundles.bundle_candidates(pending, t.lots, t.products, t.category_rules)
    priced = bundles.price_bundles(candidates, pending, t.lots, t.products, markup_pct, pick)
    offers = run.write("bundles", assign_ids(priced, ["alert_id"], "offer_id", last_offer_id(run)).select(
        "alert_id", "offer_id", "name", "bundle_price", "markup_pct", "items"))
    run.add("offered_alerts", offers.select("alert_id"))
    run.add("offers", bundles.offer_headers(offers))
    run.add("offer_items", offers.select("offer_id", F.posexplode("items").alias("item_pos", "item")).select(
        "offer_id", (F.col("item_pos") + 1).alias("item_pos"), "item.product_id", "item.quantity"))
    run.commit()
    return offers


def save_offers(t: Tables, run: Run) -> DataFrame:
    """Load offer documents, quarantine rejects, save offers and items. A document is saved once; returns the new offers."""
    documents = run.write("documents", offers_json.ingest_offers(t.inbox_lines))
    run.write("quarantine", documents.filter(F.col("reject_reason").isNotNull()).select(
        "path", "line_no", "reject_reason"))
    fresh = t.not_in(documents, "saved_documents", ["path", "line_no"])
    offers = run.write("numbered", bundles.number_offers(fresh, last_offer_id(run)))
    run.add("saved_documents", offers.select("path", "line_no"))
    run.add("offers", bundles.offer_headers(offers))
    run.add("offer_items", bundles.offer_item_rows(offers).select("offer_id", "item_pos", "product_id", "quantity"))
    run.commit()
    return offers


def offer_document_load(t: Tables, run: Run) -> DataFrame:
    """The offers of :func:`save_offers` with their items."""
    return save_offers(t, run).select("path", "line_no", "offer_id", "name", "bundle_price", "markup_pct", "items")


def replace_history_day(t: Tables, run: Run, costs: DataFrame, as_of: dt.date, origin: str) -> DataFrame:
    """Record ``costs`` in the price history of ``as_of``; only that day is written. Returns the whole history."""
    before = t.price_history
    day = F.col("as_of") == F.lit(as_of)
    new = costing.history_rows(costs, as_of, origin)
    write_history_day(t.spark, run.root, costing.replace_history(before.filter(day), new))
    written = t.spark.read.schema(before.schema).parquet(os.path.join(run.root, "price_history")).filter(day)
    return before.filter(~day).unionByName(written)


def cost_history_load(t: Tables, run: Run, as_of: dt.date, origin: str = costing.WEB_ORIGIN) -> DataFrame:
    """Load cost history files into the price history, replacing same-day rows of the origin.

    When a product appears on several lines, the last by (path, line_no) wins.
    """
    parsed = run.write("parsed", fixed_width.ingest_cost_history(t.inbox_lines))
    run.write("quarantine", parsed.filter(F.col("reject_reason").isNotNull()))
    order = F.struct("path", "line_no")
    latest = (parsed.filter(F.col("reject_reason").isNull()).groupBy("product_id")
              .agg(F.max_by("avg_cost", order).alias("avg_cost"), F.max_by("markup_pct", order).alias("markup_pct")))
    history = replace_history_day(t, run, latest, as_of, origin)
    run.commit()
    return history


def staff_onboarding(t: Tables, run: Run) -> DataFrame:
    """Split sign-ups into persons and users; publish the employee roster."""
    decisions = run.write("decisions", staff.load_staff(t.staff_signups))
    run.write("quarantine", decisions.filter(~F.col("accepted")))
    records = run.write("records", staff.staff_records(t.staff_signups, decisions))
    run.write("persons", staff.persons(records))
    run.write("users", staff.users(records))
    roster = staff.staff_roster(records).select("person_id", "signup_id", "name", "phone", "status")
    run.commit()
    return roster


def supplier_onboarding(t: Tables, run: Run) -> DataFrame:
    """Accept suppliers with a new tax number; publish the directory."""
    decisions = run.write("decisions", catalog.load_suppliers(t.suppliers))
    run.write("quarantine", decisions.filter(~F.col("accepted")))
    accepted = run.write("directory", catalog.onboarded_suppliers(t.suppliers, decisions))
    run.commit()
    return accepted.orderBy("name", "supplier_id")


def consolidate_suppliers(t: Tables, run: Run) -> DataFrame:
    """Merge suppliers that share a tax number and point their lots and purchases at the survivor."""
    survivors = run.write("survivors", tracing.surviving_ids(t.suppliers))
    merged = run.write("merged", tracing.merged_suppliers(t.suppliers, survivors))
    run.write("suppliers", merged.select(t.suppliers.columns))
    for name, rows in (("lots", t.lots), ("purchases", t.purchases)):
        moved = run.write(name, tracing.point_at_survivors(rows, survivors))
        counts = moved.groupBy("supplier_id").agg(F.count(F.lit(1)).alias(name))
        merged = merged.join(counts, "supplier_id", "left").na.fill(0, [name])
    run.commit()
    return merged.select("supplier_id", "name", "phone", "records", "lots", "purchases")


def sales_feed_margins(t: Tables, run: Run) -> DataFrame:
    """Parse feed files, quarantine bad lines, write the margin report per input file."""
    feed = run.write("feed", fixed_width.ingest_sales_feed(t.inbox_lines))
    run.write("quarantine", feed.filter(F.col("reject_reason").isNotNull()).select("path", "line_no", "raw",
                                                                                   "reject_reason"))
    margins = costing.sales_margins(feed)
    report = fixed_width.margin_report(feed, margins)
    run.write("report_rejects", report.filter(F.col("reject_reason").isNotNull()))
    fixed_width.write_report_per_file(report, run.path("report"))
    run.commit()
    valid = feed.filter(F.col("reject_reason").isNull())
    return valid.join(margins, ["path", "line_no"]).select(
        "path", "line_no", "code", "lot_code", "expiry", "cost", "price", "quantity", "total_cost",
        "margin_pct")


# Reference SQL (DuckDB) over the raw tables, used by the tests.

COST_HISTORY_LOAD_SQL = f"""
WITH p AS ({fixed_width.INGEST_COST_HISTORY_SQL}),
n AS (SELECT product_id, {{as_of}} AS as_of, arg_max(avg_cost, path || lpad(CAST(line_no AS VARCHAR), 10, '0'))
                                     AS avg_cost,
             arg_max(markup_pct, path || lpad(CAST(line_no AS VARCHAR), 10, '0')) AS markup_pct,
             'BATCH COBOL' AS origin
      FROM p WHERE reject_reason IS NULL GROUP BY product_id)
SELECT h.product_id, h.as_of, h.avg_cost, h.markup_pct, rtrim(h.origin) AS origin FROM price_history h
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.product_id = h.product_id AND n.as_of = h.as_of
                                    AND n.origin = rtrim(h.origin))
UNION ALL SELECT * FROM n
"""

SALES_FEED_MARGINS_SQL = f"""
SELECT f.path, f.line_no, f.code, f.lot_code, f.expiry, f.cost, f.price, f.quantity, m.total_cost,
       m.margin_pct
FROM ({fixed_width.INGEST_SALES_FEED_SQL}) f JOIN ({fixed_width.SALES_MARGINS_SQL}) m
  ON m.path = f.path AND m.line_no = f.line_no
"""
