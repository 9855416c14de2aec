"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the shop tables as ``<name>.parquet``. The business
date is read from the session setting ``lotwise.as_of`` (ISO date) and
defaults to :data:`DEFAULT_AS_OF`. Jobs that write files or tables put
them under the session's ``spark.checkpoint.dir`` (see
:func:`lotwise.session.run_folder`) unless ``lotwise.output.dir`` names
another folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.ids import max_id
from lotwise.operators import (bundles, catalog, costing, expiry, forecast, movements, purchasing, replenish, sales, scans,
                               staff, stock, tracing)
from lotwise.plans import batches, inbox, nightly, trading
from lotwise.session import run_folder
from lotwise.sources import fixed_width, offers_json
from lotwise.sources.runs import Run, current
from lotwise.sources.tables import Tables
from lotwise.streaming import checkout, ledger, scan_sessions, windows

DEFAULT_AS_OF = dt.date(2026, 3, 20)


def output_folder(spark: SparkSession, label: str, stable: bool = False) -> str:
    """Where a job writes: below ``lotwise.output.dir`` if set, else a new run folder.

    ``stable`` folders keep their name across runs (``<output.dir>/<label>``),
    for jobs whose runs are keyed and idempotent, such as the nightly close.
    """
    root = spark.conf.get("lotwise.output.dir", None)
    if root:
        return os.path.join(root, label if stable else f"{label}-{uuid.uuid4().hex[:12]}")
    return run_folder(spark, label)


def shop_folder(spark: SparkSession) -> str:
    """Where jobs change tables: ``lotwise.output.dir``, so that later jobs see it, else a new run folder."""
    return spark.conf.get("lotwise.output.dir", None) or run_folder(spark, "shop")


def new_run(spark: SparkSession, label: str) -> Run:
    return Run(spark, shop_folder(spark), label)


def dialect(spark: SparkSession) -> str:
    """Flat-file dialect of a run: ``lotwise.dialect`` or zero_comma."""
    return spark.conf.get("lotwise.dialect", None) or fixed_width.ZERO_COMMA


def business_date(spark: SparkSession) -> dt.date:
    """The as-of date of a run: ``lotwise.as_of`` or :data:`DEFAULT_AS_OF`."""
    value = spark.conf.get("lotwise.as_of", None)
    return dt.date.fromisoformat(value) if value else DEFAULT_AS_OF


# Stock -----------------------------------------------------------------------

def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).products


def cost_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.cost_inputs(t.lots, t.products)


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.stock_on_hand(t.products, t.lots)


def price_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.price_sheet(t.products, t.lots)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.product_summary(t.products, t.lots)


def lot_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.lot_detail(t.lots, t.suppliers)


def warehouse_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.warehouse_view(t.lots, t.products, business_date(spark))


def fefo_next_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.fefo_next_lot(t.products, t.lots)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.stock_valuation(t.lots, t.products)


def expired_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.expired_stock_value(t.lots, t.products, business_date(spark))


def supplier_expiry_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.supplier_expiry_losses(t.lots, t.suppliers, business_date(spark))


def expiry_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.expiry_days_quantiles(t.lots, t.products, business_date(spark))


def lot_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.lot_aging(t.lots, t.products, business_date(spark))


def supplier_lead_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.supplier_lead_quality(t.lots, t.suppliers, business_date(spark))


def shrinkage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stock.shrinkage_report(t.lots, t.products)


# Costing ---------------------------------------------------------------------

def weighted_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return costing.weighted_average_cost(t.lots, t.products)


def reprice_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    costs = costing.weighted_average_cost(t.lots, t.products)
    run = new_run(spark, "repricing")
    prices = run.write("prices", costing.reprice_products(t.products, costs))
    run.write("products", costing.repriced_catalog(t.products, prices))
    run.commit()
    return prices


def append_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    costs = costing.weighted_average_cost(t.lots, t.products)
    return batches.replace_history_day(t, new_run(spark, "history"), costs, business_date(spark), costing.WEB_ORIGIN)


def history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return costing.history_duplicates(Tables(spark, data_dir).price_history)


def complete_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return costing.complete_price_list(Tables(spark, data_dir).purchase_lines)


# Expiry ----------------------------------------------------------------------

def expiring_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry.expiring_lots(Tables(spark, data_dir).lots, business_date(spark))


def raise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    expiring = expiry.expiring_lots(t.lots, business_date(spark))
    run = new_run(spark, "alerts")
    new = run.write("new_alerts", expiry.raise_alerts(t.alerts, expiring, max_id(t.alerts, "alert_id")))
    run.add("alerts", new.select("alert_id", "lot_id", "status"))
    run.commit()
    return new


def alert_board(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return expiry.alert_board(t.alerts, t.lots, t.products, business_date(spark))


def pending_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return expiry.pending_alert_counts(t.alerts, t.lots, t.products)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return expiry.alert_summary(t.alerts, t.lots, business_date(spark))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return expiry.alert_feed(expiry.alert_board(t.alerts, t.lots, t.products, business_date(spark)))


# Sales -----------------------------------------------------------------------

def _allocations(t: Tables) -> DataFrame:
    return sales.allocate_sales(t.sale_requests, t.products, t.lots)


def allocate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _allocations(Tables(spark, data_dir))


def deplete_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the open sale requests; return every lot before and after."""
    t = Tables(spark, data_dir)
    return sales.deplete_lots(t.lots, batches.sell(t, new_run(spark, "sales")))


def post_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the open sale requests; return the headers of all sales so far."""
    run = new_run(spark, "sales")
    batches.sell(Tables(spark, data_dir), run)
    return current(spark, run.root, "sales")


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    allocations = sales.allocate_sales(t.sale_requests, t.products, t.lots, detail=True)
    return sales.daily_sales_report(allocations, t.sale_requests, t.products, t.lots)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.top_sellers(_allocations(t), t.products)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = Tables(spark, data_dir).sale_requests
    start = forecast.forecast_start(requests)
    if start is None:
        return spark.createDataFrame([], "product_id bigint, day date, forecast_units double")
    return forecast.demand_forecast(requests, start)


def markdown_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return replenish.markdown_candidates(t.lots, t.products, t.sale_requests, business_date(spark))


def reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the orders of the next two weeks and write one purchase order per supplier; return all lines.

    An order is a row of ``orders`` and its lines are those of ``lines`` with the same supplier.
    """
    t = Tables(spark, data_dir)
    folder = output_folder(spark, "purchase_orders")
    (replenish.reorder_plan(t.products, t.lots, t.suppliers, t.sale_requests, business_date(spark))
     .write.parquet(f"{folder}/lines"))
    lines = spark.read.schema("product_id bigint, supplier_id bigint, demand bigint, usable bigint, order_units bigint, "
                              "unit_cost decimal(10,2), order_cost decimal(22,2)").parquet(f"{folder}/lines")
    replenish.purchase_orders(lines).write.parquet(f"{folder}/orders")
    return lines


def _dated_allocations(t: Tables) -> DataFrame:
    return sales.allocate_sales(t.sale_requests, t.products, t.lots, detail=True)


def trace_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tracing.trace_lots(t.lots, _dated_allocations(t))


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return movements.inventory_turnover(t.lots, t.products, _allocations(t), t.sale_requests)


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return movements.stock_movements(t.lots, t.products, t.sale_requests)


def replacement_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return movements.replacement_margin(_dated_allocations(t), t.products, t.price_history)


def shelf_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return movements.shelf_refill(t.lots, t.products, t.sale_requests, business_date(spark))


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.slow_movers(t.products, t.lots, t.sale_requests, business_date(spark))


# Flat files ------------------------------------------------------------------

def _costs(t: Tables) -> DataFrame:
    return costing.weighted_average_cost(t.lots, t.products)


def export_cost_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cost extract of the in-stock lots; return its records."""
    t = Tables(spark, data_dir)
    records = fixed_width.cost_extract_records(stock.cost_inputs(t.lots, t.products), dialect(spark))
    folder = output_folder(spark, "cost_extract")
    fixed_width.write_records(records, folder, ["product_id", "lot_id"])
    fixed_width.cost_extract_rejects(stock.cost_inputs(t.lots, t.products)).write.parquet(f"{folder}_rejects")
    return records


def export_lot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expiring-lot list; return its records."""
    t = Tables(spark, data_dir)
    records = fixed_width.lot_id_records(expiry.expiring_lots(t.lots, business_date(spark)), dialect(spark))
    fixed_width.write_records(records, output_folder(spark, "lot_ids"), ["expiry_date", "lot_id"])
    return records


def export_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cost history record per costed product; return the records."""
    costs = _costs(Tables(spark, data_dir))
    records = fixed_width.cost_history_records(costs)
    folder = output_folder(spark, "cost_history")
    fixed_width.write_records(records, folder, ["product_id"])
    costs.filter("markup_pct IS NULL").withColumn("reject_reason", F.lit("no_markup")).write.parquet(
        f"{folder}_rejects")
    return records


def ingest_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_width.ingest_cost_history(Tables(spark, data_dir).inbox_lines)


def ingest_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_width.ingest_sales_feed(Tables(spark, data_dir).inbox_lines)


def sales_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = fixed_width.ingest_sales_feed(Tables(spark, data_dir).inbox_lines)
    return costing.sales_margins(feed).withColumn("margin_pct", F.col("margin_pct").try_cast("decimal(9,2)"))


def export_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the margin report, one file per feed file; return the written records."""
    feed = fixed_width.ingest_sales_feed(Tables(spark, data_dir).inbox_lines)
    report = fixed_width.margin_report(feed, costing.sales_margins(feed))
    folder = output_folder(spark, "margin_report")
    fixed_width.write_report_per_file(report, folder)
    report.filter("reject_reason IS NOT NULL").select("path", "line_no", "reject_reason").write.parquet(
        f"{folder}_rejects")
    return report.filter("record IS NOT NULL").select("path", "line_no", "record")


# Offers and bundles ------------------------------------------------------------

def ingest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers_json.ingest_offers(Tables(spark, data_dir).inbox_lines)


def _saved_offers(t: Tables) -> DataFrame:
    return bundles.number_offers(offers_json.ingest_offers(t.inbox_lines))


def save_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the accepted offer documents, write headers and items; return the items."""
    return bundles.offer_item_rows(batches.save_offers(Tables(spark, data_dir), new_run(spark, "offers")))


def offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles.offer_summary(_saved_offers(Tables(spark, data_dir)))


def offer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bundles.offer_detail(bundles.offer_item_rows(_saved_offers(t)), t.products)


def offer_review(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bundles.offer_review(offers_json.ingest_offers(t.inbox_lines), t.products, _costs(t),
                                stock.stock_on_hand(t.products, t.lots))


def bundle_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bundles.bundle_categories(t.alerts, t.lots, t.products, t.category_rules)


def bundle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bundles.bundle_candidates(t.alerts, t.lots, t.products, t.category_rules)


def price_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    candidates = bundles.bundle_candidates(t.alerts, t.lots, t.products, t.category_rules)
    return bundles.price_bundles(candidates, t.alerts, t.lots, t.products)


# Purchase intake ---------------------------------------------------------------

def normalize_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchasing.normalize_purchases(Tables(spark, data_dir).purchase_lines)


def _decisions(t: Tables) -> tuple[DataFrame, DataFrame]:
    normalized = purchasing.normalize_purchases(t.purchase_lines)
    return normalized, purchasing.validate_purchases(t.purchases, normalized, t.products)


def validate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decisions(Tables(spark, data_dir))[1]


def apply_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    run = new_run(spark, "purchase_prices")
    updated = run.write("products", purchasing.apply_purchase_prices(t.products, purchasing.accepted_lines(*_decisions(t))))
    run.commit()
    return updated


def receive_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lines = t.not_in(purchasing.accepted_lines(*_decisions(t)), "received_lines", ["purchase_id", "line_no"])
    run = new_run(spark, "receipt")
    received = batches.new_lots(t, run, lines, business_date(spark))
    run.commit()
    return received


# Catalog and suppliers ---------------------------------------------------------

def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.audit_catalog(Tables(spark, data_dir).products)


def search_term(spark: SparkSession, default: str = "salon") -> str:
    """Search text of a run: ``lotwise.search_term`` or the report's default."""
    return spark.conf.get("lotwise.search_term", None) or default


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    view = stock.warehouse_view(t.lots, t.products, business_date(spark))
    return catalog.search_report(view, search_term(spark))


def shop_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the product list, the price sheet and the expiry alerts at once."""
    t = Tables(spark, data_dir)
    return catalog.shop_search(stock.product_summary(t.products, t.lots), stock.price_sheet(t.products, t.lots),
                               expiry.alert_board(t.alerts, t.lots, t.products, business_date(spark)),
                               search_term(spark, "ñandú"))


def supplier_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.supplier_directory(Tables(spark, data_dir).suppliers)


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    decisions = catalog.load_suppliers(t.suppliers)
    run = new_run(spark, "suppliers")
    run.write("accepted_suppliers",
              t.suppliers.join(decisions.filter("accepted").select("supplier_id"), "supplier_id", "left_semi"))
    run.commit()
    return decisions


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that point at missing records."""
    t = Tables(spark, data_dir)
    names = {name for table, _, target, _ in tracing.REFERENCES for name in (table, target)}
    return tracing.audit_references({name: getattr(t, name) for name in names})


def consolidate_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge suppliers that share a tax number; write them, and lots and purchases with the surviving ids."""
    return batches.consolidate_suppliers(Tables(spark, data_dir), new_run(spark, "merged_suppliers"))


# Scans -----------------------------------------------------------------------

def _valid_reads(t: Tables) -> DataFrame:
    return scans.valid_reads(scans.clean_scans(t.scan_reads))


def clean_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.clean_scans(Tables(spark, data_dir).scan_reads)


def scan_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_consensus(_valid_reads(Tables(spark, data_dir)))


def accept_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.accept_scans(_valid_reads(Tables(spark, data_dir)))


def throttle_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.throttle_scans(Tables(spark, data_dir).scan_reads)


def distinct_codes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.distinct_codes_approx(_valid_reads(Tables(spark, data_dir)))


def _lookup(t: Tables, codes: DataFrame) -> DataFrame:
    return catalog.lookup_barcodes(
        codes, t.products, stock.stock_on_hand(t.products, t.lots),
        expiry.pending_alert_counts(t.alerts, t.lots, t.products), catalog.audit_catalog(t.products),
        stock.fefo_next_lot(t.products, t.lots))


def lookup_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _lookup(t, _valid_reads(t))


def last_product_id(t: Tables) -> int:
    """Highest id that a product has or that lots, requests or past prices refer to."""
    return max_id(t.products, "product_id", (t.lots, "product_id"), (t.sale_requests, "product_id"),
                  (t.price_history, "product_id"))


def register_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    run = new_run(spark, "barcodes")
    new = run.write("registered", catalog.register_barcodes(_valid_reads(t), t.products, last_product_id(t)))
    run.add("products", new.select(t.products.columns))
    run.commit()
    return new


# Staff -----------------------------------------------------------------------

def load_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    signups = Tables(spark, data_dir).staff_signups
    decisions = staff.load_staff(signups)
    records = staff.staff_records(signups, decisions)
    run = new_run(spark, "staff")
    run.write("persons", staff.persons(records))
    run.write("users", staff.users(records))
    run.commit()
    return decisions


def _staff_records(t: Tables) -> DataFrame:
    signups = t.staff_signups
    return staff.staff_records(signups, staff.load_staff(signups))


def staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.staff_roster(_staff_records(Tables(spark, data_dir)))


# Published batches ---------------------------------------------------------------

def nightly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly.nightly_close(Tables(spark, data_dir), shop_folder(spark),
                                 business_date(spark))


def nightly_close_cli(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly.nightly_close_cli(Tables(spark, data_dir), shop_folder(spark),
                                     business_date(spark))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = nightly.nightly_frames(Tables(spark, data_dir), business_date(spark))
    return nightly.control_totals(frames["costs"], frames["expiring"], frames["new_alerts"])


def trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading.trading_day(spark, data_dir, shop_folder(spark), business_date(spark))


def sales_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.sales_batch(Tables(spark, data_dir), new_run(spark, "sales_batch"))


def purchase_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.purchase_intake(Tables(spark, data_dir), new_run(spark, "purchase_intake"), business_date(spark))


def expiry_offer_builder(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.expiry_offers(Tables(spark, data_dir), new_run(spark, "expiry_offers"))


def inbox_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files that are new; return a control row for every file."""
    return inbox.inbox_load(Tables(spark, data_dir), shop_folder(spark), business_date(spark))


def offer_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.offer_document_load(Tables(spark, data_dir), new_run(spark, "offer_documents"))


def cost_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.cost_history_load(Tables(spark, data_dir), new_run(spark, "cost_history"), business_date(spark))


def staff_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.staff_onboarding(Tables(spark, data_dir), new_run(spark, "staff"))


def supplier_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.supplier_onboarding(Tables(spark, data_dir), new_run(spark, "suppliers"))


def sales_feed_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.sales_feed_margins(Tables(spark, data_dir), new_run(spark, "sales_feed"))


# Streams -----------------------------------------------------------------------

def _stream_folders(spark: SparkSession, label: str) -> tuple[str, str]:
    """Output and checkpoint of a stream; stable below ``lotwise.output.dir``, so that the next run resumes."""
    folder = output_folder(spark, label, stable=True)
    return f"{folder}/out", f"{folder}/checkpoint"


def hourly_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_folders(spark, "hourly_demand")
    return windows.run_window_counts(spark, f"{data_dir}/sale_requests.parquet", "sale_requests", windows.hourly_demand,
                                     3600, windows.HOURLY_SCHEMA, out, checkpoint)


def device_scan_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_folders(spark, "scan_quality")
    return windows.run_window_counts(spark, f"{data_dir}/scan_reads.parquet", "scan_reads", windows.device_quality,
                                     600, windows.QUALITY_SCHEMA, out, checkpoint)


def sales_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out, checkpoint = _stream_folders(spark, "sales_ledger")
    requests = windows.read_stream(spark, f"{data_dir}/sale_requests.parquet", "sale_requests")
    return ledger.run_sales_ledger(requests, t.products, t.lots, out, checkpoint)


def scan_checkout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out, checkpoint = _stream_folders(spark, "scan_checkout")
    facts = checkout.catalog_facts(lambda codes: _lookup(t, codes), t.products)
    return checkout.run_scan_checkout(spark, f"{data_dir}/scan_reads.parquet", facts, t.products, last_product_id(t), out,
                                      checkpoint)


def scan_consensus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_folders(spark, "scan_consensus")
    return scan_sessions.run_rule(spark, scan_sessions.CONSENSUS, f"{data_dir}/scan_reads.parquet", out, checkpoint)


def throttle_scans_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_folders(spark, "throttle")
    return scan_sessions.run_rule(spark, scan_sessions.THROTTLE, f"{data_dir}/scan_reads.parquet", out, checkpoint)
