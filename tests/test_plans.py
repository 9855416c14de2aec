"""Physical plans stay scalable: no cartesian products, no per-row Python."""

from __future__ import annotations

import pytest

from lotwise import jobs

BATCH_JOBS = [
    "cost_inputs", "stock_on_hand", "price_sheet", "product_summary", "lot_detail", "warehouse_view",
    "fefo_next_lot", "stock_valuation", "expired_stock_value", "supplier_expiry_losses", "lot_aging",
    "shrinkage_report", "supplier_lead_quality", "expiry_days_quantiles", "weighted_average_cost", "reprice_products",
    "append_price_history", "history_duplicates", "complete_price_list", "expiring_lots", "raise_alerts",
    "alert_board", "pending_alert_counts", "alert_summary", "alert_feed", "allocate_sales", "deplete_lots",
    "post_sales", "daily_sales_report", "top_sellers", "slow_movers", "demand_forecast", "ingest_cost_history",
    "ingest_sales_feed", "sales_margins", "ingest_offers", "offer_summary", "offer_detail", "bundle_categories",
    "bundle_candidates", "price_bundles", "normalize_purchases", "validate_purchases", "apply_purchase_prices",
    "receive_lots", "audit_catalog", "search_report", "supplier_directory", "load_suppliers", "clean_scans",
    "scan_consensus", "accept_scans", "throttle_scans", "distinct_codes_approx", "lookup_barcodes",
    "register_barcodes", "load_staff", "staff_roster", "control_totals",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_or_row_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bundle_top_k_is_limited_before_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in _plan(jobs.bundle_candidates(spark, small_dir))


def test_bundles_are_not_ranked_per_alert_product(spark, small_dir):
    windows = [line for line in _plan(jobs.bundle_candidates(spark, small_dir)).splitlines() if "Window" in line]
    assert windows and all("cat_key" in line for line in windows)


def test_code_sketches_are_not_shuffled(spark, small_dir):
    plan = _plan(jobs.distinct_codes_approx(spark, small_dir)).splitlines()
    sketched = [i for i, line in enumerate(plan) if "approx_count_distinct" in line]
    assert len(sketched) == 2
    assert not any("Exchange" in line for line in plan[sketched[0]:sketched[1]])


def test_only_scanner_folds_use_python(spark, small_dir):
    assert "MapInPandas" in _plan(jobs.accept_scans(spark, small_dir))
    assert "MapInPandas" not in _plan(jobs.allocate_sales(spark, small_dir))
