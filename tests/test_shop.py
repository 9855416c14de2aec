"""A small hand-worked shop: four products, six lots, one category rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from lotwise.operators import  costing, stock
from lotwise.plans import nightly
from lotwise.sources.runs import Run, current, price_history
from lotwise.schemas import TABLES

AS_OF = dt.date(2026, 1, 10)
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame([
        (1, "7790000000010", "Cola", "DRINKS", D("200.00"), D("30.00")),
        (2, "7790000000027", "Chips", "SNACKS", D("150.00"), D("25.50")),
        (3, "7790000000034", "Water", "DRINKS", D("80.00"), D("10.00")),
        (4, "123", "NUEVO_123", "SIN CATEGORIA", D("0.00"), D("0.00")),
    ], TABLES["products"])
    lots = spark.createDataFrame([
        (10, 1, 1, 2, D("100.00"), dt.date(2026, 1, 9), "SALON-G2", dt.date(2026, 1, 1), "en_stock"),
        (11, 1, 1, 3, D("110.00"), dt.date(2026, 1, 25), "DEPOSITO-A1", dt.date(2026, 1, 1), "en_stock"),
        (12, 1, 1, 5, D("120.00"), None, None, dt.date(2026, 1, 1), "en_stock"),
        (13, 1, 1, 0, D("90.00"), dt.date(2026, 1, 1), "DEPOSITO-A0", dt.date(2026, 1, 1), "en_stock"),
        (20, 2, 1, 1, D("1.00"), dt.date(2026, 1, 10), "SALON-G1", dt.date(2026, 1, 1), "baja"),
        (21, 2, 1, 1, D("1.01"), dt.date(2026, 2, 9), "SALON-G1", dt.date(2026, 1, 1), "en_stock"),
    ], TABLES["lots"])
    alerts = spark.createDataFrame([(1, 10, "pendiente"), (2, 11, "pendiente"), (3, 20, "pendiente"),
                                    (4, 21, "pendiente")], TABLES["alerts"])
    rules = spark.createDataFrame([("DRINKS", "SNACKS")], TABLES["category_rules"])
    return products, lots, alerts, rules


def test_costing_and_repricing(shop):
    products, lots, _, _ = shop
    costs = {r.product_id: (r.avg_cost, r.total_quantity)
             for r in costing.weighted_average_cost(lots, products).collect()}
    assert costs == {1: (D("113.00"), 10), 2: (D("1.01"), 2)}
    prices = {r.product_id: r.new_price for r in costing.reprice_products(
        products, costing.weighted_average_cost(lots, products)).collect()}
    assert prices == {1: D("146.90"), 2: D("1.27"), 3: D("80.00"), 4: D("0.00")}


def test_exact_average_does_not_round_twice(spark):
    lots = spark.createDataFrame([(1, 10001, D("1.00")), (1, 10000, D("1.01"))],
                                 "product_id bigint, quantity int, unit_cost decimal(10,2)")
    products = spark.createDataFrame([(1, D("0"))], "product_id bigint, markup_pct decimal(5,2)")
    assert costing.weighted_average_cost(lots, products).first().avg_cost == D("1.00")


def test_markup_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, D("1.00"), D("30.00"))], "product_id bigint, sale_price decimal(10,2), "
                                                              "markup_pct decimal(5,2)")
    costs = spark.createDataFrame([(1, D("0.35"))], "product_id bigint, avg_cost decimal(10,2)")
    assert costing.reprice_products(df, costs).first().new_price == D("0.46")


def test_stock_reports(shop):
    products, lots, _, _ = shop
    sheet = {r.product_id: r for r in stock.price_sheet(products, lots).collect()}
    p1 = sheet[1]
    assert (p1.stock, p1.lots_in_stock, p1.next_expiry, p1.first_location, p1.fefo_location) == (
        10, 3, dt.date(2026, 1, 9), "DEPOSITO-A1", "SALON-G2")
    assert (sheet[3].stock, sheet[3].avg_cost) == (0, None)
    summary = {r.product_id: r for r in stock.product_summary(products, lots).collect()}
    assert summary[1].total_lots == 4 and summary[3].stock is None
    on_hand = {r.product_id: r.stock for r in stock.stock_on_hand(products, lots).collect()}
    assert on_hand[3] == 0 and on_hand[1] == 10


def test_warehouse_order(shop):
    products, lots, _, _ = shop
    view = [(r.lot_id, r.state) for r in stock.warehouse_view(lots, products, AS_OF).collect()]
    assert view == [(11, "PROXIMO"), (20, "PROXIMO"), (21, "OK"), (10, "VENCIDO"), (12, "SIN_FECHA")]


def test_nightly_close_rerun_changes_nothing(spark, shop, scratch_dir):
    products, lots, alerts, _ = shop

    class Snapshot:
        pass

    t = Snapshot()
    t.spark, t.products, t.lots, t.alerts = spark, products, lots, alerts
    t.price_history = spark.createDataFrame([(1, AS_OF, D("1.00"), D("1.00"), "BATCH COBOL"),
                                             (1, AS_OF, D("1.00"), D("1.00"), "BATCH COBOL")],
                                            TABLES["price_history"])
    first = sorted(nightly.nightly_close(t, scratch_dir, AS_OF).collect())
    run = Run.finished(spark, scratch_dir, f"close-BATCH_COBOL-{AS_OF.isoformat()}")
    history = price_history(spark, scratch_dir, t.price_history).filter("product_id = 1").collect()
    assert [(r.avg_cost) for r in history] == [D("113.00")]
    new_alerts = run.read("new_alerts").collect()
    assert {r.lot_id for r in new_alerts} == set()
    assert sorted(nightly.nightly_close(t, scratch_dir, AS_OF).collect()) == first


def test_complete_price_list_rules(spark):
    schema = TABLES["purchase_lines"]
    rows = [(1, i, "1", "", "", cost, price, markup, "unidad", "1", "", "", "", "", "no", "")
            for i, (cost, price, markup) in enumerate([("100", "", "30"), ("12,50", "15", ""), ("$ 40", "5", "10"),
                                                       ("12a", "", ""), ("1.234,50", "", "10"), (None, "3", "-5")])]
    got = [(r.unit_cost, r.markup_pct, r.sale_price) for r in
           costing.complete_price_list(spark.createDataFrame(rows, schema)).orderBy("line_no").collect()]
    assert got == [(D("100.00"), D("30.00"), D("130.00")), (D("12.50"), D("20.00"), D("15.00")),
                   (D("0.00"), D("10.00"), D("5.00")), (D("12.00"), D("0.00"), D("0.00")),
                   (D("1.23"), D("10.00"), D("1.36")), (D("0.00"), D("-5.00"), D("3.00"))]


def _snapshot(spark, shop, history_rows=()):
    products, lots, alerts, _ = shop

    class Snapshot:
        pass

    t = Snapshot()
    t.spark, t.products, t.lots, t.alerts = spark, products, lots, alerts
    t.price_history = spark.createDataFrame(list(history_rows), TABLES["price_history"])
    return t


def test_command_line_close_keeps_prices_and_alerts_in_stock_lots_only(spark, shop, scratch_dir):
    products, lots, _, _ = shop
    no_alerts = spark.createDataFrame([], TABLES["alerts"])
    t = _snapshot(spark, (products, lots, no_alerts, None))
    rows = {r.product_id: r for r in nightly.nightly_close_cli(t, scratch_dir, AS_OF).collect()}
    assert {p: (r.avg_cost, r.origin) for p, r in rows.items()} == {1: (D("113.00"), "COBOL_BATCH"),
                                                                   2: (D("1.01"), "COBOL_BATCH")}
    run = Run.finished(spark, scratch_dir, f"close-COBOL_BATCH-{AS_OF.isoformat()}")
    assert {r.lot_id for r in run.read("new_alerts").collect()} == {10, 11}
    assert current(spark, scratch_dir, "products", products) is products  # prices stay as they are
    totals = run.read("control_totals").first()
    assert (totals.cost_records, totals.expiring_records, totals.new_alerts) == (2, 2, 2)


def test_control_totals_on_empty_input(spark):
    empty = spark.createDataFrame([], "x int")
    assert tuple(nightly.control_totals(empty, empty, empty).first()) == (0, 0, 0)


def test_per_unit_sale_lines(spark):
    allocations = spark.createDataFrame(
        [(1, 7, 10, 3, D("2.00"), D("1.25")), (2, 7, None, 4, D("2.00"), None)],
        "request_id bigint, product_id bigint, lot_id bigint, units int, sale_price decimal(10,2), "
        "unit_cost decimal(10,2)")
    from lotwise.operators import sales
    lines = sales.sale_lines(allocations, per_unit=True).collect()
    assert [(r.sale_id, r.lot_id, r.quantity, r.total_cost) for r in lines] == [(1, 10, 1, D("1.25"))] * 3
    grouped = sales.sale_lines(allocations).collect()
    assert [(r.quantity, r.total_cost) for r in grouped] == [(3, D("3.75"))]
