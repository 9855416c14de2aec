"""FEFO allocation against a one-unit-at-a-time loop, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from lotwise.operators import sales
from lotwise.schemas import TABLES

UTC = dt.timezone.utc


def _frames(spark, products, lots, requests):
    return (spark.createDataFrame(products, TABLES["products"]),
            spark.createDataFrame(lots, TABLES["lots"]),
            spark.createDataFrame(requests, TABLES["sale_requests"]))


def unit_loop(products, lots, requests):
    """Reference: give each requested unit the first FEFO lot that still has units."""
    price = {p[0]: p[4] for p in products}
    left = {}
    order = defaultdict(list)
    for lot in lots:
        lot_id, product_id, _, qty, cost, expiry = lot[:6]
        if qty > 0 and cost is not None and product_id in price:
            left[lot_id] = qty
            order[product_id].append((expiry is None, expiry or dt.date.max, lot_id))
    for key in order:
        order[key].sort()
    seen, out = set(), defaultdict(int)
    for req in sorted(requests, key=lambda r: (r[4], r[0])):
        request_id, product_id, _, qty, _ = req
        if request_id in seen:
            continue
        seen.add(request_id)
        for _ in range(max(qty, 0)):
            lot = None
            if price.get(product_id) is not None:
                lot = next((k[2] for k in order[product_id] if left[k[2]] > 0), None)
            if lot is not None:
                left[lot] -= 1
            out[(request_id, lot)] += 1
    return dict(out)


def test_worked_example(spark):
    t0 = dt.datetime(2026, 1, 10, 9, tzinfo=UTC)
    products = [(1, "779", "Cola", "DRINKS", Decimal("200.00"), Decimal("30.00"))]
    lots = [
        (10, 1, 1, 2, Decimal("100.00"), dt.date(2026, 1, 9), "SALON-G2", dt.date(2026, 1, 1), "en_stock"),
        (11, 1, 1, 3, Decimal("110.00"), dt.date(2026, 1, 25), "DEPOSITO-A1", dt.date(2026, 1, 1), "en_stock"),
        (12, 1, 1, 5, Decimal("120.00"), None, None, dt.date(2026, 1, 1), "en_stock"),
        (13, 1, 1, 0, Decimal("90.00"), dt.date(2026, 1, 1), "DEPOSITO-A0", dt.date(2026, 1, 1), "en_stock"),
    ]
    requests = [(1, 1, 7, 4, t0), (2, 1, 7, 7, t0 + dt.timedelta(seconds=1))]
    p, lo, r = _frames(spark, products, lots, requests)
    got = {(row.request_id, row.lot_id): row.units for row in sales.allocate_sales(r, p, lo).collect()}
    assert got == {(1, 10): 2, (1, 11): 2, (2, 11): 1, (2, 12): 5, (2, None): 1}


import pytest


@pytest.mark.parametrize("blocks", [None, (3, 4)])
def test_matches_unit_loop_on_random_shop(spark, blocks):
    rng = random.Random(7)
    base = dt.datetime(2026, 2, 1, tzinfo=UTC)
    products = [(i, f"b{i}", f"P{i}", "X", None if i == 4 else Decimal("1.50"), Decimal("10.00"))
                for i in range(1, 6)]
    lots = []
    for lot_id in range(1, 60):
        expiry = None if rng.random() < 0.2 else dt.date(2026, 3, 1) + dt.timedelta(days=rng.randint(0, 5))
        cost = None if rng.random() < 0.05 else Decimal("1.00")
        lots.append((lot_id, rng.randint(1, 7), 1, rng.randint(-2, 9), cost, expiry, None,
                     dt.date(2026, 1, 1), "en_stock"))
    requests = []
    for request_id in range(1, 200):
        ts = base + dt.timedelta(milliseconds=rng.choice([0, 5, 1000, 2500]) * request_id)
        requests.append((request_id, rng.randint(1, 7), 1, rng.randint(-1, 12), ts))
    requests += requests[:10]  # repeated deliveries of the same request
    p, lo, r = _frames(spark, products, lots, requests)
    kwargs = {} if blocks is None else {"position_block": blocks[0], "lot_id_block": blocks[1]}
    rows = sales.allocate_sales(r, p, lo, **kwargs).collect()
    got = {(row.request_id, row.lot_id): row.units for row in rows}
    assert len(got) == len(rows)
    assert got == unit_loop(products, lots, requests)
    taken = defaultdict(int)
    for (request_id, lot_id), units in got.items():
        if lot_id is not None:
            taken[lot_id] += units
    quantity = {lot[0]: lot[3] for lot in lots}
    assert all(taken[lot] <= quantity[lot] for lot in taken)


def test_shortfall_of_each_kind(spark):
    """Partly filled, sold out, without lots, without a price, unknown and missing products."""
    ts = dt.datetime(2026, 1, 5, 8)
    requests = spark.createDataFrame([(i, p, 1, 4, ts + dt.timedelta(hours=i)) for i, p in
                                      enumerate([1, 1, 1, 2, 3, 9, None])], TABLES["sale_requests"].simpleString())
    products = spark.createDataFrame([(1, Decimal(5)), (2, Decimal(6)), (3, None)],
                                     "product_id bigint, sale_price decimal(10,2)")
    lots = spark.createDataFrame(
        [(10, 1, 7, 6, Decimal(2), None), (30, 3, 7, 6, Decimal(2), None)],
        "lot_id bigint, product_id bigint, supplier_id bigint, quantity int, unit_cost decimal(10,2), expiry_date date")
    got = sales.allocate_sales(requests, products, lots, unique=True).collect()
    assert sorted((r.request_id, r.lot_id or 0, r.units) for r in got) == [
        (0, 10, 4), (1, 0, 2), (1, 10, 2), (2, 0, 4), (3, 0, 4), (4, 0, 4), (5, 0, 4), (6, 0, 4)]
