"""Laws for the queries whose results are open (new ids) or approximate."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lotwise import jobs
from lotwise.operators import  stock
from lotwise.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return Tables(spark, f"{data_root}/{request.param}")


def test_receive_lots_ids_are_new(spark, tables):
    received = jobs.receive_lots(spark, tables.source).collect()
    existing = {r.lot_id for r in tables.lots.select("lot_id").collect()}
    ids = [r.lot_id for r in received]
    assert len(set(ids)) == len(ids) and not (set(ids) & existing)
    accepted = {r.purchase_id for r in jobs.validate_purchases(spark, tables.source).collect() if r.accepted}
    assert {r.purchase_id for r in received} <= accepted
    assert all(r.status == "en_stock" and r.received_date == jobs.business_date(spark) for r in received)


def test_offers_are_numbered_once(spark, tables):
    loaded = jobs.offer_document_load(spark, tables.source).collect()
    ids = [r.offer_id for r in loaded]
    assert len(set(ids)) == len(ids)
    summary = {r.offer_id: r for r in jobs.offer_summary(spark, tables.source).collect()}
    for r in loaded:
        assert summary[r.offer_id].item_count == len(r.items)
        assert summary[r.offer_id].total_units == sum(i.quantity for i in r.items)
    items = jobs.save_offers(spark, tables.source).collect()
    assert sum(len(r.items) for r in loaded) == len(items)


def test_expiry_offers_cover_pending_alerts(spark, tables):
    built = jobs.expiry_offer_builder(spark, tables.source).collect()
    pending = {r.alert_id for r in tables.alerts.filter("status = 'pendiente'").collect()}
    assert {r.alert_id for r in built} <= pending
    assert len({r.offer_id for r in built}) == len(built)
    assert all(2 <= len(r.items) <= 3 for r in built)


def greedy_staff(rows):
    """Reference: take sign-ups in (signed_at, signup_id) order and apply the rules one by one."""
    users, emails, out = set(), set(), {}
    for r in sorted(rows, key=lambda r: (r.signed_at, r.signup_id)):
        phone = (r.phone or "").strip()
        digits = phone[1:] if phone[:1] in "+-" else phone
        if phone and not (digits.isascii() and digits.isdigit()):
            out[r.signup_id] = "bad_phone"
        elif r.username.strip() in users:
            out[r.signup_id] = "duplicate_username"
        elif r.email.strip().lower() in emails:
            out[r.signup_id] = "duplicate_email"
        else:
            out[r.signup_id] = None
            users.add(r.username.strip())
            emails.add(r.email.strip().lower())
    return out


def test_expiry_quantiles_within_rank_error(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    as_of = jobs.business_date(spark)
    got = {r.category: r for r in stock.expiry_days_quantiles(t.lots, t.products, as_of).collect()}
    dated = (t.lots.filter("quantity > 0 AND expiry_date IS NOT NULL").join(t.products, "product_id")
             .select(stock.category_key(F.col("category")).alias("category"),
                     F.datediff("expiry_date", F.lit(as_of)).alias("d")).collect())
    values: dict = {}
    for r in dated:
        values.setdefault(r.category, []).append(r.d)
    assert set(values) == set(got)
    for category, ds in values.items():
        ds.sort()
        n = len(ds)
        assert got[category].lots == n
        for q, field in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = getattr(got[category], field)
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            target = math.ceil(q * n)
            assert ranks and min(abs(rank - target) for rank in ranks) <= math.ceil(0.01 * n)
