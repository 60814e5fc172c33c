"""Boundary cases of the reports on a hand-made chain (see fixture_tables)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dispensary.operators import customers, expiry, inventory, maintenance, quality, revenue, suppliers
from tests.fixture_tables import AS_OF, frames


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dashboard_kpis_store_one(t):
    row = revenue.dashboard_kpis(t["invoices"], t["invoice_items"], t["medicines"], store_id=1).first()
    assert (row.total_sales, row.total_medicines, row.net_profit, row.low_stock_count) == \
        (D("146.00"), 6, D("-38.00"), 3)


def test_kpis_add_up_to_all_stores(t):
    per = revenue.dashboard_kpis(t["invoices"], t["invoice_items"], t["medicines"])
    total = per.agg(F.sum("total_sales"), F.sum("net_profit"), F.sum("total_medicines")).first()
    assert tuple(total) == (D("236.00"), D("-8.00"), 7)


def test_monthly_revenue_profit_partial_first_month(t):
    df = revenue.monthly_revenue_profit(t["invoices"], t["invoice_items"], t["medicines"], AS_OF, store_id=1)
    got = sorted(_rows(df, "month", "revenue", "profit"))
    assert got == [("Apr-23", D("36.00"), D("12.00")), ("Mar-24", D("100.00"), D("-30.00"))]


def test_daily_sales_spans_eight_dates(t):
    df = revenue.daily_sales(t["invoices"], AS_OF, 7, store_id=1)
    assert sorted(_rows(df, "day", "amount")) == [(dt.date(2024, 3, 24), D("100.00")),
                                                   (dt.date(2024, 3, 31), D("0.00"))]


def test_top_products_merge_names_and_fall_back_to_list_price(t):
    df = revenue.top_products(t["invoice_items"], t["medicines"], store_id=1)
    got = sorted(_rows(df, "rank", "medicine_name", "quantity", "revenue"))
    assert got == [(1, "Alpha", 7, D("86.00")), (2, "Beta", 2, D("100.00")),
                   (3, "Delta", 2, D("10.00")), (4, "Gamma", 1, D("100.00"))]


def test_list_price_totals(t):
    row = revenue.list_price_totals(t["invoice_items"], t["medicines"]).first()
    assert (row.total_sales, row.total_profit) == (D("390.00"), D("136.00"))


def test_low_stock_alerts_order_and_unknown_supplier(t):
    df = inventory.low_stock_alerts(t["medicines"], t["suppliers"]).where("store_id = 1")
    got = sorted(_rows(df, "rank", "medicine_id", "supplier"))
    assert got == [(1, 5, "Acme"), (2, 1, "Acme"), (3, 3, "Unknown")]


def test_inventory_stats_and_tabs(t):
    row = inventory.inventory_stats(t["medicines"]).where("store_id = 1").first()
    assert (row.total, row.low, row.out, row.value) == (6, 4, 1, D("2344.00"))
    low = inventory.inventory_by_status(t["medicines"]).where("status = 'low' AND store_id = 1")
    assert sorted(r.medicine_id for r in low.collect()) == [1, 2, 3]


def test_expiry_alerts_status(t):
    df = expiry.expiry_alerts(t["medicines"], AS_OF).where("store_id = 1")
    got = {r.medicine_id: r.status for r in df.collect()}
    assert got == {1: "Expired", 2: "Expiring soon (15d)", 3: "Expiring soon (15d)",
                   5: "Expiring in 30d", 4: "Expiring in 30d"}
    assert [r.medicine_id for r in df.orderBy("rank").collect()] == [1, 2, 3, 5, 4]


def test_expiry_buckets_day_thirty_twice(t):
    df = expiry.expiry_buckets(t["medicines"], AS_OF)
    got = {}
    for r in df.collect():
        got.setdefault(r.bucket, set()).add(r.medicine_id)
    assert got == {"expired": {1}, "critical": {2, 3, 4}, "upcoming": {4, 6}}


def test_expiry_exposure(t):
    row = expiry.expiry_exposure(t["medicines"], AS_OF).where("store_id = 1").first()
    assert (row.expired_loss, row.critical_risk) == (D("54.00"), D("2090.00"))


def test_supplier_insights_case_sensitive_pending(t):
    df = suppliers.supplier_insights(t["suppliers"], t["purchases"])
    got = sorted(_rows(df, "store_id", "supplier_name", "total_orders", "total_purchase_value", "pending_amount"))
    assert got == [(1, "Acme", 4, D("410.00"), D("350.00")), (2, "Cedar", 1, D("40.00"), D("0.00"))]


def test_reorder_candidates_at_minimum(t):
    df = suppliers.reorder_candidates(t["medicines"]).where("supplier_id = 1")
    assert [r.medicine_id for r in df.orderBy("rank").collect()] == [1, 2]


def test_receipts_skip_anonymous_and_rebuild_subtotal(t):
    headers = customers.invoice_headers(t["invoices"], t["customers"])
    assert 3 not in {r.invoice_id for r in headers.collect()}
    lines = customers.invoice_lines(headers, t["invoice_items"], t["medicines"])
    receipt = customers.invoice_receipts(headers, lines).where("invoice_id = 4").first()
    assert receipt.subtotal == D("150.00")
    assert sum(i.total for i in receipt.items) == D("100.00")


def test_backfill_only_zero_costs(t):
    df = quality.backfill_purchase_costs(t["purchases"], t["medicines"])
    got = {r.purchase_id: (r.total_cost, r.backfilled) for r in df.collect()}
    assert got[3] == (D("36.00"), True)
    assert got[4] == (None, False)
    again = quality.backfill_purchase_costs(df.drop("backfilled"), t["medicines"])
    assert {r.purchase_id: r.total_cost for r in again.collect()} == {k: v[0] for k, v in got.items()}


def test_guarded_delete(t, spark):
    ids = spark.createDataFrame([(1,), (6,), (7,), (99,)], "medicine_id long")
    blockers = [t["invoice_items"], t["purchases"]]
    outcome, remaining = maintenance.guarded_delete(t["medicines"].where("store_id = 1"), "medicine_id",
                                                    ids, blockers)
    got = {r.medicine_id: r.outcome for r in outcome.collect()}
    assert got == {1: "refused", 6: "deleted", 7: "absent", 99: "absent"}
    assert sorted(r.medicine_id for r in remaining.collect()) == [1, 2, 3, 4, 5]
