"""Closing the day: product changes before carts, everything published at once."""

import os

from dispensary.plans import daily_close, revenue_reports
from dispensary.sources.snapshot import VersionedTables
from dispensary.sources.tables import load_tables
from tests.conftest import data_dir


def test_close_publishes_one_version(spark, scratch):
    raw, root = data_dir("sf0.001"), os.path.join(scratch, "close")
    result = {r.store_id: r for r in daily_close.nightly_close(spark, raw, out=root).collect()}
    before, after = load_tables(spark, raw), load_tables(spark, root)
    assert VersionedTables(spark, root).latest_version() == 1
    assert sum(r.carts_accepted for r in result.values()) == after.invoices.count() - before.invoices.count() > 0
    assert sum(r.carts_accepted + r.carts_rejected for r in result.values()) == \
        before.checkout_requests.select("request_id").distinct().count()
    figures = {r.store_id: r for r in revenue_reports.dashboard_kpis(spark, root).collect()}
    assert all(result[s].net_profit == r.net_profit for s, r in figures.items())
    added = after.medicines.join(before.medicines, "medicine_id", "left_anti").select("medicine_id")
    assert added.count() > 0
    assert added.join(before.invoice_items, "medicine_id").isEmpty()

    again = daily_close.nightly_close(spark, root, out=root).collect()
    assert sum(r.carts_accepted + r.carts_rejected for r in again) == 0
    assert VersionedTables(spark, root).latest_version() == 2
    closed = load_tables(spark, root)
    assert closed.invoices.count() == after.invoices.count()
    assert closed.notifications.count() == after.notifications.count()
