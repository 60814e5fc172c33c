"""Master-data batches, backfills and legacy extracts on rows the tests build (all made up)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dispensary.functions.tenancy import scope_to_store
from dispensary.operators import  maintenance, quality
from dispensary.schemas import TABLE_SCHEMAS
from tests.oracle import rows

TS = dt.datetime(2025, 1, 1)


def df(spark, name, data):
    return spark.createDataFrame(data, TABLE_SCHEMAS[name])


def test_scope_to_store(spark):
    d = df(spark, "suppliers", [(1, "A", None, None, 1), (2, "B", None, None, 2), (3, "C", None, None, None)])
    assert scope_to_store(d, 2).count() == 1
    assert scope_to_store(d).count() == 3
    assert scope_to_store(d, on_missing="none").count() == 0
    with pytest.raises(ValueError):
        scope_to_store(d, on_missing="some")


def test_guarded_delete_twice(spark):
    customers = df(spark, "customers", [(1, "A", None, None, 1), (2, "B", None, None, 1), (3, "C", None, None, 1)])
    invoices = df(spark, "invoices", [(10, 1, TS, D("1.00"), "Cash", D("0"), 1)])
    items = df(spark, "invoice_items", [(20, 5, 2, 1, None, None, None, 1)])
    ids = spark.createDataFrame([(1,), (2,), (3,), (-1,), (3,)], "customer_id long")
    out, remaining = maintenance.delete_customers(customers, invoices, items, ids)
    assert dict(rows(out)) == {1: "refused", 2: "refused", 3: "deleted", -1: "absent"}
    again, _ = maintenance.delete_customers(remaining, invoices, items, ids)
    assert dict(rows(again)) == {1: "refused", 2: "refused", 3: "absent", -1: "absent"}


def test_upsert_settings_latest_change_wins(spark):
    settings = df(spark, "store_settings", [(1, "One", "Addr", "1", "$", D("10.00"), TS, 1),
                                            (2, "Free", None, None, None, None, TS, None)])
    changes = spark.createDataFrame(
        [(1, TS, "One!", None, "555", "₹", D("12.00")), (1, TS + dt.timedelta(minutes=1), None, None, None, None, D("5.00")),
         (3, TS, "Three", "X", "9", "€", D("7.50"))],
        "store_id long, changed_at timestamp_ntz, store_name string, address string, phone string, "
        "currency_symbol string, tax_rate decimal(5,2)")
    got = {r.store_id: r for r in maintenance.upsert_settings(settings, changes).collect()}
    assert (got[1].id, got[1].store_name, got[1].tax_rate) == (1, None, D("5.00"))
    assert got[3].id == 3 and got[3].currency_symbol == "€"
    assert got[None].store_name == "Free"


def test_effective_settings_defaults_only_without_row(spark):
    stores = df(spark, "stores", [(1, "One", None, TS, True), (2, "Two", None, TS, True)])
    settings = df(spark, "store_settings", [(1, "Mine", None, None, None, None, TS, 1)])
    got = {r.store_id: r for r in maintenance.effective_settings(stores, settings).collect()}
    assert got[1].has_settings and got[1].tax_rate is None and got[1].currency_symbol is None
    assert not got[2].has_settings and got[2].tax_rate == D("18.00") and got[2].currency_symbol == "₹"


def test_attach_user_store_exact_match(spark):
    admins = df(spark, "admins", [(1, "ann", "Ann@Mail.test", "", 4), (2, "bob", None, "staff", None)])
    recs = spark.createDataFrame([("username", "ann"), ("email", "Ann@Mail.test"), ("email", "ANN@MAIL.TEST"),
                                  ("username", "bob"), ("username", "bob")], "kind string, key string")
    got = {(r.kind, r.key): (r.admin_id, r.store_id, r.role)
           for r in maintenance.attach_user_store(recs, admins).collect()}
    assert got == {("username", "ann"): (1, 4, "admin"), ("email", "Ann@Mail.test"): (1, 4, "admin"),
                   ("email", "ANN@MAIL.TEST"): (None, None, None), ("username", "bob"): (2, None, "staff")}


def test_insert_directory_entries(spark):
    suppliers, customers = df(spark, "suppliers", [(7, "Old", None, None, 1)]), df(spark, "customers", [])
    stores = df(spark, "stores", [(1, "One", None, None, True)])
    entries = spark.createDataFrame(
        [(1, "supplier", "Acme", "555", "Pune", 1), (2, "supplier", "Acme", "555", "Pune", None),
         (3, "supplier", "", None, None, 1), (4, "customer", "X" * 101, None, None, 1), (5, "customer", None, None, None, 1),
         (6, "courier", "C", None, None, 1), (7, "customer", "D", "5" * 16, None, 1), (8, "customer", "E", None, None, 9),
         (1, "supplier", "Acme", "555", "Pune", 1)],
        "entry_id long, kind string, name string, phone string, city string, store_id long")
    checked = maintenance.check_directory_entries(entries, stores)
    assert {r.entry_id: r.reason for r in checked.collect()} == {
        1: None, 2: None, 3: "missing_name", 4: "too_long_name", 5: None, 6: "unknown_kind", 7: "too_long_phone",
        8: "unknown_store"}
    new, ids = maintenance.insert_directory_entries(suppliers, checked, "supplier")
    assert sorted(r.supplier_id for r in new.collect()) == [8, 9]
    assert {r.entry_id for r in ids.collect()} == {1, 2}
    assert [r.customer_id for r in maintenance.insert_directory_entries(customers, checked, "customer")[0].collect()] == [1]


def test_backfill_store_both_branches(spark):
    tables = {name: df(spark, name, []) for name in quality.STORE_SCOPED + ["store_settings", "stores"]}
    tables["suppliers"] = df(spark, "suppliers", [(1, "A", None, None, None), (2, "B", None, None, 3)])
    tables["store_settings"] = df(spark, "store_settings", [(1, "S", None, None, None, None, TS, None)])
    changed, report = quality.backfill_store(tables, stores_empty=True)
    assert dict(rows(report))["suppliers"] == 1 and dict(rows(report))["store_settings"] == 1
    assert sorted(r.store_id for r in changed["suppliers"].collect()) == [1, 3]
    again_tables = dict(tables, **changed)
    _, again = quality.backfill_store(again_tables, stores_empty=False)
    assert all(n == 0 for _, n in rows(again))
    _, kept = quality.backfill_store(tables, stores_empty=False)
    assert dict(rows(kept))["suppliers"] == 0 and dict(rows(kept))["store_settings"] == 1


def test_conform_round_trip(spark):
    suppliers = spark.createDataFrame([(1, "A", "555", "Pune", "Raj", "a@x.test", 1)],
                                      "supplier_id long, supplier_name string, phone string, address string, "
                                      "contact_person string, email string, store_id long")
    got = quality.conform_table(suppliers, "suppliers")[0].collect()[0]
    assert tuple(got) == (1, "A", "555", "Pune", 1)
    sales = spark.createDataFrame([(5, 9, 2, TS, D("4.00"), "Cash", 1)],
                                  "sale_id long, medicine_id long, quantity int, sale_date timestamp_ntz, "
                                  "total_amount decimal(10,2), payment_mode string, store_id long")
    line = quality.conform_table(sales, "invoice_items")[0].collect()[0]
    assert (line.sale_id, line.sale_date, line.invoice_id, line.price_per_unit) == (5, TS.date(), None, None)
    kv = spark.createDataFrame(
        [(1, "store_name", "One", 1), (2, "tax_rate", "9", 1), (3, "tax_rate", "5.5", 1), (4, "phone", None, 2),
         (5, "tax_rate", "18%", 3), (6, "theme", "dark", 4)],
        "record_id long, setting_key string, setting_value string, store_id long")
    good, bad = quality.conform_table(quality.settings_from_key_values(kv), "store_settings")
    wide = {r.store_id: r for r in good.collect()}
    assert set(wide) == {1, 2} and wide[1].tax_rate == D("5.50") and wide[1].currency_symbol == "₹"
    assert wide[2].phone is None and wide[2].tax_rate == D("18.00") and {wide[1].id, wide[2].id} == {1, 2}
    assert [(r.key, r.columns) for r in bad.collect()] == [(3, ["tax_rate"])]


def test_payables_ageing_buckets(spark):
    from dispensary.operators import suppliers
    d = dt.date
    purchases = df(spark, "purchases", [
        (1, 1, 1, 1, d(2024, 12, 31), D("10.00"), "Pending", 1),   # 1 day old
        (2, 1, 1, 1, d(2024, 11, 1), None, "Pending", 1),          # 61 days, no cost
        (3, 1, 1, 1, d(2024, 9, 1), D("5.00"), "Pending", 1),      # over 90 days
        (4, 1, 1, 1, None, D("2.00"), "Pending", 1),               # undated
        (5, 1, 1, 1, d(2025, 2, 1), D("3.00"), "Pending", 1),      # dated after the reference day
        (6, 1, 1, 1, d(2024, 12, 31), D("99.00"), "pending", 1),   # not exactly 'Pending'
        (7, 1, None, 1, d(2024, 12, 31), D("99.00"), "Pending", 1),
    ])
    sup = df(spark, "suppliers", [(1, "Acme", None, None, 1)])
    row = suppliers.purchase_payables_aging(purchases, sup, dt.date(2025, 1, 1)).first()
    assert (row.pending_total, row.days_0_30, row.days_61_90, row.over_90, row.undated, row.future_dated) == \
        (D("20.00"), D("10.00"), D("0.00"), D("5.00"), D("2.00"), D("3.00"))
    assert row.supplier_name == "Acme" and row.oldest_purchase == d(2024, 9, 1)
