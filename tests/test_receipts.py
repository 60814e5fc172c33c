"""Printable receipts: odd rows, and how often sale lines are moved for them."""

import datetime as dt
from decimal import Decimal

from dispensary.operators import customers
from dispensary.schemas import TABLE_SCHEMAS


def receipts(spark):
    """Receipts of a few rows made up for the test; line 2 was delivered twice, product 1 and invoice 1 are registered twice."""
    def table(name, rows):
        schema = TABLE_SCHEMAS[name]
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)

    invoice = {"invoice_id": 1, "customer_id": 1, "sale_date": dt.datetime(2024, 3, 1), "total_amount": Decimal("5.00")}
    line = {"sale_id": 2, "medicine_id": 2, "quantity": 3, "invoice_id": 1, "price_per_unit": Decimal("1.50")}
    headers = customers.invoice_headers(
        table("invoices", [invoice, invoice, invoice | {"invoice_id": 2}, invoice | {"invoice_id": 3, "customer_id": None}]),
        table("customers", [{"customer_id": 1, "customer_name": "Ann Example"}]))
    lines = customers.invoice_lines(
        headers, table("invoice_items", [line, line, line | {"sale_id": 1, "medicine_id": 1, "price_per_unit": None},
                                         line | {"sale_id": 3, "invoice_id": 3}, line | {"sale_id": 4, "invoice_id": None},
                                         line | {"sale_id": 5, "medicine_id": None}]),
        table("medicines", [{"medicine_id": 1, "medicine_name": "Alpha"}, {"medicine_id": 1, "medicine_name": "Alpha"},
                            {"medicine_id": 2, "medicine_name": "Beta"}]))
    return customers.invoice_receipts(headers, lines)


def test_repeated_and_incomplete_rows(spark):
    found = sorted((r.invoice_id, [tuple(i) for i in r["items"]]) for r in receipts(spark).collect())
    items = [("Alpha", 3, None, None)] * 2 + [("Beta", 3, Decimal("1.50"), Decimal("4.50"))]
    assert found == [(1, items), (1, items), (2, [])]


def test_copies_of_lines_are_dropped_where_their_invoice_is(spark):
    plan = receipts(spark)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(invoice_id" in plan
    assert "Exchange hashpartitioning(sale_id" not in plan
