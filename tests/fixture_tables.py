"""A tiny hand-made store chain whose rows sit on the reports' boundary cases.

All names, phones and amounts are made up for the tests. The reference date
is 2024-03-31, so the monthly cut-off is 2023-04-30 and +15, +30 and +90 days
are 2024-04-15, 2024-04-30 and 2024-06-29.
"""

import datetime as dt
from decimal import Decimal as D

from dispensary.schemas import TABLE_SCHEMAS

AS_OF = dt.date(2024, 3, 31)


def d(s):
    return dt.date.fromisoformat(s)


def ts(s):
    return dt.datetime.fromisoformat(s)


MEDICINES = [
    # medicine_id, name, category, price, stock, supplier_id, expiry, cost, barcode, minimum, batch, store
    (1, "Alpha", "Tablet", D("10.00"), 9, 1, d("2024-03-30"), D("6.00"), "A100", None, "B1", 1),
    (2, "Alpha", "Syrup", D("20.00"), 10, 1, d("2024-03-31"), D("12.00"), None, 10, "B2", 1),
    (3, "Beta", "Tablet", D("50.00"), 19, None, d("2024-04-15"), D("30.00"), "B300", 25, "B3", 1),
    (4, "Gamma", "Cream", D("100.00"), 20, 2, d("2024-04-30"), D("70.00"), None, 10, "B4", 1),
    (5, "Delta", None, D("5.00"), 0, 2, d("2024-04-16"), None, "D500", 10, "B5", 1),
    (6, "Omega", "Drops", D("8.00"), 50, 3, d("2024-06-29"), D("4.00"), None, 10, "B6", 1),
    (7, "Sigma", "Tablet", D("30.00"), 5, 4, None, D("20.00"), "S700", 10, "B7", 2),
]
SUPPLIERS = [
    (1, "Acme", "+1 555-0101", "Pune", 1),
    (2, "Acme", "555-0102", "Agra", 1),
    (3, "Birch", None, None, 1),
    (4, "Cedar", "555-0104", "Goa", 2),
]
CUSTOMERS = [
    (1, "Asha", "555-0201", "Pune", 1),
    (2, "Ravi", "", "", 1),
    (3, "Asha", "555-0203", "Goa", 2),
]
INVOICES = [
    (1, 1, ts("2023-04-29 23:59:59"), D("10.00"), "Cash", D("0.00"), 1),
    (2, 1, ts("2023-04-30 00:00:00"), D("36.00"), "UPI", D("0.00"), 1),
    (3, None, ts("2024-03-24 00:00:00"), D("100.00"), "Card", D("10.00"), 1),
    (4, 1, ts("2024-03-31 12:00:00"), D("0.00"), "Cash", D("150.00"), 1),
    (5, 3, ts("2024-03-23 09:00:00"), D("90.00"), "Cash", D("0.00"), 2),
]
ITEMS = [
    # sale_id, medicine_id, customer_id, quantity, sale_date, invoice_id, price_per_unit, store_id
    (1, 1, 1, 1, d("2023-04-29"), 1, D("10.00"), 1),
    (2, 2, 1, 2, d("2023-04-30"), 2, D("18.00"), 1),
    (3, 3, None, 2, d("2024-03-24"), 3, D("50.00"), 1),
    (4, 5, None, 2, d("2024-03-24"), 3, D("5.00"), 1),
    (5, 4, 1, 1, d("2024-03-31"), 4, D("100.00"), 1),
    (6, 7, 3, 3, d("2024-03-23"), 5, D("30.00"), 2),
    (7, 1, None, 4, d("2024-01-10"), None, None, 1),
]
PURCHASES = [
    (1, 1, 1, 10, d("2024-01-05"), D("60.00"), "Paid", 1),
    (2, 4, 2, 5, d("2024-01-06"), D("350.00"), "Pending", 1),
    (3, 2, 1, 3, d("2024-01-07"), D("0.00"), "Pending", 1),
    (4, 5, 2, 4, d("2024-01-08"), None, "Paid", 1),
    (5, 7, 4, 2, d("2024-01-09"), D("40.00"), "pending", 2),
]
STORES = [(1, "One", None, ts("2023-01-01 00:00:00"), True), (2, "Two", None, ts("2023-01-01 00:00:00"), True)]


def frames(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    return {
        "medicines": df("medicines", [(m[0], m[1], m[2], m[3], m[4], m[5], m[6], m[7], m[8], m[9], m[10], m[11])
                                      for m in MEDICINES]),
        "suppliers": df("suppliers", SUPPLIERS),
        "customers": df("customers", CUSTOMERS),
        "invoices": df("invoices", INVOICES),
        "invoice_items": df("invoice_items", ITEMS),
        "purchases": df("purchases", PURCHASES),
        "stores": df("stores", STORES),
    }
