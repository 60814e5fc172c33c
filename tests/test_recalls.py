"""A recall over a few made-up products, sales and customers."""

import datetime as dt
import os

from dispensary.plans import maintenance_jobs
from dispensary.schemas import TABLE_SCHEMAS
from dispensary.sources.snapshot import VersionedTables

DAY = dt.date(2024, 5, 1)


def test_recall_takes_products_off_sale_and_lists_buyers(spark, scratch):
    def product(key, name, batch, store):
        return (key, name, None, None, 7, None, None, None, None, None, batch, store)

    def line(key, product_id, customer, quantity, days=0):
        return (key, product_id, customer, quantity, DAY + dt.timedelta(days), None, None, 9)

    tables = {
        "medicines": [product(1, "Élan ", "b-1", 1), product(2, " élan", "B-1 ", 2), product(3, "Elan", "B-1", 1),
                      product(4, "Élan", "B-2", 1), product(5, "Élan", None, 1), product(6, "Élan", "B-1", 3)],
        "invoice_items": [line(1, 1, 10, 2), line(1, 1, 10, 2), line(2, 1, 10, 3, 4), line(3, 1, None, 1), line(4, 1, 99, 5, 2),
                          line(5, 2, 11, None), line(6, 4, 10, 8)],
        "customers": [(10, "Asha", "555", None, 1), (11, None, None, None, 2)]}
    root = os.path.join(scratch, "store")
    store = VersionedTables(spark, root)
    store.publish(rewritten={name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in tables.items()})
    notices = spark.createDataFrame([("élan", "B-1"), ("ÉLAN", "b-1"), ("Élan", " "), (None, "B-2")], "medicine_name string, batch_number string")
    found = maintenance_jobs.recall_batches(spark, root, notices, out=root)
    assert {tuple(r) for r in found.collect()} == {
        (1, 10, 1, "Asha", "555", 5, DAY + dt.timedelta(4)), (1, None, 1, None, None, 6, DAY + dt.timedelta(2)),
        (2, 11, 2, None, None, 0, DAY)}
    assert {r.medicine_id: r.stock for r in store.read("medicines").collect()} == {1: 0, 2: 0, 3: 7, 4: 7, 5: 7, 6: 0}
