"""The product change feed against a sequential plain-Python model."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from dispensary.plans import maintenance_jobs
from dispensary.sources.snapshot import VersionedTables
from tests.changes_model import apply
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_equal_sequential_model(spark, folder, scratch):
    location = data_dir(folder)
    got = {r.change_id: (r.outcome, r.reason)
           for r in maintenance_jobs.apply_medicine_changes(spark, location, out=scratch).collect()}

    def read(name):
        return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()

    products = {r["medicine_id"]: (r["store_id"], r["barcode"]) for r in read("medicines")}
    referenced = {r["medicine_id"] for r in read("invoice_items")} | {r["medicine_id"] for r in read("purchases")}
    expected = apply(read("medicine_changes"), products, referenced)
    assert {k: (("applied", None) if v is None else ("rejected", v)) for k, v in expected.items()} == got

    store = VersionedTables(spark, scratch)
    medicines = store.read("medicines")
    assert medicines.select("medicine_id").distinct().count() == medicines.count()
    first = {}
    for r in read("medicine_changes"):
        first.setdefault(r["change_id"], r)
    applied_adds = [k for k, v in expected.items()
                    if v is None and (first[k]["action"] or "").strip().lower() == "add"]
    notes = store.read("notifications").where(F.col("message").endswith(" is now in the catalogue"))
    assert notes.count() == len(applied_adds)
    assert medicines.count() == len(products) + len(applied_adds) - sum(
        1 for k, v in expected.items() if v is None and (first[k]["action"] or "").strip().lower() == "delete")
    barcodes = medicines.where(F.col("barcode").isNotNull()).groupBy("barcode").count()
    before = pq.read_table(os.path.join(location, "medicines.parquet")).to_pandas()
    copied_before = int((before["barcode"].dropna().value_counts() > 1).sum())
    assert barcodes.where("count > 1").count() <= copied_before
