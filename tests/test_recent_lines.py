"""Newest-lines reports limit the lines in every task; they must still equal the full computation."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from dispensary.functions.lines import distinct_items
from dispensary.functions.ranking import top_k, top_k_per_group
from dispensary.operators import revenue
from dispensary.schemas import TABLE_SCHEMAS
from tests.oracle import rows


def _brute(items, medicines, k, per_store):
    lines = distinct_items(items, ["medicine_id", "quantity", "sale_date", "store_id"]) \
        .join(medicines.select("medicine_id", "medicine_name", "price"), "medicine_id") \
        .withColumn("list_total", (F.col("quantity") * F.col("price")).cast("decimal(21,2)"))
    if per_store:
        order = [F.col("sale_date").desc_nulls_first(), F.col("sale_id").desc()]
        return top_k_per_group(lines, ["store_id"], order, k).select(
            "store_id", "rank", "sale_id", "medicine_name", "quantity", "sale_date",
            F.col("list_total").alias("total_price"))
    return revenue.activity_entries(top_k(lines, [F.col("sale_id").desc()], k))


def test_newest_lines_past_copies_and_unknown_products(spark):
    # Made-up lines: the newest 40 lines of store 1 and of the store-less group name
    # a product that does not exist; every tenth line is delivered twice.
    meds = [(1, "Alpha", None, D("2.00"), 5, None, None, None, None, None, None, 1),
            (2, "Beta", None, None, 5, None, None, None, None, None, None, 2)]
    medicines = spark.createDataFrame(meds, TABLE_SCHEMAS["medicines"])
    base = dt.date(2024, 1, 1)
    rows_in = []
    for i in range(1, 201):
        store = 1 if i % 3 else (2 if i % 2 else None)
        product = 99 if i > 160 and store != 2 else (1 if store != 2 else 2)
        day = None if i % 17 == 0 else base + dt.timedelta(days=i // 4)
        row = (i, product, None, i % 5, day, None, None, store)
        rows_in.append(row)
        if i % 10 == 0:
            rows_in.append(row)
    items = spark.createDataFrame(rows_in, TABLE_SCHEMAS["invoice_items"])
    assert rows(revenue.recent_sales(items, medicines, k=10)) == rows(_brute(items, medicines, 10, True))
    assert rows(revenue.live_activity(items, medicines, k=5)) == rows(_brute(items, medicines, 5, False))


def test_only_the_newest_lines_are_ranked(spark):
    # Made-up lines of 50 products in two stores, one a day.
    medicines = spark.range(50).select(F.col("id").alias("medicine_id"), F.lit("Alpha").alias("medicine_name"),
                                       F.lit(1).cast("decimal(10,2)").alias("price"))
    items = spark.range(20000).select(
        F.col("id").alias("sale_id"), (F.col("id") % 50).alias("medicine_id"), F.lit(1).alias("quantity"),
        F.date_add(F.lit(dt.date(1990, 1, 1)), (F.col("id") / 2).cast("int")).alias("sale_date"), (F.col("id") % 2).alias("store_id"))
    newest = revenue.lines_since(items, medicines, ["store_id"], F.col("sale_date"), 10)
    ranked = newest.groupBy("store_id").count().collect()
    assert sorted(r["count"] for r in ranked) == [10, 10]
