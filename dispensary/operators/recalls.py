"""Recalls of faulty batches: which products to take off sale, and whom to warn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.functions.expressions import trimmed
from dispensary.functions.lines import distinct_items


def _plain(text: str) -> Column:
    return F.lower(trimmed(F.col(text)))


def recalled_products(medicines: DataFrame, notices: DataFrame) -> DataFrame:
    """The products of any store whose name and batch are those of a notice.

    White space at the ends and case do not count; a missing or blank name or
    batch matches nothing.
    """
    wanted = notices.select(_plain("medicine_name").alias("_name"), _plain("batch_number").alias("_batch")) \
        .where((F.col("_name") != "") & (F.col("_batch") != "")).distinct()
    return medicines.withColumn("_name", _plain("medicine_name")).withColumn("_batch", _plain("batch_number")) \
        .join(wanted, ["_name", "_batch"], "left_semi").select(*medicines.columns)


def buyers_to_warn(recalled: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Units and last purchase per recalled product and buyer.

    Past sales do not say which batch they came from, so all of them count. Sales to nobody known share
    one row per product. Lines are added up before customers are looked up.
    """
    lines = distinct_items(items, ["medicine_id", "customer_id", "quantity", "sale_date"]) \
        .join(recalled.select("medicine_id", F.col("store_id").alias("shop")), "medicine_id")
    units = F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")
    bought = lines.groupBy("medicine_id", "shop", F.col("customer_id").alias("buyer")).agg(units, F.max("sale_date").alias("sale_date"))
    known = bought.join(customers.select("customer_id", "customer_name", "phone"), F.col("buyer") == F.col("customer_id"), "left")
    return known.groupBy("medicine_id", "customer_id", F.col("shop").alias("store_id"), "customer_name", "phone") \
        .agg(F.sum("quantity").alias("units"), F.max("sale_date").alias("last_date"))
