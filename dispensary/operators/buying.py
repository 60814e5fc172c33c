"""Buying habits: what is bought together, and when a customer buys again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.expressions import as_of_date
from dispensary.functions.ranking import top_k_per_group
from dispensary.operators.expiry import DEFAULT_AS_OF

LEAST_PURCHASES = 3  # dates on which a customer bought a product before it has a rhythm


def companion_products(items: DataFrame, medicines: DataFrame, k: int = 3) -> DataFrame:
    """For every product name, the k others most often found on the same invoice.

    A basket is the set of names on an invoice. Baskets meet themselves on the
    invoice id, each pair of names once, and are counted before the shuffle;
    the counts are then read in both directions.
    """
    baskets = items.where(F.col("invoice_id").isNotNull()).select("invoice_id", "medicine_id") \
        .join(medicines.select("medicine_id", "medicine_name"), "medicine_id") \
        .select("invoice_id", "medicine_name").distinct()
    other = baskets.withColumnRenamed("medicine_name", "companion")
    pairs = baskets.join(other, "invoice_id").where(F.col("medicine_name") < F.col("companion")) \
        .groupBy("medicine_name", "companion").agg(F.count(F.lit(1)).alias("together"))
    both = pairs.unionByName(pairs.select(F.col("companion").alias("medicine_name"),
                                          F.col("medicine_name").alias("companion"), "together"))
    best = top_k_per_group(both, ["medicine_name"], [F.col("together").desc(), F.col("companion").asc()], k)
    held = baskets.groupBy("medicine_name").agg(F.count(F.lit(1)).alias("baskets"))
    return best.join(held, "medicine_name").select(
        "medicine_name", "rank", "companion", "together", (F.col("together") / F.col("baskets")).alias("share"))


def refill_reminders(items: DataFrame, customers: DataFrame, medicines: DataFrame, as_of=DEFAULT_AS_OF,
                     days: int = 7) -> DataFrame:
    """Customers whose regular medicine should run out in the ``days`` from ``as_of`` on.

    The rhythm is the mean number of whole days between the dates on which the
    customer bought the product; the next purchase is due that long after the
    last. Copies of a line fall on the same date and change nothing.
    """
    today = as_of_date(as_of)
    dates = items.where((F.col("quantity") > 0) & (F.col("sale_date") <= today) & F.col("customer_id").isNotNull()
                        & F.col("medicine_id").isNotNull()) \
        .select("customer_id", "medicine_id", "sale_date").distinct()
    habits = dates.groupBy("customer_id", "medicine_id").agg(
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_PURCHASES)
    cycle = F.floor(F.datediff("last_date", "first_date") / (F.col("n") - 1)).cast("int")
    due = habits.withColumn("cycle_days", cycle) \
        .withColumn("due_date", F.date_add("last_date", F.col("cycle_days"))) \
        .where((F.col("due_date") >= today) & (F.col("due_date") < F.date_add(today, days)))
    return due.join(customers.select("customer_id", "customer_name", "phone"), "customer_id") \
        .join(medicines.select("medicine_id", "medicine_name"), "medicine_id") \
        .select("customer_id", "medicine_id", "customer_name", "phone", "medicine_name", "last_date",
                "cycle_days", "due_date")
