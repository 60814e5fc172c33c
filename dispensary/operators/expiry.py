"""Expiry risk of the product catalogue.

All windows are relative to an ``as_of`` date passed in, never the clock. A
NULL expiry date matches no window. Buckets share their end points, so a
product 30 days from expiry is both ``critical`` and ``upcoming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.expressions import as_of_date, money_sum, total_money, ymd
from dispensary.functions.lines import distinct_items
from dispensary.functions.ranking import top_k, top_k_per_group

DEFAULT_AS_OF = dt.date(2025, 1, 1)
ALERT_DAYS = 30
SOON_DAYS = 15
UPCOMING_DAYS = 90


def _due(medicines: DataFrame, as_of) -> DataFrame:
    return medicines.where(F.col("expiry_date") <= F.date_add(as_of_date(as_of), ALERT_DAYS))


def expiry_status(expiry, as_of) -> "F.Column":
    today = as_of_date(as_of)
    return (F.when(expiry < today, F.lit("Expired"))
            .when(expiry <= F.date_add(today, SOON_DAYS), F.lit("Expiring soon (15d)"))
            .otherwise(F.lit("Expiring in 30d")))


def expiry_alerts(medicines: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Per store, the k earliest products expired or expiring within 30 days, any stock level."""
    due = _due(medicines, as_of).select("store_id", "medicine_id", "medicine_name", "batch_number",
                                        "expiry_date", "stock")
    ranked = top_k_per_group(due, ["store_id"],
                             [F.col("expiry_date").asc(), F.col("medicine_id").asc()], k)
    return ranked.select("store_id", "rank", "medicine_id", "medicine_name", "batch_number",
                         ymd(F.col("expiry_date")).alias("expiry_date"), "stock",
                         expiry_status(F.col("expiry_date"), as_of).alias("status"))


def expiring_list(medicines: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Across stores, the k earliest expiries up to 30 days ahead (expired included)."""
    due = _due(medicines, as_of).select("medicine_id", F.col("medicine_name").alias("medicine"),
                                        F.col("expiry_date").alias("expiry"))
    head = top_k(due, [F.col("expiry").asc(), F.col("medicine_id").asc()], k)
    return head.select("rank", "medicine_id", "medicine", "expiry")


def expiry_buckets(medicines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """In-stock products tagged expired, critical (0-30 days) or upcoming (30-90 days).

    One scan: each product carries the array of its buckets, exploded once.
    """
    days = F.datediff(F.col("expiry_date"), as_of_date(as_of))
    tagged = medicines.where((F.col("stock") > 0) & F.col("expiry_date").isNotNull()) \
        .withColumn("days_left", days)
    d = F.col("days_left")
    buckets = F.array_compact(F.array(
        F.when(d < 0, F.lit("expired")),
        F.when((d >= 0) & (d <= ALERT_DAYS), F.lit("critical")),
        F.when((d >= ALERT_DAYS) & (d <= UPCOMING_DAYS), F.lit("upcoming"))))
    return tagged.select(
        "store_id", F.explode(buckets).alias("bucket"), "medicine_id", "medicine_name",
        "batch_number", "expiry_date", "stock", "days_left",
        (F.col("purchase_price") * F.col("stock")).cast("decimal(21,2)").alias("value"))


def expiry_exposure(medicines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per store with stock: value at cost of expired and critical products, and bucket counts."""
    d = F.datediff(F.col("expiry_date"), as_of_date(as_of))
    value = F.col("purchase_price") * F.col("stock")
    expired = d < 0
    critical = (d >= 0) & (d <= ALERT_DAYS)
    upcoming = (d >= ALERT_DAYS) & (d <= UPCOMING_DAYS)
    return medicines.where(F.col("stock") > 0).groupBy("store_id").agg(
        money_sum(F.when(expired, value)).alias("expired_loss"),
        money_sum(F.when(critical, value)).alias("critical_risk"),
        F.count_if(expired).alias("expired_count"),
        F.count_if(critical).alias("critical_count"),
        F.count_if(upcoming).alias("upcoming_count"))


def expiry_loss_forecast(medicines: DataFrame, items: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """The stock that will expire unsold if each product goes on selling as in the last ``days``, and what it cost.

    A product that did not sell is expected to lose its whole stock; one
    without a cost has no loss. Lines without a positive quantity do not count.
    """
    today = as_of_date(as_of)
    recent = (F.col("sale_date") >= F.date_sub(today, days)) & (F.col("sale_date") < today) & (F.col("quantity") > 0)
    sold = distinct_items(items, ["medicine_id", "quantity"], recent).groupBy("medicine_id") \
        .agg(F.sum("quantity").cast("long").alias("sold"))
    stocked = medicines.where((F.col("stock") > 0) & (F.col("expiry_date") >= today)) \
        .select("medicine_id", "store_id", "expiry_date", "stock", "purchase_price")
    until = F.datediff("expiry_date", today).cast("long")
    forecast = stocked.join(sold, "medicine_id", "left").withColumn("sold", F.coalesce("sold", F.lit(0).cast("long"))) \
        .withColumn("unsold", F.col("stock") - F.call_function("div", F.col("sold") * until, F.lit(days)))
    return forecast.where(F.col("unsold") > 0).select(
        "medicine_id", "store_id", "expiry_date", "stock", "sold", "unsold",
        total_money(F.col("unsold") * F.col("purchase_price")).alias("loss"))
