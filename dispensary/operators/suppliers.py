"""Supplier spend, restocking and demand forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.functions.expressions import as_of_date, min_stock, money_sum
from dispensary.functions.lines import distinct_items
from dispensary.functions.ranking import top_k_per_group
from dispensary.sources.tables import spread_by

DEFAULT_AS_OF = dt.date(2025, 1, 1)
PENDING = "Pending"
FORESEEABLE_DAYS = 3650  # no stock-out date is given for stock that lasts longer


def supplier_insights(suppliers: DataFrame, purchases: DataFrame, k: int = 5) -> DataFrame:
    """Per store, the k supplier names with the highest purchase spend.

    Purchases are reduced to one row per supplier id before meeting the
    supplier dimension; suppliers sharing a name within a store merge, and a
    supplier's purchases count whatever store recorded them. Only the exact
    status 'Pending' is pending.
    """
    cost = F.coalesce(F.col("total_cost"), F.lit(0))
    spend = purchases.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(cost).alias("value"),
        F.sum(F.when(F.col("payment_status") == F.lit(PENDING), cost).otherwise(F.lit(0))).alias("pending"))
    named = suppliers.select("supplier_id", "store_id", "supplier_name").join(spend, "supplier_id")
    groups = named.groupBy("store_id", "supplier_name").agg(
        F.sum("orders").cast("long").alias("total_orders"),
        money_sum(F.col("value")).alias("total_purchase_value"),
        money_sum(F.col("pending")).alias("pending_amount"))
    ranked = top_k_per_group(groups, ["store_id"],
                             [F.col("total_purchase_value").desc(), F.col("supplier_name").asc()], k)
    return ranked.select("store_id", "rank", "supplier_name", "total_orders",
                         "total_purchase_value", "pending_amount")


def supplier_count(suppliers: DataFrame) -> DataFrame:
    """Registered suppliers per store; repeated names count separately."""
    return suppliers.groupBy("store_id").agg(F.count(F.lit(1)).alias("total_suppliers"))


def reorder_candidates(medicines: DataFrame) -> DataFrame:
    """Per supplier, its products at or below their minimum, lowest stock first."""
    low = medicines.where(F.col("supplier_id").isNotNull() & (F.col("stock") <= min_stock())) \
        .select("supplier_id", "medicine_id", "medicine_name", "stock",
                F.col("minimum_stock_level").alias("min_stock"), F.col("batch_number").alias("sku"))
    ranked = top_k_per_group(low, ["supplier_id"], [F.col("stock").asc(), F.col("medicine_id").asc()], None)
    return ranked.select("supplier_id", "rank", "medicine_id", "medicine_name", "stock", "min_stock", "sku")


ITEM_TYPE = T.ArrayType(T.StructType([T.StructField("medicine_name", T.StringType()),
                                      T.StructField("stock", T.IntegerType())]))


def restock_orders(suppliers: DataFrame, medicines: DataFrame) -> DataFrame:
    """One restock message per supplier listing its low products, with a dialable phone."""
    candidates = reorder_candidates(medicines)
    lists = candidates.groupBy("supplier_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "medicine_name", "stock"))).alias("ranked"))
    items = F.coalesce(
        F.transform("ranked", lambda r: F.struct(r["medicine_name"].alias("medicine_name"),
                                                 r["stock"].alias("stock"))),
        F.array().cast(ITEM_TYPE))
    joined = suppliers.select("supplier_id", "store_id", "supplier_name", "phone") \
        .join(lists, "supplier_id", "left").withColumn("items", items)
    listing = F.array_join(F.transform("items", lambda i: F.concat(
        F.lit("- "), i["medicine_name"], F.lit(" (current stock: "),
        F.coalesce(i["stock"].cast("string"), F.lit("unknown")), F.lit(")"))), "\n")
    greeting = F.concat(F.lit("Hello "), F.col("supplier_name"), F.lit(",\n"))
    message = F.when(F.size("items") > 0, F.concat(
        greeting, F.lit("Please send a restock of the following products:\n"), listing,
        F.lit("\nThank you."))).otherwise(F.concat(
            greeting, F.lit("No low-stock items were found for you at the moment.")))
    return joined.select("supplier_id", "store_id",
                         F.regexp_replace(F.col("phone"), "[^0-9]", "").alias("phone_digits"),
                         "items", message.alias("message"))


def delivery_gaps(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per supplier, the mean number of days between the dates it delivered on before ``as_of``."""
    dates = purchases.where(F.col("supplier_id").isNotNull() & (F.col("purchase_date") < as_of_date(as_of))) \
        .select("supplier_id", "purchase_date").distinct()
    days = F.datediff(F.max("purchase_date"), F.min("purchase_date"))
    return dates.groupBy("supplier_id").agg(F.try_divide(days, F.count(F.lit(1)) - 1).alias("delivery_gap"))


def forecast_restock_demand(items: DataFrame, medicines: DataFrame, purchases: DataFrame, as_of=DEFAULT_AS_OF,
                            half_life_days: int = 60, lead_days: int = 7,
                            cover_days: int = 30, prior_days: int = 60) -> DataFrame:
    """Per product daily demand, stock-out date and reorder quantity.

    The whole sale history before ``as_of`` counts, a day's units half as much
    for every ``half_life_days`` that have passed since. The weighted mean is
    shrunk towards its store's average product rate as if the product had
    also sold at that rate for ``prior_days`` more days: slow movers sell a
    few units at random, so their own mean is noisy, and on held-out months
    the shrunk rate predicts better than the product's own mean or one rate
    for all. The least-squares trend of daily units over the store's whole
    history is reported alongside. Everything needs only a few sums per
    product, so no history is gathered in one place.

    The suggested order lasts for the lead time and until the supplier's next
    usual delivery (``delivery_gaps``; ``cover_days`` for a supplier with
    fewer than two deliveries), brings stock back to its minimum, and is
    never negative. Stock that lasts for ten years has no stock-out date.
    """
    today = as_of_date(as_of)
    lines = distinct_items(items, ["medicine_id", "quantity", "sale_date"], F.col("sale_date") < today)
    # A product rarely sells twice on a day, so the days of all products are nearly as many as the lines.
    # Sorting them takes a fraction of the memory of a hash table with an entry for each.
    day = Window.partitionBy("medicine_id", "sale_date").orderBy("sale_date")
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    daily = spread_by(lines, "medicine_id", "sale_date") \
        .select("medicine_id", "sale_date", F.sum("quantity").over(whole_day).alias("y"), F.row_number().over(day).alias("nth")) \
        .where("nth = 1") \
        .withColumn("age", F.datediff(today, F.col("sale_date")).cast("double"))
    keep = 0.5 ** (1.0 / half_life_days)
    sums = daily.groupBy("medicine_id").agg(
        F.sum("y").cast("double").alias("units"), F.sum(F.col("y") * F.col("age")).alias("units_age"),
        F.sum(F.col("y") * F.pow(F.lit(keep), F.col("age"))).alias("recent"),
        F.max("age").alias("first_age"), F.count(F.lit(1)).alias("sale_days"))
    products = medicines.select("medicine_id", "store_id", "supplier_id", "medicine_name", "stock",
                                min_stock().alias("min_stock"))
    joined = products.join(sums, "medicine_id", "left").fillna(0.0, ["units", "units_age", "recent"]) \
        .fillna(0, ["sale_days"])
    per_store = joined.groupBy("store_id").agg(F.avg("recent").alias("store_recent"),
                                               F.coalesce(F.max("first_age"), F.lit(1.0)).alias("n"))
    joined = joined.join(per_store, joined.store_id.eqNullSafe(per_store.store_id), "left").drop(per_store.store_id)
    # Sums over the days 1..n before as_of: of the weights, the ages and their squares.
    n = F.col("n")
    weight = F.lit(keep) * (F.lit(1.0) - F.pow(F.lit(keep), n)) / F.lit(1.0 - keep)
    ages, squares = n * (n + 1) / 2, n * (n + 1) * (2 * n + 1) / 6
    trend = F.when(n > 1, (ages * F.col("units") - n * F.col("units_age")) / (n * squares - ages * ages))
    joined = joined.join(delivery_gaps(purchases, as_of), "supplier_id", "left") \
        .withColumn("daily_demand", (F.col("recent") + F.col("store_recent") / weight * prior_days) / (weight + prior_days)) \
        .withColumn("order_days", F.lit(lead_days) + F.coalesce(F.col("delivery_gap"), F.lit(float(cover_days))))
    stock = F.greatest(F.coalesce(F.col("stock"), F.lit(0)), F.lit(0)).cast("double")
    days_left = F.when(F.col("daily_demand") > 0, F.floor(stock / F.col("daily_demand")))
    need = F.col("daily_demand") * F.col("order_days") + F.col("min_stock") - stock
    return joined.select(
        "store_id", "supplier_id", "medicine_id", "medicine_name", "stock", "sale_days",
        F.round(F.col("recent") / weight, 4).alias("mean_daily_units"),
        F.round(F.coalesce(trend, F.lit(0.0)), 6).alias("trend_per_day"),
        F.round("daily_demand", 4).alias("daily_demand"),
        F.when(days_left < FORESEEABLE_DAYS, F.date_add(today, days_left.cast("int")))
        .alias("stockout_date"),
        F.round("order_days", 1).alias("order_days"),
        F.greatest(F.lit(0), F.ceil(need)).cast("long").alias("reorder_quantity"))


def supplier_directory(suppliers: DataFrame) -> DataFrame:
    """Every supplier with its contact details, as stored."""
    return suppliers.select("supplier_id", "store_id", "supplier_name", "phone", "city")


def supplier_restock_plan(forecast: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Suggested order per supplier: products to reorder, total units and the first predicted stock-out.

    Suppliers with nothing to reorder are absent; products naming an unknown
    supplier are grouped under their supplier id with a NULL name.
    """
    to_order = forecast.where(F.col("supplier_id").isNotNull() & (F.col("reorder_quantity") > 0))
    plan = to_order.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("reorder_quantity").cast("long").alias("units"),
        F.min("stockout_date").alias("first_stockout"))
    names = suppliers.select("supplier_id", "supplier_name", "store_id")
    return plan.join(names, "supplier_id", "left").select(
        "supplier_id", "store_id", "supplier_name", "products", "units", "first_stockout")


AGE_BUCKETS = ((0, 30), (31, 60), (61, 90))


def purchase_payables_aging(purchases: DataFrame, suppliers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpaid supplier purchases by age, for settling payables.

    Purchases whose status is exactly 'Pending' are summed per supplier id
    (cost NULL counting 0) into buckets by days from purchase date to
    ``as_of``: 0-30, 31-60, 61-90 and over 90; undated ones and ones dated
    after ``as_of`` get their own columns. One partial aggregate per supplier,
    then a lookup of the supplier's name and store.
    """
    age = F.datediff(as_of_date(as_of), F.col("purchase_date"))
    cost = F.coalesce(F.col("total_cost"), F.lit(0))
    pending = purchases.where((F.col("payment_status") == F.lit(PENDING)) & F.col("supplier_id").isNotNull())
    sums = [money_sum(F.when((age >= lo) & (age <= hi), cost)).alias(f"days_{lo}_{hi}")
            for lo, hi in AGE_BUCKETS]
    per_supplier = pending.groupBy("supplier_id").agg(
        money_sum(cost).alias("pending_total"), *sums,
        money_sum(F.when(age > 90, cost)).alias("over_90"),
        money_sum(F.when(age < 0, cost)).alias("future_dated"),
        money_sum(F.when(F.col("purchase_date").isNull(), cost)).alias("undated"),
        F.min("purchase_date").alias("oldest_purchase"))
    names = suppliers.select("supplier_id", "supplier_name", "store_id")
    return per_supplier.join(names, "supplier_id", "left").select(
        "supplier_id", "store_id", "supplier_name", "pending_total",
        *[f"days_{lo}_{hi}" for lo, hi in AGE_BUCKETS], "over_90", "future_dated", "undated", "oldest_purchase")
