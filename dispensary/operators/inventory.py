"""Stock health of the product catalogue.

Five low-stock rules coexist on purpose, each tied to the screen that uses it:
``stock < minimum`` (dashboard alerts), ``stock <= minimum`` (reordering),
``stock < 20`` (inventory counters, zero included), ``0 < stock < 20``
(inventory filter tab) and ``0 < stock < 10`` (storefront badge). The minimum
is ``coalesce(minimum_stock_level, 10)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.expressions import label_or, min_stock, money_sum, ymd
from dispensary.functions.lines import distinct_items
from dispensary.functions.ranking import top_k, top_k_per_group

FIXED_LOW_STOCK = 20


def low_stock_alerts(medicines: DataFrame, suppliers: DataFrame, k: int = 5) -> DataFrame:
    """Per store, the k products furthest below their minimum, with supplier and expiry.

    The per-store top-k runs before the supplier lookup, so the join sees at
    most k rows per store.
    """
    low = medicines.where(F.col("stock") < min_stock()).select(
        "store_id", "medicine_id", "medicine_name", "stock", min_stock().alias("min_stock"),
        "supplier_id", "expiry_date")
    ranked = top_k_per_group(low, ["store_id"], [F.col("stock").asc(), F.col("medicine_id").asc()], k)
    names = suppliers.select("supplier_id", F.col("supplier_name"))
    joined = ranked.join(names, "supplier_id", "left")
    return joined.select(
        "store_id", "rank", "medicine_id", "medicine_name",
        F.col("stock").alias("current_stock"), "min_stock",
        F.coalesce(F.col("supplier_name"), F.lit("Unknown")).alias("supplier"),
        ymd(F.col("expiry_date")).alias("expiry_date"))


def low_stock_list(medicines: DataFrame, threshold: int = FIXED_LOW_STOCK, k: int = 10) -> DataFrame:
    """Across stores, the k products with the least stock under ``threshold``."""
    low = medicines.where(F.col("stock") < threshold) \
        .select("medicine_id", F.col("medicine_name").alias("medicine"), "stock")
    head = top_k(low, [F.col("stock").asc(), F.col("medicine_id").asc()], k)
    return head.select("rank", "medicine_id", "medicine", "stock")


def stock_status(stock) -> "F.Column":
    """``out`` at zero, ``low`` under 20 (negative included), else ``good``; NULL stays NULL."""
    return (F.when(stock == 0, F.lit("out"))
            .when(stock < FIXED_LOW_STOCK, F.lit("low"))
            .when(stock.isNotNull(), F.lit("good")))


def inventory_listing(medicines: DataFrame) -> DataFrame:
    """Every product with its stock status and displayed SKU ('No SKU' without a barcode)."""
    return medicines.select(
        "medicine_id", "store_id", "medicine_name", "category", "price", "stock", "expiry_date",
        stock_status(F.col("stock")).alias("status"),
        label_or(F.col("barcode"), "No SKU").alias("sku"))


def inventory_stats(medicines: DataFrame) -> DataFrame:
    """Per store: product count, under 20 (zero included), zero, and stock value at cost."""
    return medicines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("stock") < FIXED_LOW_STOCK).alias("low"),
        F.count_if(F.col("stock") == 0).alias("out"),
        money_sum(F.col("stock") * F.col("purchase_price")).alias("value"))


def stock_reconciliation(medicines: DataFrame, purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per product, current stock against units purchased minus units sold.

    Less on the shelf than the records explain is 'shrinkage', more is a
    'missed_delivery'; unknown stock has no finding. Opening stock counts as 0.
    """
    def units(rows, name):
        return rows.where(F.col("medicine_id").isNotNull()).groupBy("medicine_id") \
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias(name))

    sold = distinct_items(items, ["medicine_id", "quantity"])
    joined = medicines.select("medicine_id", "store_id", "stock") \
        .join(units(purchases, "purchased"), "medicine_id", "left").join(units(sold, "sold"), "medicine_id", "left") \
        .fillna(0, ["purchased", "sold"]).withColumn("expected", F.col("purchased") - F.col("sold")) \
        .withColumn("gap", F.col("stock") - F.col("expected"))
    return joined.withColumn("finding", F.when(F.col("gap") < 0, "shrinkage")
                             .when(F.col("gap") > 0, "missed_delivery").when(F.col("gap") == 0, "match"))


def inventory_by_status(medicines: DataFrame) -> DataFrame:
    """Membership of each product in the 'all', 'low' (1-19) and 'out' tabs."""
    stock = F.col("stock")
    tabs = F.array_compact(F.array(
        F.lit("all"),
        F.when((stock > 0) & (stock < FIXED_LOW_STOCK), F.lit("low")),
        F.when(stock == 0, F.lit("out"))))
    return medicines.select("store_id", F.explode(tabs).alias("status"), "medicine_id")


def sellable_catalog(medicines: DataFrame) -> DataFrame:
    """Products with stock above zero, as the point-of-sale catalogue shows them."""
    return medicines.where(F.col("stock") > 0).select(
        "medicine_id", "store_id", "medicine_name", "barcode", "price", "stock", "category")


def stock_tiers(medicines: DataFrame) -> DataFrame:
    """Storefront badge: stock tier, two upper-case initials and a displayed category."""
    stock = F.col("stock")
    tier = (F.when(stock <= 0, F.lit("Out of Stock"))
            .when(stock < 10, F.lit("Low Stock"))
            .when(stock < 50, F.lit("Selling Fast"))
            .when(stock.isNotNull(), F.lit("In Stock")))
    return medicines.select(
        "medicine_id", tier.alias("tier"),
        F.upper(F.substring(F.col("medicine_name"), 1, 2)).alias("initials"),
        label_or(F.col("category"), "General").alias("category_label"))
