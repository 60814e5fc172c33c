"""Customers, their order history and printable invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.functions.expressions import label_or
from dispensary.functions.lines import distinct_items
from dispensary.functions.ranking import top_k_per_group
from dispensary.sources.tables import spread_by


def customer_directory(customers: DataFrame) -> DataFrame:
    """Customer cards: upper-case initial, and placeholders for a missing phone or city."""
    name = F.col("customer_name")
    initial = F.when(name.isNull(), F.lit("")).otherwise(F.upper(F.substring(name, 1, 1)))
    return customers.select(
        "customer_id", "store_id", "customer_name", initial.alias("initial"),
        label_or(F.col("phone"), "No Phone").alias("phone_label"),
        label_or(F.col("city"), "No City").alias("city_label"))


def line_counts(items: DataFrame) -> DataFrame:
    """Number of distinct lines per invoice id."""
    lines = distinct_items(items, ["invoice_id"], F.col("invoice_id").isNotNull())
    return lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("item_count"))


def customer_order_history(invoices: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k latest invoices of every customer, with the number of lines each holds.

    The top-k per customer runs first (undated invoices count as latest), so
    the line counts are joined to k rows per customer only.
    """
    inv = invoices.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "invoice_id", "sale_date", "total_amount", "payment_mode")
    ranked = top_k_per_group(inv, ["customer_id"],
                             [F.col("sale_date").desc_nulls_first(), F.col("invoice_id").desc()], k)
    joined = ranked.join(line_counts(items), "invoice_id", "left")
    return joined.select(
        "customer_id", "rank", "invoice_id",
        F.date_format("sale_date", "yyyy-MM-dd HH:mm").alias("sale_time"),
        "total_amount", "payment_mode",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"))


def invoice_headers(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoices with the buyer's name; invoices without a known buyer are absent."""
    names = customers.select("customer_id", "customer_name")
    return invoices.join(names, "customer_id", "inner").select(
        "invoice_id", "store_id", "sale_date", "total_amount", "discount", "customer_name",
        "payment_mode")


def invoice_lines(headers: DataFrame, items: DataFrame, medicines: DataFrame) -> DataFrame:
    """Lines of the given invoices at the captured price, with no list-price fallback."""
    lines = distinct_items(items, ["invoice_id", "medicine_id", "quantity", "price_per_unit"],
                           F.col("invoice_id").isNotNull(), by=["invoice_id"])
    lines = lines.join(headers.select("invoice_id"), "invoice_id", "left_semi")
    joined = lines.join(medicines.select("medicine_id", "medicine_name"), "medicine_id")
    return joined.select(
        "invoice_id", "sale_id", "medicine_name", "quantity", "price_per_unit",
        line_total(F.col("quantity"), F.col("price_per_unit")).alias("total"))


def line_total(quantity: Column, price_per_unit: Column) -> Column:
    return (quantity * price_per_unit).cast("decimal(21,2)")


RECEIPT_ITEM = T.StructType([
    T.StructField("medicine_name", T.StringType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("price_per_unit", T.DecimalType(10, 2)), T.StructField("total", T.DecimalType(21, 2))])


def invoice_receipts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One nested receipt per invoice; the subtotal is rebuilt from total and a positive discount.

    The lines' totals follow from quantity and price, so they are worked out once the lines are in place.
    """
    dealt = spread_by(lines.select("invoice_id", "sale_id", "medicine_name", "quantity", "price_per_unit"), "invoice_id")
    grouped = dealt.groupBy("invoice_id").agg(F.array_sort(F.collect_list(F.struct(
        "sale_id", "medicine_name", "quantity", "price_per_unit"))).alias("sorted"))
    items = F.coalesce(F.transform("sorted", lambda r: F.struct(
        r["medicine_name"].alias("medicine_name"), r["quantity"].alias("quantity"),
        r["price_per_unit"].alias("price_per_unit"),
        line_total(r["quantity"], r["price_per_unit"]).alias("total"))),
        F.array().cast(T.ArrayType(RECEIPT_ITEM)))
    joined = headers.join(grouped, "invoice_id", "left")
    subtotal = F.when(F.col("discount") > 0, F.col("total_amount") + F.col("discount"))
    return joined.select("invoice_id", "sale_date", "customer_name", "payment_mode", "total_amount",
                         "discount", items.alias("items"), subtotal.cast("decimal(11,2)").alias("subtotal"))
