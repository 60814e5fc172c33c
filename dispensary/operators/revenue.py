"""Revenue and profit reports.

Four notions of revenue coexist and each report keeps its own: the net
invoice total (dashboard figures, monthly and daily charts), the captured
unit price with a list-price fallback (best sellers), the captured price only
(invoice lines), and today's list price (legacy counters and reports). Cost
of goods always uses the product's *current* purchase price.

Line-based reports aggregate the de-duplicated lines per product before
joining the product dimension, so the join and the final grouping handle one
row per (key, product) rather than one row per sale line.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.functions.expressions import as_of_date, min_stock, money_sum, total_money
from dispensary.functions.lines import distinct_items
from dispensary.functions.ranking import top_k, top_k_per_group
from dispensary.functions.tenancy import scope_to_store

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _scoped(df: DataFrame, store_id) -> DataFrame:
    return scope_to_store(df, store_id)


def _sum_or_null(*parts):
    """Sum of SQL terms where a missing part adds nothing, NULL when all are missing."""
    present = list(parts)
    total = F.coalesce(present[0], F.lit(0))
    for p in present[1:]:
        total = total + F.coalesce(p, F.lit(0))
    all_null = present[0].isNull()
    for p in present[1:]:
        all_null = all_null & p.isNull()
    return F.when(all_null, F.lit(None)).otherwise(total)


def product_units(items: DataFrame, group_cols=(), where=None) -> DataFrame:
    """Units per product (and extra keys) over distinct lines.

    Besides ``units`` it keeps ``captured`` (units x captured price, where one
    was captured) and ``uncaptured_units`` (units of lines without a captured
    price), which is all any line report needs before meeting ``medicines``.
    """
    lines = distinct_items(items, ["medicine_id", "quantity", "price_per_unit", *group_cols], where)
    return lines.groupBy(*group_cols, "medicine_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price_per_unit")).alias("captured"),
        F.sum(F.when(F.col("price_per_unit").isNull(), F.col("quantity"))).alias("uncaptured_units"),
    )


def _with_products(units: DataFrame, medicines: DataFrame, cols) -> DataFrame:
    return units.join(medicines.select("medicine_id", *cols), "medicine_id", "inner")


# ---------------------------------------------------------------- dashboard

def dashboard_kpis(invoices: DataFrame, items: DataFrame, medicines: DataFrame,
                   store_id=None) -> DataFrame:
    """Headline figures per store: revenue, product count, profit, low stock.

    Each measure is one partial aggregate over its own table; the per-store
    results are stacked and folded by one small group-by (NULL store ids form
    their own row), so no fact table is joined to another.
    """
    invoices, items, medicines = (_scoped(d, store_id) for d in (invoices, items, medicines))
    zero = F.lit(None).cast("decimal(38,2)")
    sales = invoices.groupBy("store_id").agg(F.sum("total_amount").cast("decimal(38,2)").alias("s"))
    sales = sales.select("store_id", "s", zero.alias("c"), F.lit(None).cast("long").alias("n"),
                         F.lit(None).cast("long").alias("low"))
    cost = (_with_products(product_units(items, ["store_id"]), medicines.select(
        "medicine_id", "purchase_price"), ["purchase_price"])
        .groupBy("store_id").agg(F.sum(F.col("units") * F.col("purchase_price"))
                                 .cast("decimal(38,2)").alias("c")))
    cost = cost.select("store_id", zero.alias("s"), "c", F.lit(None).cast("long").alias("n"),
                       F.lit(None).cast("long").alias("low"))
    stock = medicines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("stock") < min_stock()).alias("low"))
    stock = stock.select("store_id", zero.alias("s"), zero.alias("c"), "n", "low",
                         )
    stacked = sales.unionByName(cost).unionByName(stock)
    out = stacked.groupBy("store_id").agg(
        money_sum(F.col("s")).alias("total_sales"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_medicines"),
        money_sum(F.col("c")).alias("cogs"),
        F.coalesce(F.sum("low"), F.lit(0)).cast("long").alias("low_stock_count"),
    )
    return out.select("store_id", "total_sales", "total_medicines", "cogs",
                      total_money(F.col("total_sales") - F.col("cogs")).alias("net_profit"),
                      "low_stock_count")


def monthly_revenue_profit(invoices: DataFrame, items: DataFrame, medicines: DataFrame,
                           as_of=DEFAULT_AS_OF, months_back: int = 11, store_id=None) -> DataFrame:
    """Monthly net revenue and profit per store from ``months_back`` months before ``as_of``.

    The cut-off is ``as_of`` minus the months (day clamped to the month's end)
    at midnight, with no upper bound. Revenue and cost of goods are reduced to
    (store, month) before they meet, which avoids double counting and keeps
    the join tiny; months with cost but no invoice are absent.
    """
    cutoff = F.add_months(as_of_date(as_of), -months_back)
    inv = _scoped(invoices, store_id).where(F.col("sale_date") >= cutoff.cast("timestamp_ntz"))
    revenue = inv.groupBy("store_id", F.trunc(F.to_date("sale_date"), "month").alias("month_start")) \
        .agg(F.sum("total_amount").alias("revenue"))
    units = _month_units(_scoped(items, store_id), cutoff)
    cogs = _with_products(units, medicines, ["purchase_price"]) \
        .groupBy("store_id", "month_start") \
        .agg(F.sum(F.col("units") * F.col("purchase_price")).alias("cogs"))
    joined = revenue.join(cogs, (revenue.store_id.eqNullSafe(cogs.store_id))
                          & (revenue.month_start == cogs.month_start), "left")
    return joined.select(
        revenue.store_id.alias("store_id"),
        revenue.month_start.alias("month_start"),
        F.date_format(revenue.month_start, "MMM-yy").alias("month"),
        total_money(F.col("revenue")).alias("revenue"),
        total_money(F.col("revenue") - F.coalesce(F.col("cogs"), F.lit(0))).alias("profit"),
    )


def _month_units(items: DataFrame, cutoff) -> DataFrame:
    lines = distinct_items(items, ["medicine_id", "quantity", "sale_date", "store_id"],
                           F.col("sale_date") >= cutoff)
    return lines.groupBy("store_id", F.trunc("sale_date", "month").alias("month_start"),
                         "medicine_id").agg(F.sum("quantity").alias("units"))


def monthly_chart_series(stores: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each store's monthly rows as ordered parallel arrays; empty arrays when none."""
    per_store = monthly.groupBy("store_id").agg(
        F.array_sort(F.collect_list(F.struct("month_start", "month", "revenue", "profit")))
        .alias("points"))
    joined = stores.select("store_id").join(per_store, "store_id", "left")
    empty_s = F.array().cast(T.ArrayType(T.StringType()))
    empty_d = F.array().cast(T.ArrayType(T.DecimalType(38, 2)))
    return joined.select(
        "store_id",
        F.coalesce(F.transform("points", lambda p: p["month"]), empty_s).alias("labels"),
        F.coalesce(F.transform("points", lambda p: p["revenue"]), empty_d).alias("revenue"),
        F.coalesce(F.transform("points", lambda p: p["profit"]), empty_d).alias("profit"),
    )


def daily_sales(invoices: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7, store_id=None) -> DataFrame:
    """Net invoice totals per store and day since midnight ``days`` before ``as_of``; no gap filling."""
    start = F.date_sub(as_of_date(as_of), days).cast("timestamp_ntz")
    inv = _scoped(invoices, store_id).where(F.col("sale_date") >= start)
    return inv.groupBy("store_id", F.to_date("sale_date").alias("day")) \
        .agg(total_money(F.sum("total_amount")).alias("amount"))


# ------------------------------------------------------------ best sellers

def _name_totals(items: DataFrame, medicines: DataFrame, group_cols, store_id=None) -> DataFrame:
    units = product_units(_scoped(items, store_id), group_cols)
    joined = _with_products(units, medicines, ["medicine_name", "price"])
    fallback = F.col("uncaptured_units") * F.col("price")
    return joined.groupBy(*group_cols, "medicine_name").agg(
        F.sum("units").cast("long").alias("quantity"),
        total_money(F.sum(_sum_or_null(F.col("captured"), fallback))).alias("revenue"),
        total_money(F.sum(F.col("units") * F.col("price"))).alias("list_revenue"),
    )


def top_products(items: DataFrame, medicines: DataFrame, k: int = 10, store_id=None) -> DataFrame:
    """Best-selling product names per store by units.

    Products sharing a name merge; revenue uses the captured unit price, else
    today's list price, and ignores discounts. Ties go to the smaller name.
    """
    totals = _name_totals(items, medicines, ["store_id"], store_id)
    ranked = top_k_per_group(totals, ["store_id"],
                             [F.col("quantity").desc_nulls_last(), F.col("medicine_name").asc()], k)
    return ranked.select("store_id", "rank", "medicine_name", "quantity", "revenue")


def approx_top_products(items: DataFrame, medicines: DataFrame, k: int = 10,
                        store_id=None) -> DataFrame:
    """Per-store best sellers by units in one aggregation pass.

    Units are reduced per (store, product) with a map-side partial aggregate,
    then per name; the ranking is exact, which is within any error bound.
    """
    units = product_units(_scoped(items, store_id), ["store_id"]).select("store_id", "medicine_id", "units")
    totals = units.join(medicines.select("medicine_id", "medicine_name"), "medicine_id") \
        .groupBy("store_id", "medicine_name").agg(F.sum("units").cast("long").alias("quantity"))
    ranked = top_k_per_group(totals, ["store_id"],
                             [F.col("quantity").desc_nulls_last(), F.col("medicine_name").asc()], k)
    return ranked.select("store_id", "rank", "medicine_name", "quantity")


def top_products_by_units(items: DataFrame, medicines: DataFrame, k: int = 5) -> DataFrame:
    """The k product names with the most units across all stores."""
    units = product_units(items).select("medicine_id", "units")
    totals = units.join(medicines.select("medicine_id", "medicine_name"), "medicine_id") \
        .groupBy("medicine_name").agg(F.sum("units").cast("long").alias("sold"))
    head = top_k(totals, [F.col("sold").desc_nulls_last(), F.col("medicine_name").asc()], k)
    return head.select("rank", F.col("medicine_name").alias("medicine"), "sold")


def sales_report(items: DataFrame, medicines: DataFrame) -> DataFrame:
    """Units and list-price revenue for every product name ever sold."""
    units = product_units(items).select("medicine_id", "units")
    joined = units.join(medicines.select("medicine_id", "medicine_name", "price"), "medicine_id")
    return joined.groupBy("medicine_name").agg(
        F.sum("units").cast("long").alias("total_sold"),
        total_money(F.sum(F.col("units") * F.col("price"))).alias("revenue"))


# ------------------------------------------------------- list-price reports

def list_price_totals(items: DataFrame, medicines: DataFrame) -> DataFrame:
    """All-store sales and profit of every line at today's list price and cost."""
    units = product_units(items).select("medicine_id", "units")
    joined = units.join(medicines.select("medicine_id", "price", "purchase_price"), "medicine_id")
    return joined.agg(
        money_sum(F.col("units") * F.col("price")).alias("total_sales"),
        money_sum(F.col("units") * (F.col("price") - F.col("purchase_price"))).alias("total_profit"))


def monthly_list_sales(items: DataFrame, medicines: DataFrame, k: int = 12) -> DataFrame:
    """List-price sales and profit per ``yyyy-MM`` month: the *oldest* k months."""
    units = _list_month_units(items)
    joined = units.join(medicines.select("medicine_id", "price", "purchase_price"), "medicine_id")
    months = joined.groupBy("month").agg(
        money_sum(F.col("units") * F.col("price")).alias("sales"),
        money_sum(F.col("units") * (F.col("price") - F.col("purchase_price"))).alias("profit"))
    return months.orderBy(F.col("month").asc_nulls_last()).limit(k)


def _list_month_units(items: DataFrame) -> DataFrame:
    lines = distinct_items(items, ["medicine_id", "quantity", "sale_date"])
    return lines.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"), "medicine_id") \
        .agg(F.sum("quantity").alias("units"))


# ----------------------------------------------------------- recent lines

def _priced(lines: DataFrame, medicines: DataFrame) -> DataFrame:
    return lines.join(medicines.select("medicine_id", "medicine_name", "price"), "medicine_id") \
        .withColumn("list_total", (F.col("quantity") * F.col("price")).cast("decimal(21,2)"))


def lines_since(lines: DataFrame, medicines: DataFrame, group_cols, newest: Column, k: int) -> DataFrame:
    """Each group's lines that are new enough to be among its newest k of known products.

    The last lines of the k products that a group sold last are k of its lines, so none of the newest k is older.
    """
    last_sold = lines.groupBy(*group_cols, "medicine_id").agg(F.max(newest).alias("_since")) \
        .join(medicines.select("medicine_id"), "medicine_id", "left_semi")
    since = top_k_per_group(last_sold, group_cols, [F.col("_since").desc()], k).where(F.col("rank") == k) \
        .select("_since", *[F.col(c).alias(f"_{c}") for c in group_cols])
    same_group = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group_cols], F.lit(True))
    # One row a group; none for a group that sold fewer than k products, all of whose lines stay.
    return lines.join(F.broadcast(since), same_group, "left") \
        .where(F.col("_since").isNull() | (newest >= F.col("_since"))).select(*lines.columns)


def newest_priced_lines(items: DataFrame, medicines: DataFrame, group_cols, newest: Column, order, k: int,
                        store_id=None) -> DataFrame:
    """The first k distinct, priced lines of each group in ``order`` (all lines when no group).

    ``order`` ends in the sale id, so copies of a line share a dense rank and
    only copies do. Spark applies the limit on that rank in every task before
    the shuffle, and the few lines left are then de-duplicated.

    ``newest`` is what ``order`` goes by first; lines too old by it are left out before anything is sorted.
    """
    raw = _scoped(items, store_id).select("sale_id", "medicine_id", "quantity", "sale_date", "store_id")
    raw = lines_since(raw, medicines, group_cols, newest, k)
    place = F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(*order))
    newest = _priced(raw, medicines).withColumn("rank", place).where(F.col("rank") <= k)
    return newest.dropDuplicates(["sale_id"])


def recent_sales(items: DataFrame, medicines: DataFrame, k: int = 10, store_id=None) -> DataFrame:
    """The k latest lines of each store at today's list price (undated lines count as latest)."""
    day = F.coalesce("sale_date", F.lit(dt.date.max))
    ranked = newest_priced_lines(items, medicines, ["store_id"], day,
                                 [F.col("sale_date").desc_nulls_first(), F.col("sale_id").desc()], k, store_id)
    return ranked.select("store_id", "rank", "sale_id", "medicine_name", "quantity", "sale_date",
                         F.col("list_total").alias("total_price"))


def live_activity(items: DataFrame, medicines: DataFrame, k: int = 5) -> DataFrame:
    """The k newest lines across stores as activity feed entries."""
    return activity_entries(newest_priced_lines(items, medicines, [], F.col("sale_id"), [F.col("sale_id").desc()], k))


def activity_entries(lines: DataFrame) -> DataFrame:
    """Feed entries ('Sold 2x Name') for ranked, priced lines."""
    return lines.select(
        "rank",
        F.col("sale_id").alias("id"),
        F.lit("sale").alias("type"),
        F.concat(F.lit("Sold "), F.col("quantity").cast("string"), F.lit("x "),
                 F.col("medicine_name")).alias("message"),
        F.col("list_total").alias("amount"),
        F.col("sale_date").alias("time"),
    )
