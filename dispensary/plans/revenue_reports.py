"""Revenue and profit jobs over a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispensary.operators import buying, revenue
from dispensary.operators.revenue import DEFAULT_AS_OF
from dispensary.sources.tables import load_tables


def dashboard_kpis(spark: SparkSession, location: str, store_id=None) -> DataFrame:
    """Headline figures per store: net invoice revenue, products, cost of goods, profit, low stock."""
    t = load_tables(spark, location)
    return revenue.dashboard_kpis(t.invoices, t.invoice_items, t.medicines, store_id=store_id)


def monthly_revenue_profit(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                           store_id=None) -> DataFrame:
    """Monthly net revenue and profit per store from eleven months before ``as_of`` onward."""
    t = load_tables(spark, location)
    return revenue.monthly_revenue_profit(t.invoices, t.invoice_items, t.medicines, as_of,
                                          store_id=store_id)


def monthly_chart_series(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each store's monthly revenue and profit as ordered arrays for a chart."""
    t = load_tables(spark, location)
    monthly = revenue.monthly_revenue_profit(t.invoices, t.invoice_items, t.medicines, as_of)
    return revenue.monthly_chart_series(t.stores, monthly)


def daily_sales(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Net invoice totals per store and day since midnight ``days`` before ``as_of``."""
    t = load_tables(spark, location)
    return revenue.daily_sales(t.invoices, as_of, days)


def top_products(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k best-selling product names per store by units, with revenue."""
    t = load_tables(spark, location)
    return revenue.top_products(t.invoice_items, t.medicines, k)


def approx_top_products(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k best-selling product names per store by units, in one aggregation pass."""
    t = load_tables(spark, location)
    return revenue.approx_top_products(t.invoice_items, t.medicines, k)


def top_products_by_units(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """The k product names with the most units across all stores."""
    t = load_tables(spark, location)
    return revenue.top_products_by_units(t.invoice_items, t.medicines, k)


def sales_report(spark: SparkSession, location: str) -> DataFrame:
    """Units and list-price revenue for every product name ever sold."""
    t = load_tables(spark, location)
    return revenue.sales_report(t.invoice_items, t.medicines)


def list_price_totals(spark: SparkSession, location: str) -> DataFrame:
    """All-store sales and profit of every line at today's list price and cost."""
    t = load_tables(spark, location)
    return revenue.list_price_totals(t.invoice_items, t.medicines)


def monthly_list_sales(spark: SparkSession, location: str, k: int = 12) -> DataFrame:
    """List-price sales and profit of the oldest k calendar months."""
    t = load_tables(spark, location)
    return revenue.monthly_list_sales(t.invoice_items, t.medicines, k)


def recent_sales(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k latest sale lines of each store at today's list price."""
    t = load_tables(spark, location)
    return revenue.recent_sales(t.invoice_items, t.medicines, k)


def live_activity(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """The k newest sale lines across stores as activity feed entries."""
    t = load_tables(spark, location)
    return revenue.live_activity(t.invoice_items, t.medicines, k)


def companion_products(spark: SparkSession, location: str, k: int = 3) -> DataFrame:
    """For every product name, the k others most often bought on the same invoice."""
    t = load_tables(spark, location)
    return buying.companion_products(t.invoice_items, t.medicines, k)
