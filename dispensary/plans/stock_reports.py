"""Stock and expiry jobs over a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispensary.operators import expiry, inventory, transfers
from dispensary.operators.expiry import DEFAULT_AS_OF
from dispensary.sources.tables import load_tables


def low_stock_alerts(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """Per store, the k products furthest below their minimum, with supplier and expiry."""
    t = load_tables(spark, location)
    return inventory.low_stock_alerts(t.medicines, t.suppliers, k)


def low_stock_list(spark: SparkSession, location: str, threshold: int = 20, k: int = 10) -> DataFrame:
    """Across stores, the k products with the least stock under ``threshold``."""
    return inventory.low_stock_list(load_tables(spark, location).medicines, threshold, k)


def inventory_listing(spark: SparkSession, location: str) -> DataFrame:
    """Every product with its stock status and displayed SKU."""
    return inventory.inventory_listing(load_tables(spark, location).medicines)


def inventory_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per store product counts (all, under 20, zero) and stock value at cost."""
    return inventory.inventory_stats(load_tables(spark, location).medicines)


def inventory_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Membership of products in the all, low and out-of-stock tabs."""
    return inventory.inventory_by_status(load_tables(spark, location).medicines)


def sellable_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Products with stock above zero, for the point-of-sale catalogue."""
    return inventory.sellable_catalog(load_tables(spark, location).medicines)


def stock_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Storefront badge per product: stock tier, initials, displayed category."""
    return inventory.stock_tiers(load_tables(spark, location).medicines)


def expiry_alerts(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Per store, the k earliest products expired or expiring within 30 days."""
    return expiry.expiry_alerts(load_tables(spark, location).medicines, as_of, k)


def expiring_list(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Across stores, the k earliest expiries up to 30 days ahead."""
    return expiry.expiring_list(load_tables(spark, location).medicines, as_of, k)


def expiry_buckets(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """In-stock products tagged expired, critical or upcoming, with value at cost."""
    return expiry.expiry_buckets(load_tables(spark, location).medicines, as_of)


def expiry_exposure(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per store value at cost of expired and critical stock, and bucket counts."""
    return expiry.expiry_exposure(load_tables(spark, location).medicines, as_of)


def stock_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Per product, stock on the shelf against what purchases and sales explain."""
    t = load_tables(spark, location)
    return inventory.stock_reconciliation(t.medicines, t.purchases, t.invoice_items)


def plan_stock_transfers(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units nearing expiry to move to listings of the same medicine that run short."""
    return transfers.plan_stock_transfers(load_tables(spark, location).medicines, as_of)


def expiry_loss_forecast(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Stock expected to expire unsold at its recent pace of sale, and its cost."""
    t = load_tables(spark, location)
    return expiry.expiry_loss_forecast(t.medicines, t.invoice_items, as_of, days)
