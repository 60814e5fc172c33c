"""Supplier and customer jobs over a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispensary.operators import buying, customers, suppliers
from dispensary.operators.suppliers import DEFAULT_AS_OF
from dispensary.sources.tables import load_tables


def supplier_insights(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """Per store, the k supplier names with the highest purchase spend."""
    t = load_tables(spark, location)
    return suppliers.supplier_insights(t.suppliers, t.purchases, k)


def supplier_directory(spark: SparkSession, location: str) -> DataFrame:
    """Every registered supplier with its contact details."""
    return suppliers.supplier_directory(load_tables(spark, location).suppliers)


def supplier_count(spark: SparkSession, location: str) -> DataFrame:
    """Registered suppliers per store."""
    return suppliers.supplier_count(load_tables(spark, location).suppliers)


def reorder_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Per supplier, its products at or below their minimum stock."""
    return suppliers.reorder_candidates(load_tables(spark, location).medicines)


def restock_orders(spark: SparkSession, location: str) -> DataFrame:
    """One restock message per supplier with a dialable phone."""
    t = load_tables(spark, location)
    return suppliers.restock_orders(t.suppliers, t.medicines)


def forecast_restock_demand(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per product demand rate, stock-out date and suggested reorder quantity."""
    t = load_tables(spark, location)
    return suppliers.forecast_restock_demand(t.invoice_items, t.medicines, t.purchases, as_of)


def supplier_restock_plan(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per supplier, products to reorder, total units and first predicted stock-out."""
    t = load_tables(spark, location)
    forecast = suppliers.forecast_restock_demand(t.invoice_items, t.medicines, t.purchases, as_of)
    return suppliers.supplier_restock_plan(forecast, t.suppliers)


def purchase_payables_aging(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpaid ('Pending') supplier purchases per supplier, by age in days at ``as_of``."""
    t = load_tables(spark, location)
    return suppliers.purchase_payables_aging(t.purchases, t.suppliers, as_of)


def customer_directory(spark: SparkSession, location: str) -> DataFrame:
    """Customer cards with initial and placeholders for missing phone or city."""
    return customers.customer_directory(load_tables(spark, location).customers)


def customer_order_history(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k latest invoices of every customer with their line counts."""
    t = load_tables(spark, location)
    return customers.customer_order_history(t.invoices, t.invoice_items, k)


def invoice_headers(spark: SparkSession, location: str) -> DataFrame:
    """Invoices with a known buyer and the buyer's name."""
    t = load_tables(spark, location)
    return customers.invoice_headers(t.invoices, t.customers)


def invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines of named-customer invoices at the captured price."""
    t = load_tables(spark, location)
    headers = customers.invoice_headers(t.invoices, t.customers)
    return customers.invoice_lines(headers, t.invoice_items, t.medicines)


def invoice_receipts(spark: SparkSession, location: str) -> DataFrame:
    """One nested printable receipt per named-customer invoice."""
    t = load_tables(spark, location)
    headers = customers.invoice_headers(t.invoices, t.customers)
    # Lines of a buyer who is not registered find no header in the end, so customers are looked up for the headers only.
    sold = t.invoices.where("customer_id IS NOT NULL")
    return customers.invoice_receipts(headers, customers.invoice_lines(sold, t.invoice_items, t.medicines))


def refill_reminders(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Customers whose regular medicine should run out in the coming ``days``."""
    t = load_tables(spark, location)
    return buying.refill_reminders(t.invoice_items, t.customers, t.medicines, as_of, days)
