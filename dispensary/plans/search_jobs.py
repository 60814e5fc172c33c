"""Search and filter jobs over a table location.

The single-term jobs take the term as a parameter; their defaults are only
examples of a useful search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispensary.operators import search
from dispensary.sources.tables import load_tables


def search_products(spark: SparkSession, location: str, term: str = "tab", k: int = 5) -> DataFrame:
    """Products whose name, barcode or category matches the term; k hits."""
    return search.search_products(load_tables(spark, location).medicines, term, k)


def search_invoices(spark: SparkSession, location: str, term: str = "walk", k: int = 5) -> DataFrame:
    """Invoices whose number or buyer name matches the term; the k newest."""
    t = load_tables(spark, location)
    return search.search_invoices(t.invoices, t.customers, term, k)


def search_customers(spark: SparkSession, location: str, term: str = "555", k: int = 5) -> DataFrame:
    """Customers whose name or phone matches the term; k hits."""
    return search.search_customers(load_tables(spark, location).customers, term, k)


def search_suppliers(spark: SparkSession, location: str, term: str = "555", k: int = 5) -> DataFrame:
    """Suppliers whose name or phone matches the term; k hits."""
    return search.search_suppliers(load_tables(spark, location).suppliers, term, k)


def global_search(spark: SparkSession, location: str, terms: DataFrame, k: int = 5) -> DataFrame:
    """Run a table of terms (column ``term``) against all four entities."""
    t = load_tables(spark, location)
    return search.global_search(terms, t.medicines, t.invoices, t.customers, t.suppliers, k)


def filter_catalog(spark: SparkSession, location: str, category: str = "All", term: str = "") -> DataFrame:
    """The sellable catalogue filtered by category and a name or barcode fragment."""
    return search.filter_catalog(load_tables(spark, location).medicines, category, term)


def filter_inventory(spark: SparkSession, location: str, term: str = "") -> DataFrame:
    """Inventory rows whose name, SKU or category contains the term."""
    return search.filter_inventory(load_tables(spark, location).medicines, term)


def filter_customers(spark: SparkSession, location: str, term: str = "") -> DataFrame:
    """Customer cards whose name or phone contains the term."""
    return search.filter_customers(load_tables(spark, location).customers, term)


def resolve_scans(spark: SparkSession, location: str, scans: DataFrame) -> DataFrame:
    """Resolve a table of scans (scan_id, store_id, code) against the sellable catalogue."""
    return search.resolve_scans(scans, load_tables(spark, location).medicines)
