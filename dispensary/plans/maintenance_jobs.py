"""Master-data change jobs over a table location.

Each job that changes a table publishes the new version under ``out`` (by
default a folder of the job under the shared ``spark.checkpoint.dir``) and
returns its per-request outcome read back from the published files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import max_id
from dispensary.operators import catalog_changes, duplicate_customers, maintenance, recalls
from dispensary.operators.alerts import new_product_message, notification_rows
from dispensary.operators.expiry import DEFAULT_AS_OF
from dispensary.sources.snapshot import VersionedTables, checkpoint_cut, input_sources, job_root
from dispensary.sources.tables import load_tables


def _store(spark, out, job, location):
    return VersionedTables(spark, out or job_root(spark, job, location))


def apply_medicine_changes(spark: SparkSession, location: str, out: str | None = None,
                           ids_above: int | None = None) -> DataFrame:
    """Apply the product change feed; quarantine rejected changes; announce added products.

    Added products get ids above ``ids_above``, by default the largest id in the catalogue.
    """
    t = load_tables(spark, location)
    parsed = checkpoint_cut(catalog_changes.parse_changes(t.medicine_changes))
    referenced = t.invoice_items.select("medicine_id").unionByName(t.purchases.select("medicine_id"))
    outcomes = checkpoint_cut(catalog_changes.decide_changes(parsed, t.medicines, referenced))
    changed, added = catalog_changes.apply_changes(parsed, outcomes, t.medicines,
                                                   max_id(t.medicines, "medicine_id") if ids_above is None
                                                   else ids_above)
    announcements = added.select(
        "change_id", "store_id", new_product_message(F.col("medicine_name")).alias("message"),
        F.lit("success").alias("type"), F.col("changed_at").alias("created_at"))
    notes = notification_rows(announcements, ["change_id"], max_id(t.notifications, "id"))
    quarantine = t.medicine_changes.dropDuplicates(["change_id"]).join(
        outcomes.where(F.col("outcome") == "rejected").select("change_id", "reason"), "change_id")
    store = _store(spark, out, "apply_medicine_changes", location)
    version = store.publish(
        rewritten={"medicine_change_outcomes": outcomes, "medicine_change_quarantine": quarantine},
        changed={"medicines": changed},
        appended={"notifications": notes},
        base=input_sources(spark, location, ["medicines", "notifications"]))
    return store.read("medicine_change_outcomes", version)


def delete_suppliers(spark: SparkSession, location: str, ids: DataFrame, out: str | None = None) -> DataFrame:
    """Delete the requested suppliers that no product or purchase names."""
    t = load_tables(spark, location)
    outcome, remaining = maintenance.delete_suppliers(t.suppliers, t.medicines, t.purchases, ids)
    outcome = checkpoint_cut(outcome)
    store = _store(spark, out, "delete_suppliers", location)
    store.publish(rewritten={"suppliers": remaining, "supplier_deletions": outcome})
    return outcome


def delete_customers(spark: SparkSession, location: str, ids: DataFrame, out: str | None = None) -> DataFrame:
    """Delete the requested customers that no invoice or sale line names."""
    t = load_tables(spark, location)
    outcome, remaining = maintenance.delete_customers(t.customers, t.invoices, t.invoice_items, ids)
    outcome = checkpoint_cut(outcome)
    store = _store(spark, out, "delete_customers", location)
    store.publish(rewritten={"customers": remaining, "customer_deletions": outcome})
    return outcome


def discard_expired_stock(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Remove expired in-stock products that nothing references."""
    t = load_tables(spark, location)
    outcome, remaining = maintenance.discard_expired_stock(t.medicines, t.invoice_items, t.purchases, as_of)
    outcome = checkpoint_cut(outcome)
    store = _store(spark, out, "discard_expired_stock", location)
    store.publish(rewritten={"medicines": remaining, "expired_discards": outcome})
    return outcome


def recall_batches(spark: SparkSession, location: str, notices: DataFrame, out: str | None = None) -> DataFrame:
    """Take the products named in recall notices off sale in every store, and list the customers to warn."""
    t = load_tables(spark, location)
    recalled = checkpoint_cut(recalls.recalled_products(t.medicines, notices))
    store = _store(spark, out, "recall_batches", location)
    version = store.publish(rewritten={"recall_warnings": recalls.buyers_to_warn(recalled, t.invoice_items, t.customers)},
                            changed={"medicines": recalled.withColumn("stock", F.lit(0))},
                            base=input_sources(spark, location, ["medicines"]))
    return store.read("recall_warnings", version)


def upsert_settings(spark: SparkSession, location: str, changes: DataFrame,
                    out: str | None = None) -> DataFrame:
    """Insert or overwrite store settings from a batch of changes."""
    t = load_tables(spark, location)
    settings = maintenance.upsert_settings(t.store_settings, changes)
    store = _store(spark, out, "upsert_settings", location)
    version = store.publish(rewritten={"store_settings": settings})
    return store.read("store_settings", version).select(
        "store_id", "store_name", "address", "phone", "currency_symbol", "tax_rate", "updated_at")


def effective_settings(spark: SparkSession, location: str) -> DataFrame:
    """The settings each store works with: its row, or the defaults."""
    t = load_tables(spark, location)
    return maintenance.effective_settings(t.stores, t.store_settings)


def attach_user_store(spark: SparkSession, location: str, records: DataFrame) -> DataFrame:
    """Store and role for (kind, key) login records."""
    return maintenance.attach_user_store(records, load_tables(spark, location).admins)


def insert_directory_entries(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Register the waiting suppliers and customers; per entry, its new id or the reason it was rejected."""
    t = load_tables(spark, location)
    checked = checkpoint_cut(maintenance.check_directory_entries(t.directory_entries, t.stores))
    appended, ids = {}, None
    for kind, table in maintenance.DIRECTORY_TABLES.items():
        appended[table], new = maintenance.insert_directory_entries(getattr(t, table), checked, kind)
        ids = new if ids is None else ids.unionByName(new)
    outcome = checked.join(ids, "entry_id", "left").select("entry_id", "kind", "store_id", "new_id", "reason")
    store = _store(spark, out, "insert_directory_entries", location)
    version = store.publish(rewritten={"directory_outcomes": outcome}, appended=appended,
                            base=input_sources(spark, location, list(appended)))
    return store.read("directory_outcomes", version)


def merge_duplicate_customers(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Fold customers registered more than once in a store into one; point invoices and sale lines to it."""
    t = load_tables(spark, location)
    merged = duplicate_customers.merge_duplicate_customers(t.customers, t.invoices, t.invoice_items)
    store = _store(spark, out, "merge_duplicate_customers", location)
    version = store.publish(rewritten={"customers": merged.customers, "invoices": merged.invoices,
                                       "invoice_items": merged.invoice_items,
                                       "customer_merges": lambda read: merged.outcome(read("invoices"), read("invoice_items"))},
                            once=["invoice_items"])
    return store.read("customer_merges", version)
