"""Data-quality and backfill jobs over a table location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.operators import quality
from dispensary.schemas import INBOX_SCHEMAS, REDELIVERED_TABLES, TABLE_KEYS, TABLE_SCHEMAS
from dispensary.sources.snapshot import VersionedTables, input_sources, job_root
from dispensary.sources.tables import check_schema, exists, first_delivery, load_tables, read_raw


def check_constraints(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write and return the violation report of the canonical schema."""
    t = load_tables(spark, location)
    report = quality.check_constraints({name: getattr(t, name) for name in quality.CHECKED_TABLES})
    store = VersionedTables(spark, out or job_root(spark, "check_constraints", location))
    version = store.publish(rewritten={"constraint_violations": report})
    return store.read("constraint_violations", version)


def backfill_purchase_costs(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Cost never-costed purchases at today's purchase price and publish them."""
    t = load_tables(spark, location)
    filled = quality.backfill_purchase_costs(t.purchases, t.medicines)
    store = VersionedTables(spark, out or job_root(spark, "backfill_purchase_costs", location))
    version = store.publish(rewritten={"purchases": filled.drop("backfilled"),
                                       "purchase_backfill": filled.select("purchase_id", "total_cost", "backfilled")})
    return store.read("purchase_backfill", version)


def backfill_store(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Give store-less rows a store and publish the changed tables."""
    t = load_tables(spark, location)
    names = quality.STORE_SCOPED + ["store_settings", "stores"]
    tables = {name: getattr(t, name) for name in names}
    empty = t.stores.limit(1).count() == 0
    changed, report = quality.backfill_store(tables, empty)
    store = VersionedTables(spark, out or job_root(spark, "backfill_store", location))
    version = store.publish(rewritten={**changed, "store_backfill": report},
                            base=input_sources(spark, location, names))
    return store.read("store_backfill", version)


def reconcile_invoice_totals(spark: SparkSession, location: str) -> DataFrame:
    """Invoices whose stored net total disagrees with their lines, or cannot be checked."""
    t = load_tables(spark, location)
    return quality.reconcile_invoice_totals(t.invoices, t.invoice_items)


def conform_legacy_extracts(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Bring the older system's suppliers, settings and sale lines to the canonical schema.

    Returns, per table, the rows conformed, the rows rejected for values that do
    not convert, and the columns that the extract lacked.
    """
    t = load_tables(spark, location)
    records = t.legacy_records
    suppliers = records.where(F.col("kind") == "supplier").select(
        F.col("record_id").alias("supplier_id"), "supplier_name", "contact_person", "phone", "email", "address", "store_id")
    extracts = {
        "suppliers": suppliers,
        "store_settings": quality.settings_from_key_values(records.where(F.col("kind") == "setting")),
        "invoice_items": first_delivery(t.legacy_sales, "sale_id"),
    }
    conformed, report = {}, []
    for name, df in extracts.items():
        present = {quality.LEGACY_RENAMES.get(name, {}).get(c, c) for c in df.columns}
        report.append((name, [f for f in TABLE_SCHEMAS[name].fieldNames() if f not in present]))
        conformed[name], conformed[f"{name}_rejects"] = quality.conform_table(df, name)
    store = VersionedTables(spark, out or job_root(spark, "conform_legacy_extracts", location))
    version = store.publish(rewritten=conformed, once=["invoice_items"])
    rows = [(name, store.read(name, version).count(), store.read(f"{name}_rejects", version).count(), missing)
            for name, missing in report]
    return spark.createDataFrame(rows, "table_name string, rows long, rejected long, added_columns array<string>")


# Facts laid out in time order in a snapshot, by the column reports filter on.
TIME_ORDERED = {"invoices": "sale_date", "invoice_items": "sale_date", "notifications": "created_at",
                "purchases": "purchase_date"}


def load_domain_snapshot(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Typed read of every table, repeated deliveries dropped, published as one snapshot.

    Every table's stored schema is checked against the declared one first, so
    a drifted file fails the job before anything is written. The snapshot
    becomes visible only when its manifest is written, after all tables. Work
    that waits at the location (cart edits, directory entries, legacy extracts) is taken along.
    """
    names = list(TABLE_SCHEMAS)
    for name in names:
        check_schema(spark, location, name)
    store = VersionedTables(spark, out or job_root(spark, "domain_snapshot", location))
    waiting = [name for name in INBOX_SCHEMAS if exists(spark, location, name)]
    tables = {}
    for name in [*names, *waiting]:
        raw = read_raw(spark, location, name)
        df = first_delivery(raw, TABLE_KEYS[name]) if name in REDELIVERED_TABLES else raw
        if name in TIME_ORDERED:
            # Files and row groups then cover narrow time ranges, so date filters of the
            # reports skip most of them using the Parquet min/max statistics.
            time_col = TIME_ORDERED[name]
            df = df.repartitionByRange(F.col(time_col), TABLE_KEYS[name]).sortWithinPartitions(time_col, "store_id")
        tables[name] = df
    version = store.publish(rewritten=tables, once=REDELIVERED_TABLES)
    rows = []
    for name in names:
        read = read_raw(spark, location, name).count()
        kept = store.read(name, version).count()
        rows.append((name, read, kept, read - kept))
    return spark.createDataFrame(rows, "table_name string, rows_read long, rows_kept long, repeats long")
