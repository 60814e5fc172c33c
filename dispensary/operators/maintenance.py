"""Batch changes to the master data: deletes, settings, directory entries, logins.

Single-record forms become change batches: each operator takes the current
table and a DataFrame of requests, and returns the outcome per request plus
the new table. Requests are joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ids import assign_ids, max_id
from dispensary.operators.expiry import expiry_buckets
from dispensary.schemas import DEFAULT_CURRENCY, DEFAULT_TAX_RATE
from dispensary.sources.snapshot import checkpoint_cut
from dispensary.sources.tables import first_delivery


def guarded_delete(table: DataFrame, key: str, requested: DataFrame,
                   blockers: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Delete requested keys unless another table still names them.

    Returns (outcome per distinct requested key: 'absent', 'refused' or
    'deleted'; the table without the deleted rows). The outcome is
    materialised, so that both results look for references only once.
    """
    ids = requested.select(F.col(requested.columns[0]).cast("long").alias(key)).distinct()
    present = checkpoint_cut(ids.join(table.select(key), key, "left_semi"))
    named = None
    for b in blockers:
        refs = b.select(key).where(F.col(key).isNotNull())
        named = refs if named is None else named.unionByName(refs)
    blocked = present.join(named, key, "left_semi").withColumn("_blocked", F.lit(True))
    outcome = checkpoint_cut(ids.join(present.withColumn("_present", F.lit(True)), key, "left")
                             .join(blocked, key, "left").select(
        key, F.when(F.col("_present").isNull(), F.lit("absent"))
        .when(F.col("_blocked"), F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome")))
    gone = outcome.where(F.col("outcome") == "deleted").select(key)
    return outcome, table.join(gone, key, "left_anti")


def delete_suppliers(suppliers: DataFrame, medicines: DataFrame, purchases: DataFrame,
                     ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete suppliers no product or purchase names, whatever its store."""
    return guarded_delete(suppliers, "supplier_id", ids, [medicines, purchases])


def delete_customers(customers: DataFrame, invoices: DataFrame, items: DataFrame,
                     ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete customers no invoice or sale line names."""
    return guarded_delete(customers, "customer_id", ids, [invoices, items])


def discard_expired_stock(medicines: DataFrame, items: DataFrame, purchases: DataFrame,
                          as_of) -> tuple[DataFrame, DataFrame]:
    """Delete expired in-stock products unless a sale line or purchase names them."""
    expired = checkpoint_cut(expiry_buckets(medicines, as_of).where(F.col("bucket") == "expired")
                             .select("medicine_id", "store_id"))
    outcome, remaining = guarded_delete(medicines, "medicine_id", expired.select("medicine_id"),
                                        [items, purchases])
    return outcome.join(expired, "medicine_id").select("medicine_id", "store_id", "outcome"), remaining


SETTING_FIELDS = ["store_name", "address", "phone", "currency_symbol", "tax_rate"]


def upsert_settings(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert or overwrite each store's settings row from its latest change.

    ``changes`` has store_id, changed_at and the five fields (an omitted field
    is NULL and overwrites). Rows of stores without changes, including the
    one without a store, are kept as they are; new rows get new ids.
    """
    latest = changes.groupBy("store_id").agg(
        F.max_by(F.struct(*SETTING_FIELDS, "changed_at"), "changed_at").alias("c"))
    latest = latest.select("store_id", *[F.col(f"c.{f}").alias(f) for f in SETTING_FIELDS],
                           F.col("c.changed_at").alias("updated_at"))
    keep = settings.join(latest.select("store_id"), "store_id", "left_anti")
    existing = settings.select("id", "store_id").where(F.col("store_id").isNotNull())
    changed = latest.join(existing, "store_id", "left")
    fresh = assign_ids(changed.where(F.col("id").isNull()).drop("id"), ["store_id"],
                       F.lit(max_id(settings, "id")), "id")
    cols = ["id", *SETTING_FIELDS, "updated_at", "store_id"]
    rows = changed.where(F.col("id").isNotNull()).select(*cols).unionByName(fresh.select(*cols))
    return keep.select(*cols).unionByName(rows.select(
        "id", "store_name", "address", "phone", "currency_symbol",
        F.col("tax_rate").cast("decimal(5,2)").alias("tax_rate"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"), "store_id"))


def effective_settings(stores: DataFrame, settings: DataFrame) -> DataFrame:
    """Per store its saved settings row as stored, or the defaults when it has none."""
    saved = settings.where(F.col("store_id").isNotNull()).select(
        "store_id", *[F.col(f).alias(f"s_{f}") for f in SETTING_FIELDS], F.lit(True).alias("has"))
    joined = stores.select("store_id", F.col("store_name").alias("own_name")).join(saved, "store_id", "left")
    has = F.coalesce(F.col("has"), F.lit(False))

    def pick(field, default):
        return F.when(has, F.col(f"s_{field}")).otherwise(default)

    return joined.select(
        "store_id", has.alias("has_settings"),
        pick("store_name", F.col("own_name")).alias("store_name"),
        pick("address", F.lit("")).alias("address"),
        pick("phone", F.lit("")).alias("phone"),
        pick("currency_symbol", F.lit(DEFAULT_CURRENCY)).alias("currency_symbol"),
        pick("tax_rate", F.lit(DEFAULT_TAX_RATE).cast("decimal(5,2)")).alias("tax_rate"))


def attach_user_store(records: DataFrame, admins: DataFrame) -> DataFrame:
    """Store and role of records carrying a username or an email, matched exactly.

    ``records`` has (kind, key) with kind 'username' or 'email'. The admins
    table is unpivoted to the same (kind, key) shape so one equi-join serves
    both kinds. An empty or missing role means 'admin'.
    """
    role = F.when(F.col("role").isNull() | (F.col("role") == ""), F.lit("admin")).otherwise(F.col("role"))
    logins = admins.select(F.lit("username").alias("kind"), F.col("username").alias("key"),
                           F.col("id").alias("admin_id"), "store_id", role.alias("role")) \
        .unionByName(admins.where(F.col("email").isNotNull()).select(
            F.lit("email").alias("kind"), F.col("email").alias("key"), F.col("id").alias("admin_id"),
            "store_id", role.alias("role")))
    distinct = records.select("kind", "key").distinct()
    return distinct.join(logins, ["kind", "key"], "left").select("kind", "key", "admin_id", "store_id", "role")


MOST_CHARS = {"name": 100, "phone": 15, "city": 50}
DIRECTORY_TABLES = {"supplier": "suppliers", "customer": "customers"}


def check_directory_entries(entries: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct entries with the first reason to reject them, NULL for good ones.

    An entry must be a supplier or a customer, belong to a known store or to
    none, and keep the length limits; a supplier needs a name.
    """
    known = stores.select("store_id", F.lit(True).alias("known"))
    no_name = F.coalesce(F.trim("name"), F.lit("")) == ""
    reason = F.when(~F.coalesce(F.col("kind").isin(*DIRECTORY_TABLES), F.lit(False)), F.lit("unknown_kind")) \
        .when((F.col("kind") == "supplier") & no_name, F.lit("missing_name"))
    for col, limit in MOST_CHARS.items():
        reason = reason.when(F.char_length(col) > limit, F.lit(f"too_long_{col}"))
    reason = reason.when(F.col("store_id").isNotNull() & F.col("known").isNull(), F.lit("unknown_store"))
    return first_delivery(entries, "entry_id").join(F.broadcast(known), "store_id", "left") \
        .withColumn("reason", reason).drop("known")


def insert_directory_entries(table: DataFrame, checked: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(new rows of ``table``, entry_id and new_id of each): the good entries of a kind, with new ids.

    Repeated names are allowed; ids go on from the table's largest.
    """
    key = f"{kind}_id"
    good = assign_ids(checked.where((F.col("kind") == kind) & F.col("reason").isNull()), ["entry_id"],
                      F.lit(max_id(table, key)), key).withColumnRenamed("name", f"{kind}_name")
    return good.select(*table.columns), good.select("entry_id", F.col(key).alias("new_id"))
