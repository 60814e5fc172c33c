"""Data quality: constraint reports, backfills, legacy extracts and reconciliation."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.lines import distinct_items
from dispensary.schemas import TABLE_KEYS, TABLE_SCHEMAS
from dispensary.sources.tables import spread_by

CHECKED_TABLES = ["stores", "store_settings", "admins", "suppliers", "customers", "medicines",
                  "invoices", "invoice_items", "purchases", "notifications"]

# Columns that must hold a value.
REQUIRED = {"stores": ["store_name"], "medicines": ["medicine_name"], "suppliers": ["supplier_name"],
            "notifications": ["message"], "admins": ["username"]}

# Columns whose non-NULL values may appear on one row only (exact comparison).
UNIQUE = {"medicines": ["barcode"], "stores": ["domain"], "store_settings": ["store_id"],
          "admins": ["username", "email"]}

# (table, column, referenced table, referenced key) for every foreign key.
FOREIGN_KEYS = (
    [(t, "store_id", "stores", "store_id") for t in CHECKED_TABLES if t != "stores"]
    + [("medicines", "supplier_id", "suppliers", "supplier_id"),
       ("purchases", "supplier_id", "suppliers", "supplier_id"),
       ("invoices", "customer_id", "customers", "customer_id"),
       ("invoice_items", "customer_id", "customers", "customer_id"),
       ("invoice_items", "medicine_id", "medicines", "medicine_id"),
       ("purchases", "medicine_id", "medicines", "medicine_id"),
       ("invoice_items", "invoice_id", "invoices", "invoice_id")])

# Longest text allowed per column, in characters; store_settings.phone allows 20.
LENGTH_LIMITS = {
    "store_name": 100, "medicine_name": 100, "supplier_name": 100, "customer_name": 100,
    "domain": 100, "email": 100, "barcode": 100,
    "category": 50, "city": 50, "batch_number": 50, "payment_mode": 50, "username": 50,
    "payment_status": 20, "type": 20, "role": 20,
    "phone": 15, "currency_symbol": 5,
}
LENGTH_OVERRIDES = {("store_settings", "phone"): 20}


def _violations(rows: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                       F.col(TABLE_KEYS[table]).cast("string").alias("key_value"))


def _row_rules(df: DataFrame, table: str, stores: DataFrame) -> DataFrame:
    """Missing required values, over-long text and unknown stores, found in one scan of the table."""
    def broken_if(condition, rule: str, column: str):
        return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))

    checks = [broken_if(F.col(col).isNull(), "not_null", col) for col in REQUIRED.get(table, [])]
    for col in TABLE_SCHEMAS[table].fieldNames():
        limit = LENGTH_OVERRIDES.get((table, col), LENGTH_LIMITS.get(col))
        if limit is not None:
            checks.append(broken_if(F.length(col) > limit, "length", col))
    if table != "stores":
        df = df.join(stores.select(F.col("store_id").alias("_store")).distinct(), F.col("store_id") == F.col("_store"), "left")
        checks.append(broken_if(F.col("store_id").isNotNull() & F.col("_store").isNull(), "foreign_key", "store_id"))
    key = TABLE_KEYS[table]
    broken = df.select(key, F.array_compact(F.array(*checks)).alias("v")).where(F.size("v") > 0)
    return broken.select(F.lit(table).alias("table_name"), F.explode("v").alias("x"),
                         F.col(key).cast("string").alias("key_value")) \
        .select("table_name", "x.rule", "x.column_name", "key_value")


def _repeated(df: DataFrame, column: str) -> DataFrame:
    """The values that more than one row has."""
    return spread_by(df.select(column), column).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(column)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row breaking the canonical schema, once per (table, rule, column, key).

    Each rule reads and shuffles only the columns it is about, in their own types:
    keys and unique values are counted, and references are joined to the keys
    that they name. What concerns single rows, or the few stores, is found in one scan of each table.
    """
    found = [_row_rules(tables[t], t, tables["stores"]) for t in CHECKED_TABLES]
    for t in CHECKED_TABLES:
        key = TABLE_KEYS[t]
        found.append(_violations(_repeated(tables[t], key), t, "primary_key", key))
        for col in UNIQUE.get(t, []):
            given = tables[t].where(F.col(col).isNotNull()).select(key, col)
            found.append(_violations(given.join(_repeated(given, col), col, "left_semi"), t, "unique", col))
    for t, col, target, target_key in FOREIGN_KEYS:
        if target != "stores":
            known = tables[target].select(F.col(target_key).alias("_known"))
            given = tables[t].where(F.col(col).isNotNull()).select(TABLE_KEYS[t], col)
            if target == "invoices":  # nearly as many as the lines that name them
                known, given = spread_by(known, "_known"), spread_by(given, col)
            found.append(_violations(given.join(known, F.col(col) == F.col("_known"), "left_anti"), t, "foreign_key", col))
    return functools.reduce(DataFrame.unionByName, found).distinct()


def backfill_purchase_costs(purchases: DataFrame, medicines: DataFrame) -> DataFrame:
    """Purchases with never-costed rows (cost exactly 0, product known) costed at today's price.

    Returns the purchases table plus ``backfilled``; NULL costs stay NULL and
    a 0 whose product is missing stays 0, so running it twice changes nothing.
    """
    cost = medicines.select("medicine_id", F.col("purchase_price").alias("_unit"), F.lit(True).alias("_known"))
    joined = purchases.join(cost, "medicine_id", "left")
    hit = (F.col("total_cost") == 0) & F.coalesce(F.col("_known"), F.lit(False))
    new_cost = F.when(hit, F.col("quantity") * F.coalesce(F.col("_unit"), F.lit(0))) \
        .otherwise(F.col("total_cost")).cast("decimal(21,2)")
    return joined.select(*[new_cost.alias(c) if c == "total_cost" else F.col(c) for c in purchases.columns],
                         F.coalesce(hit, F.lit(False)).alias("backfilled"))


STORE_SCOPED = ["admins", "suppliers", "customers", "medicines", "invoices", "invoice_items",
                "purchases", "notifications"]
DEFAULT_STORE_ID = 1


def backfill_store(tables: dict[str, DataFrame], stores_empty: bool) -> tuple[dict, DataFrame]:
    """Give store-less rows a store.

    With no stores at all, store 1 is created and every store-less row of the
    eight store-scoped tables joins it; store-less settings always go to store
    1. Returns (changed tables, rows assigned per table).
    """
    changed = {}
    counts = []
    spark = tables["store_settings"].sparkSession
    targets = (STORE_SCOPED if stores_empty else []) + ["store_settings"]
    for name in STORE_SCOPED + ["store_settings"]:
        df = tables[name]
        if name in targets:
            changed[name] = df.withColumn("store_id", F.coalesce(F.col("store_id"), F.lit(DEFAULT_STORE_ID)).cast("long"))
            counts.append(df.where(F.col("store_id").isNull()).agg(F.count(F.lit(1)).alias("rows_assigned"))
                          .select(F.lit(name).alias("table_name"), "rows_assigned"))
        else:
            counts.append(spark.createDataFrame([(name, 0)], "table_name string, rows_assigned long"))
    if stores_empty:
        changed["stores"] = spark.createDataFrame(
            [(DEFAULT_STORE_ID, "Default Store", None, None, True)], TABLE_SCHEMAS["stores"])
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return changed, report.select("table_name", F.col("rows_assigned").cast("long"))


# Old extract shapes and how their columns map to the canonical ones.
LEGACY_RENAMES = {"suppliers": {"address": "city"}}
COLUMN_DEFAULTS = {
    "medicines": {"purchase_price": "0", "minimum_stock_level": "10", "batch_number": "BATCH-001"},
    "invoices": {"payment_mode": "Cash", "discount": "0"},
    "purchases": {"total_cost": "0", "payment_status": "Paid"},
    "notifications": {"type": "info", "is_read": "false"},
    "store_settings": {"currency_symbol": "₹", "tax_rate": "18.00"},
    "stores": {"is_active": "true"},
}
SETTING_KEYS = ["store_name", "address", "phone", "currency_symbol", "tax_rate"]


def settings_from_key_values(kv: DataFrame) -> DataFrame:
    """Wide settings rows, one per store, from (record_id, setting_key, setting_value, store_id) rows.

    Of a key saved twice the later record counts. A key that a store never
    saved takes its default; an id is given in the order of the stores.
    """
    saved = kv.where(F.col("setting_key").isin(*SETTING_KEYS) & F.col("store_id").isNotNull())
    wide = saved.groupBy("store_id").agg(*[
        F.max_by(F.struct("setting_value"), F.when(F.col("setting_key") == key, F.col("record_id"))).alias(key)
        for key in SETTING_KEYS])
    defaults = COLUMN_DEFAULTS["store_settings"]
    columns = [F.when(F.col(key).isNotNull(), F.col(key)["setting_value"]).otherwise(F.lit(defaults.get(key))).alias(key)
               for key in SETTING_KEYS]
    # One row per store, so that a single task can number them.
    return wide.select(F.row_number().over(Window.orderBy("store_id")).cast("long").alias("id"), "store_id", *columns)


def conform_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(canonical rows, rejects) of an extract of ``table``.

    Known legacy columns are renamed, present columns are cast, and canonical
    columns that are missing entirely take their default, or NULL when they have
    none. Existing NULLs are left alone. A row with a value that does not convert
    is a reject: its key and the columns at fault.
    """
    for old, new in LEGACY_RENAMES.get(table, {}).items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    defaults, cols, faults = COLUMN_DEFAULTS.get(table, {}), [], []
    for field in TABLE_SCHEMAS[table].fields:
        if field.name in df.columns:
            given = F.when(F.trim(F.col(field.name).cast("string")) != "", F.col(field.name)) \
                if field.dataType.typeName() != "string" else F.col(field.name)
            cast = given.try_cast(field.dataType)
            faults.append(F.when(given.isNotNull() & cast.isNull(), F.lit(field.name)))
            cols.append(cast.alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).try_cast(field.dataType).alias(field.name))
    checked = df.select(*cols, F.array_compact(F.array(*faults)).alias("_faults"))
    key = TABLE_SCHEMAS[table].fieldNames()[0]
    return (checked.where(F.size("_faults") == 0).drop("_faults"),
            checked.where(F.size("_faults") > 0).select(F.col(key).alias("key"), F.col("_faults").alias("columns")))


def reconcile_invoice_totals(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Invoices whose stored net total disagrees with their lines, or cannot be checked.

    The lines are reduced to one row per invoice first; the first reason that
    applies wins: no_lines, unpriced_line, null_total, mismatch.
    """
    lines = distinct_items(items, ["invoice_id", "quantity", "price_per_unit"],
                           F.col("invoice_id").isNotNull())
    per_invoice = lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("quantity").isNull() | F.col("price_per_unit").isNull()).alias("unpriced"),
        F.sum(F.col("quantity") * F.col("price_per_unit")).alias("gross"))
    joined = invoices.select("invoice_id", "store_id", "total_amount", "discount") \
        .join(per_invoice, "invoice_id", "left")
    expected = F.greatest(F.lit(0), F.col("gross") - F.coalesce(F.col("discount"), F.lit(0))) \
        .cast("decimal(38,2)")
    reason = (F.when(F.col("n").isNull(), F.lit("no_lines"))
              .when(F.col("unpriced"), F.lit("unpriced_line"))
              .when(F.col("total_amount").isNull(), F.lit("null_total"))
              .when(F.col("total_amount") != expected, F.lit("mismatch")))
    out = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select("invoice_id", "store_id", "reason", "total_amount",
                      F.when(F.col("reason").isin("no_lines", "unpriced_line"), F.lit(None))
                      .otherwise(expected).cast("decimal(38,2)").alias("expected"))
