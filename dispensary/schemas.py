"""Declared schemas of the domain tables.

Every reader uses these instead of inference, so a file whose columns or types
drift fails loudly rather than being coerced. Money is DECIMAL(10,2), times
are TIMESTAMP_NTZ and all keys are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)
# int x money, its sum, and a money sum, as Spark widens them.
LINE_MONEY = T.DecimalType(21, 2)
TOTAL_MONEY = T.DecimalType(38, 2)

_L, _S, _I, _B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "stores": _struct(("store_id", _L), ("store_name", _S), ("domain", _S),
                      ("created_at", _TS), ("is_active", _B)),
    "store_settings": _struct(("id", _L), ("store_name", _S), ("address", _S), ("phone", _S),
                              ("currency_symbol", _S), ("tax_rate", RATE), ("updated_at", _TS),
                              ("store_id", _L)),
    "admins": _struct(("id", _L), ("username", _S), ("email", _S), ("role", _S), ("store_id", _L)),
    "suppliers": _struct(("supplier_id", _L), ("supplier_name", _S), ("phone", _S), ("city", _S),
                         ("store_id", _L)),
    "customers": _struct(("customer_id", _L), ("customer_name", _S), ("phone", _S), ("city", _S),
                         ("store_id", _L)),
    "medicines": _struct(("medicine_id", _L), ("medicine_name", _S), ("category", _S),
                         ("price", MONEY), ("stock", _I), ("supplier_id", _L),
                         ("expiry_date", _D), ("purchase_price", MONEY), ("barcode", _S),
                         ("minimum_stock_level", _I), ("batch_number", _S), ("store_id", _L)),
    "invoices": _struct(("invoice_id", _L), ("customer_id", _L), ("sale_date", _TS),
                        ("total_amount", MONEY), ("payment_mode", _S), ("discount", MONEY),
                        ("store_id", _L)),
    "invoice_items": _struct(("sale_id", _L), ("medicine_id", _L), ("customer_id", _L),
                             ("quantity", _I), ("sale_date", _D), ("invoice_id", _L),
                             ("price_per_unit", MONEY), ("store_id", _L)),
    "purchases": _struct(("purchase_id", _L), ("medicine_id", _L), ("supplier_id", _L),
                         ("quantity", _I), ("purchase_date", _D), ("total_cost", MONEY),
                         ("payment_status", _S), ("store_id", _L)),
    "notifications": _struct(("id", _L), ("message", _S), ("type", _S), ("is_read", _B),
                             ("created_at", _TS), ("store_id", _L)),
    "checkout_requests": _struct(("request_id", _L), ("store_id", _L), ("received_at", _TS),
                                 ("body", _S)),
    "medicine_changes": _struct(("change_id", _L), ("changed_at", _TS), ("action", _S),
                                ("medicine_id", _L), ("store_id", _L), ("medicine_name", _S),
                                ("category", _S), ("price", _S), ("stock", _S),
                                ("supplier_id", _S), ("expiry_date", _S),
                                ("purchase_price", _S), ("barcode", _S),
                                ("minimum_stock_level", _S), ("batch_number", _S)),
}

# Work that waits to be taken into the tables above; a location need not have it.
INBOX_SCHEMAS: dict[str, T.StructType] = {
    "cart_edits": _struct(("edit_id", _L), ("cart_id", _L), ("store_id", _L), ("edited_at", _TS),
                          ("action", _S), ("medicine_id", _L), ("quantity", _I)),
    "directory_entries": _struct(("entry_id", _L), ("kind", _S), ("name", _S), ("phone", _S),
                                 ("city", _S), ("store_id", _L)),
    "legacy_records": _struct(("record_id", _L), ("kind", _S), ("supplier_name", _S), ("contact_person", _S),
                              ("phone", _S), ("email", _S), ("address", _S), ("setting_key", _S),
                              ("setting_value", _S), ("store_id", _L)),
    "legacy_sales": _struct(("sale_id", _L), ("invoice_id", _L), ("medicine_id", _L), ("customer_id", _L),
                            ("quantity", _I), ("price_per_unit", MONEY), ("total_amount", MONEY),
                            ("sale_date", _TS), ("payment_mode", _S), ("store_id", _L)),
}
ALL_SCHEMAS = TABLE_SCHEMAS | INBOX_SCHEMAS

# First column of each table: its key.
TABLE_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in ALL_SCHEMAS.items()}

# Feeds that may deliver a row twice; copies share the key and are identical.
REDELIVERED_TABLES = ("invoice_items", "checkout_requests", "medicine_changes", "cart_edits", "directory_entries",
                      "legacy_sales")

# Column defaults of the canonical schema, applied only to omitted columns.
DEFAULT_MINIMUM_STOCK = 10
DEFAULT_BATCH = "BATCH-001"
DEFAULT_PAYMENT_MODE = "Cash"
DEFAULT_PAYMENT_STATUS = "Paid"
DEFAULT_NOTIFICATION_TYPE = "info"
DEFAULT_CURRENCY = "₹"
DEFAULT_TAX_RATE = "18.00"
WALK_IN_CUSTOMER = "Walk-in Customer"
