"""Closing the trading day of the whole chain."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import max_id
from dispensary.operators import revenue
from dispensary.operators.expiry import DEFAULT_AS_OF
from dispensary.plans.checkout_jobs import settle_checkouts
from dispensary.plans.maintenance_jobs import apply_medicine_changes, discard_expired_stock
from dispensary.schemas import TABLE_SCHEMAS
from dispensary.sources.snapshot import VersionedTables, input_sources, job_root
from dispensary.sources.tables import Tables, load_tables

CART_PRODUCT = r'"medicine_id"\s*:\s*"?(\d{1,18})'


def largest_product_id(t: Tables) -> int:
    """The largest product id that any table or waiting cart names, whether the product exists or not."""
    tables = (t.medicines, t.invoice_items, t.purchases, t.medicine_changes)
    in_carts = t.checkout_requests.select(F.array_max(F.transform(
        F.regexp_extract_all("body", F.lit(CART_PRODUCT), F.lit(1)), lambda n: n.cast("long"))).alias("medicine_id"))
    return max(max_id(df, "medicine_id") for df in (*tables, in_carts))


def nightly_close(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Apply product changes, settle waiting carts, discard expired stock; report each store's new figures.

    Each part works on the tables that the one before left, in a store of this
    run alone. All changed tables, rejects and notifications then become one
    version under ``out``, in which no cart or product change waits any longer.
    A run that stops before leaves nothing published, so the next one starts
    afresh, and closing the published tables again posts nothing twice.
    """
    root = out or job_root(spark, "nightly_close", location)
    work = f"{root}/runs/{uuid.uuid4().hex}"
    steps = VersionedTables(spark, work)
    steps.publish(base=input_sources(spark, location, TABLE_SCHEMAS))
    apply_medicine_changes(spark, work, out=work, ids_above=largest_product_id(load_tables(spark, location)))
    settled = settle_checkouts(spark, work, out=work)
    discard_expired_stock(spark, work, as_of, out=work)
    VersionedTables(spark, root).publish(base=steps.sources(), rewritten={
        queue: spark.createDataFrame([], TABLE_SCHEMAS[queue]) for queue in ("medicine_changes", "checkout_requests")})

    t = load_tables(spark, root)
    figures = revenue.dashboard_kpis(t.invoices, t.invoice_items, t.medicines)
    carts = settled.groupBy(F.col("store_id").alias("cart_store")).agg(
        F.count_if("accepted").alias("carts_accepted"), F.count_if(~F.col("accepted")).alias("carts_rejected"))
    closed = figures.join(carts, F.col("store_id").eqNullSafe(F.col("cart_store")), "full_outer")

    def or_zero(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(dict(closed.dtypes)[name]).alias(name)

    return closed.select(F.coalesce("store_id", "cart_store").alias("store_id"), *[or_zero(c) for c in (
        "total_sales", "total_medicines", "cogs", "net_profit", "low_stock_count", "carts_accepted", "carts_rejected")])
