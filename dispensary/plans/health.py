"""Chain-wide store health review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.expressions import money_sum
from dispensary.operators.alerts import unread_count
from dispensary.operators.expiry import DEFAULT_AS_OF, expiry_exposure
from dispensary.operators.revenue import dashboard_kpis
from dispensary.sources.tables import load_tables


def store_health(stores: DataFrame, invoices: DataFrame, items: DataFrame, medicines: DataFrame,
                 purchases: DataFrame, notifications: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per store: revenue, profit, stock and expiry risk, pending payments, unread alerts.

    Every figure is a per-store aggregate, so the final joins meet one row per
    store on each side; a store missing from a figure's source reports 0.
    """
    kpis = dashboard_kpis(invoices, items, medicines).select("store_id", "total_sales", "net_profit",
                                                            "low_stock_count")
    exposure = expiry_exposure(medicines, as_of).select("store_id", "expired_loss", "critical_risk")
    pending = purchases.where(F.col("payment_status") == "Pending").groupBy("store_id").agg(
        money_sum(F.coalesce(F.col("total_cost"), F.lit(0))).alias("pending_purchases"))
    unread = unread_count(notifications)
    out = stores.select("store_id", "store_name", "is_active")
    for part in (kpis, exposure, pending, unread):
        out = out.join(part, "store_id", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    return out.select(
        "store_id", "store_name", "is_active",
        F.coalesce("total_sales", zero).alias("total_sales"),
        F.coalesce("net_profit", zero).alias("net_profit"),
        F.coalesce("low_stock_count", F.lit(0)).cast("long").alias("low_stock_count"),
        F.coalesce("expired_loss", zero).alias("expired_loss"),
        F.coalesce("critical_risk", zero).alias("critical_risk"),
        F.coalesce("pending_purchases", zero).alias("pending_purchases"),
        F.coalesce("unread", F.lit(0)).cast("long").alias("unread"))


def store_health_report(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per outlet for chain-wide review (see ``store_health``)."""
    t = load_tables(spark, location)
    return store_health(t.stores, t.invoices, t.invoice_items, t.medicines, t.purchases,
                        t.notifications, as_of)
