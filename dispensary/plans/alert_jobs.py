"""Alert and notification jobs over a table location.

Jobs that change a table publish a new version under ``out`` (by default a
folder of the job under the cluster's shared ``spark.checkpoint.dir``) and
return their result read back from the published files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.ids import max_id
from dispensary.operators import alerts
from dispensary.operators.alerts import DEFAULT_AS_OF, HIGH_VALUE_THRESHOLD
from dispensary.sources.snapshot import VersionedTables, input_sources, job_root
from dispensary.sources.tables import load_tables


def high_value_alerts(spark: SparkSession, location: str, threshold=HIGH_VALUE_THRESHOLD,
                      out: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alert on high-value invoices and append the alerts to notifications, unread.

    An alert has its invoice's time, or ``as_of`` if the invoice has none.
    """
    t = load_tables(spark, location)
    found = alerts.high_value_alerts(t.invoices, threshold)
    store = VersionedTables(spark, out or job_root(spark, "high_value_alerts", location))
    base = input_sources(spark, location, ["notifications"])
    times = t.invoices.where(F.col("total_amount") >= F.lit(threshold)).groupBy("invoice_id").agg(
        F.coalesce(F.min("sale_date"), F.lit(as_of).cast("timestamp_ntz")).alias("created_at"))
    fresh = found.join(times, "invoice_id")
    rows = alerts.notification_rows(fresh, ["invoice_id"],
                                    max_id(t.notifications, "id"))
    version = store.publish(rewritten={"high_value_alerts": found},
                            appended={"notifications": rows}, base=base)
    return store.read("high_value_alerts", version)


def notification_feed(spark: SparkSession, location: str, unread_only: bool = True,
                      k: int = 10) -> DataFrame:
    """The k newest notifications, unread only by default."""
    return alerts.notification_feed(load_tables(spark, location).notifications, unread_only, k)


def unread_count(spark: SparkSession, location: str) -> DataFrame:
    """Unread notifications per store."""
    return alerts.unread_count(load_tables(spark, location).notifications)


def mark_notifications_read(spark: SparkSession, location: str, ids: DataFrame | None = None,
                            out: str | None = None) -> DataFrame:
    """Mark notifications read and publish the updated table."""
    t = load_tables(spark, location)
    store = VersionedTables(spark, out or job_root(spark, "mark_notifications_read", location))
    version = store.publish(rewritten={"notifications": alerts.mark_read(t.notifications, ids)})
    return store.read("notifications", version).select("id", "is_read")


def alert_digest(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Per store, up to k low-stock then k expiry entries with the badge text."""
    t = load_tables(spark, location)
    return alerts.alert_digest(t.medicines, t.suppliers, as_of, k)
