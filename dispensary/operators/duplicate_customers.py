"""Customers registered more than once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.expressions import trimmed
from dispensary.functions.lines import distinct_items
from dispensary.sources.tables import first_delivery, spread_by

SHARES = 16  # that the invoices and sale lines of one customer are dealt into


class MergedCustomers(NamedTuple):
    """The kept customers with how many records each had, and the three tables after the merge."""

    kept: DataFrame
    customers: DataFrame
    invoices: DataFrame
    invoice_items: DataFrame

    def outcome(self, invoices: DataFrame, items: DataFrame) -> DataFrame:
        """The outcome per kept customer, with its references counted in the merged ``invoices`` and ``items``.

        Once these tables are written, counting needs one column of them and relinks nothing again.
        """
        def references(rows: DataFrame, count: str) -> DataFrame:
            return rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias(count))

        return self.kept.join(references(invoices, "invoices"), "customer_id", "left") \
            .join(references(distinct_items(items, ["customer_id"]), "sale_lines"), "customer_id", "left") \
            .fillna(0, ["invoices", "sale_lines"])


def merge_duplicate_customers(customers: DataFrame, invoices: DataFrame, items: DataFrame) -> MergedCustomers:
    """Fold the records of one buyer into that with the lowest id, and point invoices and sale lines to it.

    A buyer is known by store and name, ignoring case and blanks at the ends;
    records without either stay alone. The buyer's phone is the latest
    registered one that is not empty. The rows of one customer are dealt into
    shares before they meet the folded ids, so a buyer with a third of all
    invoices is no hot key.
    """
    name = F.lower(trimmed(F.col("customer_name")))
    known = F.col("store_id").isNotNull() & (F.coalesce(name, F.lit("")) != "")
    keyed = customers.withColumn("buyer", F.when(known, name)) \
        .withColumn("alone", F.when(~known, F.col("customer_id")))
    buyers = keyed.groupBy("store_id", "buyer", "alone").agg(
        F.min("customer_id").alias("kept_id"),
        F.max_by("phone", F.when(F.col("phone") != "", F.col("customer_id"))).alias("latest_phone"),
        F.count(F.lit(1)).alias("merged"))
    folded = keyed.join(buyers.where(F.col("merged") > 1).select("store_id", "buyer", "kept_id"), ["store_id", "buyer"]) \
        .where(F.col("customer_id") != F.col("kept_id")).select("customer_id", "kept_id")

    def in_shares(rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumn("share", F.pmod(F.hash(key), F.lit(SHARES)))

    def relinked_table(dealt: DataFrame) -> DataFrame:
        shares = folded.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        return dealt.join(shares, ["customer_id", "share"], "left") \
            .withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*dealt.drop("share").columns)

    # Copies of a sale line name the same customer, so they are dropped where that customer's rows are relinked.
    lines = in_shares(items, "sale_id")
    once = first_delivery(lines, "sale_id", by=["customer_id", "share"])
    once = spread_by(once, "customer_id", "share") if once is lines else once
    kept = customers.join(buyers.select(F.col("kept_id").alias("customer_id"), "latest_phone", "merged"), "customer_id") \
        .withColumn("phone", F.coalesce("latest_phone", "phone"))
    return MergedCustomers(kept.select("customer_id", "phone", "merged"), kept.select(*customers.columns),
                           relinked_table(spread_by(in_shares(invoices, "invoice_id"), "customer_id", "share")),
                           relinked_table(once))
