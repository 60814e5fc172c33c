"""Moving stock that nears its expiry to where it runs short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.functions.expressions import as_of_date, min_stock, trimmed
from dispensary.functions.ranking import running_total
from dispensary.operators.expiry import DEFAULT_AS_OF
from dispensary.sources.snapshot import checkpoint_cut

def _queue(listings: DataFrame, order: list[str], units: Column, limit: DataFrame, name: str) -> DataFrame:
    """(item, start, name): where each listing's units begin in its item's queue, and the listing with their end."""
    queued = running_total(listings.withColumn("units", units.cast("long")), ["item"],
                           [F.col(c) for c in order], F.col("units"), "end").join(limit, "item")
    return queued.withColumn("start", F.col("end") - F.col("units")).where(F.col("start") < F.col("most")).select(
        "item", "start", F.struct("medicine_id", "store_id", F.least("end", "most").alias("end")).alias(name))


def plan_stock_transfers(medicines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Units to move from products near expiry with stock to spare to listings of the same item that run short.

    Listings are the same item when their names are equal but for case and
    blanks at the ends. Offers (stock above the minimum, earliest expiry first)
    and needs (stock below it, lowest stock first) are each laid end to end as
    one queue of units; an offer serves the needs that lie opposite to it. The
    queues are summed in range partitions, and so are the numbers of offers and
    needs begun at each place, which tell the two that lie there. An item sold
    everywhere thus does not end up in one task, however many units it has.
    """
    today = as_of_date(as_of)
    spare = F.col("stock").cast("long") - F.col("minimum")
    listings = medicines.where(F.col("store_id").isNotNull() & F.col("stock").isNotNull()).select(
        F.lower(trimmed(F.col("medicine_name"))).alias("item"), "medicine_id", "store_id", "stock", "expiry_date",
        min_stock().alias("minimum")).where(F.col("item") != "")
    senders = listings.where((F.col("expiry_date") >= today) & (F.col("expiry_date") <= F.date_add(today, days))
                             & (spare > 0))
    receivers = listings.where(spare < 0)
    limit = senders.groupBy("item").agg(F.sum(spare).alias("offered")) \
        .join(receivers.groupBy("item").agg(F.sum(-spare).alias("needed")), "item") \
        .select("item", F.least("offered", "needed").alias("most"))
    offers = _queue(senders, ["expiry_date", "medicine_id"], spare, limit, "offer")
    needs = _queue(receivers, ["stock", "medicine_id"], -spare, limit, "need")
    places = offers.unionByName(needs, allowMissingColumns=True).groupBy("item", "start") \
        .agg(F.max("offer").alias("offer"), F.max("need").alias("need"))  # one of each at most, as none is empty
    # One running sum counts both: needs in its lower 31 bits, offers above them.
    begun = F.when(F.col("offer").isNotNull(), F.lit(1 << 31)).otherwise(0) + F.col("need").isNotNull().cast("long")
    places = checkpoint_cut(running_total(places, ["item"], [F.col("start")], begun, "begun").select(
        "item", "start", "offer", "need", F.shiftright("begun", 31).alias("nth_offer"),
        F.col("begun").bitwiseAND((1 << 31) - 1).alias("nth_need")))
    moved = places.select("item", "start", "nth_offer", "nth_need") \
        .join(places.where("offer is not null").select("item", "nth_offer", "offer"), ["item", "nth_offer"]) \
        .join(places.where("need is not null").select("item", "nth_need", "need"), ["item", "nth_need"])
    return moved.select(
        F.col("offer.medicine_id").alias("from_medicine_id"), F.col("need.medicine_id").alias("to_medicine_id"),
        F.col("offer.store_id").alias("from_store_id"), F.col("need.store_id").alias("to_store_id"),
        (F.least("offer.end", "need.end") - F.col("start")).alias("units"))
