"""Applying the product change feed (add, update, delete) to the catalogue.

Form submissions arrive as raw text. Each is validated on its own (action,
values) and then against the catalogue *as it stands at that moment*, in
(changed_at, change_id) order: an update or delete needs a live product of
the same store, a barcode may be held by one product only, and a product
named by a sale line or purchase cannot be deleted.

Most of this needs no order: a product dies with its first delete unless sales or
purchases name it, and a barcode that only one product ever has or asks for is free. What is
left are changes that compete for a barcode. They are decided in rounds. From what
is decided so far, each round tells for every barcode and moment which products
surely hold it and which possibly do; a change is rejected if another product surely
holds its barcode, and applied if none possibly does. The earliest waiting change can always be
decided, and usually nearly all can. Every step is a join, an aggregation or a
running sum that is spread over tasks even if one barcode or product has most of the changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ids import assign_ids_in_order
from dispensary.functions.ranking import running_total
from dispensary.functions.windows import next_numbers, running_sums
from dispensary.sources.snapshot import GONE, checkpoint_cut
from dispensary.sources.tables import first_delivery
from dispensary.schemas import DEFAULT_BATCH, DEFAULT_MINIMUM_STOCK

ACTIONS = ("add", "update", "delete")

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), F.round(text.try_cast("decimal(38,6)"), 2).try_cast("decimal(10,2)"))


def _integer(text: Column, kind: str) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(kind))


def _date(text: Column) -> Column:
    return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes with trimmed, typed values and their order-free flaws.

    ``bad_action`` and ``bad_value`` are decided here; the remaining reasons
    depend on the catalogue at the moment of the change.
    """
    texts = ("medicine_name", "category", "price", "stock", "supplier_id", "expiry_date",
             "purchase_price", "barcode", "minimum_stock_level", "batch_number")
    c = first_delivery(changes, "change_id").withColumns(
        {"action": F.lower(_trim(F.col("action")))} | {name: _trim(F.col(name)) for name in texts})
    action = F.col("action")
    t = {name: F.col(name) for name in texts}

    def carried_bad(text: Column, parsed: Column) -> Column:
        return text.isNotNull() & parsed.isNull()

    price = _decimal(t["price"])
    stock = _integer(t["stock"], "int")
    supplier = F.when(t["supplier_id"] == "", F.lit(None)).otherwise(_integer(t["supplier_id"], "bigint"))
    expiry = _date(t["expiry_date"])
    cost_text = t["purchase_price"]
    cost = _decimal(cost_text)
    minimum = _integer(t["minimum_stock_level"], "int")
    barcode = F.when(t["barcode"] == "", F.lit(None)).otherwise(t["barcode"])
    is_add = action == "add"
    bad_value = (
        t["medicine_name"].isNull() | (t["medicine_name"] == "")
        | carried_bad(t["price"], price) | carried_bad(t["stock"], stock)
        | (t["supplier_id"].isNotNull() & (t["supplier_id"] != "") & supplier.isNull())
        | carried_bad(t["expiry_date"], expiry)
        | (cost_text.isNotNull() & ~(is_add & (cost_text == "")) & cost.isNull())
        | (is_add & t["minimum_stock_level"].isNotNull() & (t["minimum_stock_level"] != "")
           & minimum.isNull())
        | F.coalesce(price < 0, F.lit(False)) | F.coalesce(stock < 0, F.lit(False)))
    return c.select(
        "change_id", "changed_at", action.alias("action"),
        F.when(is_add, F.lit(None)).otherwise(F.col("medicine_id")).alias("medicine_id"), "store_id",
        (~F.coalesce(action.isin(*ACTIONS), F.lit(False))).alias("bad_action"),
        F.when(action == "delete", F.lit(False)).otherwise(F.coalesce(bad_value, F.lit(True)))
        .alias("bad_value"),
        t["medicine_name"].alias("medicine_name"), t["category"].alias("category"),
        price.alias("price"), stock.alias("stock"), supplier.alias("supplier_id"),
        expiry.alias("expiry_date"),
        F.when(is_add & (F.coalesce(cost_text, F.lit("")) == ""), F.lit(0).cast("decimal(10,2)"))
        .otherwise(cost).alias("purchase_price"),
        F.when(action == "delete", F.lit(None)).otherwise(barcode).alias("barcode"),
        F.coalesce(minimum, F.lit(DEFAULT_MINIMUM_STOCK)).alias("minimum_stock_level"),
        F.coalesce(F.when(t["batch_number"] != "", t["batch_number"]), F.lit(DEFAULT_BATCH))
        .alias("batch_number"))


def decide_changes(parsed: DataFrame, medicines: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Outcome of every distinct change: applied, or rejected with the first reason."""
    needed = parsed.select("change_id", "changed_at", "action", "medicine_id", "store_id", "barcode", "bad_action", "bad_value")
    placed = running_total(needed, [], [F.col("changed_at"), F.col("change_id")], F.lit(1), "place").drop("changed_at")
    products = medicines.select("medicine_id", F.col("store_id").alias("_store"), F.col("barcode").alias("_held"))
    named = placed.join(products.drop("_held").withColumn("_found", F.lit(True)), "medicine_id", "left") \
        .withColumn("known", F.coalesce("_found", F.lit(False)) & F.col("_store").eqNullSafe(F.col("store_id")))
    deletes = named.where((F.col("action") == "delete") & F.col("known")).groupBy("medicine_id").agg(F.min("place").alias("first"))
    used = referenced_ids.select("medicine_id").join(deletes, "medicine_id", "left_semi").distinct().withColumn("used", F.lit(True))
    deletes = checkpoint_cut(deletes.join(used, "medicine_id", "left").select(
        "medicine_id", "used", F.when(F.col("used").isNull(), F.col("first")).alias("died")))
    alive = F.col("known") & (F.col("died").isNull() | (F.col("place") <= F.col("died")))
    reason = (F.when(F.col("bad_action"), "bad_action")
              .when((F.col("action") != "add") & ~alive, "unknown_product")
              .when(F.col("bad_value"), "bad_value")
              .when((F.col("action") == "delete") & F.col("used"), "referenced"))
    judged = checkpoint_cut(named.join(deletes, "medicine_id", "left").select(
        "change_id", "place", "action", "barcode", reason.alias("reason"),
        F.coalesce(F.col("medicine_id").cast("string"), F.concat(F.lit("new "), F.col("place").cast("string"))).alias("owner")))
    taken = _taken_barcodes(judged.where(F.col("reason").isNull()), products, deletes)
    decided = judged.join(taken.withColumn("taken", F.lit("duplicate_barcode")), "place", "left") \
        .withColumn("reason", F.coalesce("reason", "taken"))
    return decided.select("change_id", F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("outcome"), "reason")


def _taken_barcodes(valid: DataFrame, products: DataFrame, deletes: DataFrame) -> DataFrame:
    """(place) of the otherwise valid changes whose barcode another product holds at that moment."""
    writes = valid.where(F.col("action") != "delete").select("owner", "place", "barcode")
    claims = writes.where(F.col("barcode").isNotNull())
    owner = F.col("medicine_id").cast("string").alias("owner")
    wanted = claims.select("barcode").distinct()
    at_first = products.where(F.col("_held").isNotNull()).select(owner, F.lit(0).cast("long").alias("place"),
                                                                 F.col("_held").alias("barcode"))
    held = at_first.join(wanted, "barcode", "left_semi")
    contested = checkpoint_cut(claims.select("barcode", "owner").unionByName(held.select("barcode", "owner")).groupBy("barcode")
                               .agg(F.min("owner").alias("a"), F.max("owner").alias("b")).where("a != b").select("barcode"))
    # The history of every product that has or asks for a contested barcode; other barcodes only end what it had.
    involved = claims.select("barcode", "owner").unionByName(held.select("barcode", "owner")) \
        .join(contested, "barcode", "left_semi").select("owner").distinct()
    ends = deletes.where(F.col("died").isNotNull()).select(owner, F.col("died").alias("place"), F.lit(None).cast("string").alias("barcode"))
    history = held.select("owner", "place", "barcode").unionByName(writes).unionByName(ends).join(involved, "owner", "left_semi") \
        .join(contested.withColumn("open", F.lit(True)), "barcode", "left")
    events = checkpoint_cut(history.select(
        "owner", "place", F.when(F.col("open"), F.col("barcode")).alias("barcode"),
        F.when(F.col("open").isNull() | (F.col("place") == 0), F.lit(True)).alias("applied")))
    while not events.where("applied is null").isEmpty():
        events = checkpoint_cut(_decide_round(events))
    return events.where(~F.col("applied")).select("place")


def _decide_round(events: DataFrame) -> DataFrame:
    """Decide the changes whose barcode surely is, or surely is not, another product's at their moment."""
    live = next_numbers(events.where(F.coalesce("applied", F.lit(True))), ["owner"], "place",
                        {"next_any": F.lit(True), "next_sure": F.coalesce("applied", F.lit(False))})
    sure = F.when(F.col("applied"), 1).otherwise(0)

    def point(place: str, possible: int, surely: Column) -> Column:
        return F.struct(F.col(place).alias("place"), F.lit(possible).alias("possible"), surely.alias("surely"))

    points = live.where(F.col("barcode").isNotNull()).select("barcode", "owner", F.explode(F.array(
        point("place", 1, sure), point("next_sure", -1, F.lit(0)), point("next_any", 0, -sure))).alias("p")) \
        .where(F.col("p.place").isNotNull()).groupBy("barcode", "owner", "p.place") \
        .agg(F.sum("p.possible").alias("possible"), F.sum("p.surely").alias("surely"))
    sums = running_sums(points, ["barcode"], "place", {"all_possible": F.col("possible"), "all_sure": F.col("surely")})
    sums = running_sums(sums, ["barcode", "owner"], "place", {"own_possible": F.col("possible"), "own_sure": F.col("surely")})
    others = sums.select("owner", "place", "barcode", (F.col("all_sure") > F.col("own_sure")).alias("taken"),
                         (F.col("all_possible") == F.col("own_possible")).alias("free"))
    verdict = F.when(F.col("taken"), False).when(F.col("free"), True)
    return events.join(others, ["owner", "place", "barcode"], "left").select(
        "owner", "place", "barcode", F.coalesce("applied", verdict).alias("applied"))


def apply_changes(parsed: DataFrame, outcomes: DataFrame, medicines: DataFrame,
                  next_id: int) -> tuple[DataFrame, DataFrame]:
    """(changed products, added products) from the applied changes.

    Deleted products are marked by the column ``_gone``, the last applied update of a product sets its
    eight editable columns, and each applied add becomes a new product with a
    new id above ``next_id``, numbered in change order. The added ones are among the changed.
    """
    applied = parsed.join(outcomes.where(F.col("outcome") == "applied").select("change_id"),
                          "change_id", "left_semi")
    order = F.struct("changed_at", "change_id")
    editable = ["medicine_name", "category", "price", "stock", "supplier_id", "expiry_date",
                "purchase_price", "barcode"]
    last = applied.where(F.col("action") != "add").groupBy("medicine_id").agg(
        F.max_by(F.struct("action", *editable), order).alias("u"))
    changed = medicines.join(last, "medicine_id").select(*[
        F.col(f"u.{c}").alias(c) if c in editable else F.col(c) for c in medicines.columns],
        (F.col("u.action") == "delete").alias(GONE))
    adds = assign_ids_in_order(applied.where(F.col("action") == "add"), "changed_at", ["change_id"],
                               F.lit(next_id), "new_id")
    added = adds.select(F.col("new_id").alias("medicine_id"), "medicine_name", "category", "price", "stock",
                        "supplier_id", "expiry_date", "purchase_price", "barcode", "minimum_stock_level",
                        "batch_number", "store_id", "change_id", "changed_at")
    new = added.drop("change_id", "changed_at").withColumn(GONE, F.lit(False))
    return changed.unionByName(new), added
