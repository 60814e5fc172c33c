"""Search boxes and list filters.

Two matching dialects exist. The search boxes trim the term, need at least
two characters, and match case-insensitively anywhere in a field, with ``%``
and ``_`` acting as wildcards and a backslash escaping the next character.
The screen filters match a literal, untrimmed substring, ignoring case. A
NULL field never matches in either dialect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.functions.expressions import (ilike_contains, label_or, like_contains_pattern,
                                              literal_contains, search_pattern_col, search_term, trimmed, ymd)
from dispensary.functions.ranking import top_k, top_k_per_group
from dispensary.operators.customers import customer_directory
from dispensary.operators.inventory import inventory_listing, sellable_catalog

SEARCH_HITS = 5
CATALOG_PAGE = 50
SCAN_CANDIDATES = 10
# Largest number of search terms broadcast to the matching tasks at once.
MAX_TERMS_PER_PASS = 20000


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


# ----------------------------------------------------------- search boxes

def _box(df: DataFrame, fields: list[str], term: str | None) -> DataFrame:
    """Rows matching the term in any field; none when the term is too short."""
    t = search_term(term)
    if t is None:
        return df.where(F.lit(False))
    pattern = like_contains_pattern(t)
    return df.where(_any([ilike_contains(F.col(f), pattern) for f in fields]))


def search_products(medicines: DataFrame, term: str, k: int = SEARCH_HITS) -> DataFrame:
    """Products whose name, barcode or category matches; the k lowest ids."""
    cols = [F.col("medicine_id").alias("id"), F.col("medicine_name").alias("name"), "category",
            "stock", "price"]
    hits = _box(medicines, ["medicine_name", "barcode", "category"], term)
    return top_k(hits.select(*cols), [F.col("id").asc()], k).select("rank", "id", "name", "category",
                                                                      "stock", "price")


def newest_first() -> list[Column]:
    return [F.col("sale_date").desc_nulls_first(), F.col("id").desc()]


def search_invoices(invoices: DataFrame, customers: DataFrame, term: str,
                    k: int = SEARCH_HITS) -> DataFrame:
    """Invoices whose number or buyer name matches; the k newest.

    Names are matched once per customer. The k newest invoices of the matching
    buyers and the k newest with a matching number hold the answer.
    """
    names = customers.select("customer_id", "customer_name")
    rows = invoices.select(F.col("invoice_id").alias("id"), "customer_id", "total_amount", "sale_date")
    by_name = rows.join(_box(names, ["customer_name"], term), "customer_id", "left_semi")
    by_number = _box(rows.withColumn("number", F.col("id").cast("string")), ["number"], term).drop("number")
    hits = top_k(by_name, newest_first(), k).unionByName(top_k(by_number, newest_first(), k)).drop("rank").distinct()
    head = top_k(hits.join(names, "customer_id", "left"), newest_first(), k)
    return head.select("rank", "id", label_or(F.col("customer_name"), "Walk-in").alias("customer"),
                       F.col("total_amount").alias("amount"), ymd(F.col("sale_date")).alias("date"))


def search_customers(customers: DataFrame, term: str, k: int = SEARCH_HITS) -> DataFrame:
    """Customers whose name or phone matches; the k lowest ids."""
    cols = [F.col("customer_id").alias("id"), F.col("customer_name").alias("name"), "phone", "city"]
    hits = _box(customers, ["customer_name", "phone"], term)
    return top_k(hits.select(*cols), [F.col("id").asc()], k).select("rank", "id", "name", "phone", "city")


def search_suppliers(suppliers: DataFrame, term: str, k: int = SEARCH_HITS) -> DataFrame:
    """Suppliers whose name or phone matches; the k lowest ids."""
    cols = [F.col("supplier_id").alias("id"), F.col("supplier_name").alias("name"), "phone", "city"]
    hits = _box(suppliers, ["supplier_name", "phone"], term)
    return top_k(hits.select(*cols), [F.col("id").asc()], k).select("rank", "id", "name", "phone", "city")


def _pieces(low: Column, g: int) -> Column:
    """All substrings of length g of a string (empty when it is shorter)."""
    def piece(j):
        return F.substring(low, j, g)
    return F.when(F.length(low) >= g, F.transform(F.sequence(F.lit(1), F.length(low) - g + 1), piece)) \
        .otherwise(F.array().cast("array<string>"))


def _term_matches(rows: DataFrame, fields: list[str], literal: DataFrame, other: DataFrame,
                  lengths: list[int]) -> DataFrame:
    """(term, id) for every row of ``rows`` (id + fields) matching a term in any field.

    Literal terms (no wildcard or escape) probe the n-grams of the rows:
    a field containing the term contains its first two or three characters,
    so an equi-join on that piece finds every candidate, and the LIKE test
    confirms it. Only the piece lengths the terms need (``lengths``) are
    taken. ``literal`` says by a hint how it is joined: the pieces are many times
    larger than the table they come from, and must not be broadcast on the strength of its size.
    Other terms (wildcards) meet the rows in a broadcast nested-loop
    join; their number is bounded by the caller.
    """
    arr = F.array(*fields)
    hit = F.exists(arr, lambda f: F.like(F.lower(f), F.col("pattern")))
    wild = rows.join(F.broadcast(other), hit).select("term", "id")
    if not lengths:
        return wild
    grams = F.array_distinct(F.flatten(F.array_compact(F.array(*[_pieces(F.lower(F.col(f)), g) for f in fields for g in lengths]))))
    found = rows.where(F.col("id").isNotNull()).select("*", F.explode(grams).alias("probe")) \
        .join(literal, "probe").where(hit).select("term", "id")
    return found.unionByName(wild)


def _bounded_parts(terms: DataFrame) -> list[DataFrame]:
    """The term list split into parts of at most ``MAX_TERMS_PER_PASS`` terms, counted first."""
    n = terms.count()
    passes = max(1, -(-n // MAX_TERMS_PER_PASS))
    if passes == 1:
        return [terms]
    return [terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == p) for p in range(passes)]


def global_search(terms: DataFrame, medicines: DataFrame, invoices: DataFrame,
                  customers: DataFrame, suppliers: DataFrame, k: int = SEARCH_HITS) -> DataFrame:
    """Many search terms at once against all four entities, k hits per term and entity.

    Each term's pattern is built once in the JVM. Literal terms are matched
    through an n-gram equi-join (see ``_term_matches``), and are broadcast unless there are
    more than ``MAX_TERMS_PER_PASS``; terms with wildcards
    are counted and matched in passes of at most ``MAX_TERMS_PER_PASS`` so
    their broadcast stays bounded. Invoices match on their number or on the
    buyer's name: names are matched once per customer and the hits then
    joined to that customer's newest invoices, instead of testing every invoice.
    The top-k per (term, entity) is a partial window limit, so a term that
    matches everything ships k rows per task.
    """
    text = F.lower(trimmed(F.col("term")))
    patterns = terms.select("term").distinct() \
        .withColumn("pattern", search_pattern_col(F.col("term"))).where(F.col("pattern").isNotNull()) \
        .withColumn("literal", ~text.rlike(r"[%_\\]")) \
        .withColumn("digits", text.rlike(r"^[0-9%_\\]*$")) \
        .withColumn("probe", F.substring(text, 1, 3))
    literal = patterns.where("literal").select("term", "pattern", "probe")
    counts = {r[0]: r[1] for r in literal.groupBy(F.length("probe")).count().collect()}
    lengths = sorted(counts)
    literal = literal.hint("broadcast" if sum(counts.values()) <= MAX_TERMS_PER_PASS else "merge")
    wild_parts = _bounded_parts(patterns.where(~F.col("literal")).select("term", "pattern"))

    def matches(rows, fields):
        found = [_term_matches(rows, fields, literal if i == 0 else literal.where(F.lit(False)), w,
                               lengths if i == 0 else [])
                 for i, w in enumerate(wild_parts)]
        out = found[0]
        for f in found[1:]:
            out = out.unionByName(f)
        return out

    product_rows = medicines.select(F.col("medicine_id").alias("id"), "medicine_name", "barcode", "category")
    customer_rows = customers.select(F.col("customer_id").alias("id"), "customer_name", "phone")
    supplier_rows = suppliers.select(F.col("supplier_id").alias("id"), "supplier_name", "phone")
    results = []

    def ranked(entity, hits, order, label_rows):
        top = top_k_per_group(hits, ["term"], order, k)
        return top.join(label_rows.hint("merge"), "id").select("term", F.lit(entity).alias("entity"),
                                                  F.col("rank").cast("int").alias("rank"), "id", "label")

    prod = matches(product_rows, ["medicine_name", "barcode", "category"])
    results.append(ranked("product", prod, [F.col("id").asc()],
                          product_rows.select("id", F.col("medicine_name").alias("label"))))
    cust = matches(customer_rows, ["customer_name", "phone"])
    results.append(ranked("customer", cust, [F.col("id").asc()],
                          customer_rows.select("id", F.col("customer_name").alias("label"))))
    supp = matches(supplier_rows, ["supplier_name", "phone"])
    results.append(ranked("supplier", supp, [F.col("id").asc()],
                          supplier_rows.select("id", F.col("supplier_name").alias("label"))))

    # Invoices: by buyer name (matched per customer, of whose invoices the newest k can be
    # hits) or by number (digit-capable terms only); k a term from either, then both together.
    dated = invoices.select(F.col("invoice_id").alias("id"), "customer_id", "sale_date")
    latest = top_k_per_group(dated.where(F.col("customer_id").isNotNull()), ["customer_id"], newest_first(), k)
    by_name = matches(customer_rows.select("id", "customer_name"), ["customer_name"]) \
        .withColumnRenamed("id", "customer_id").join(latest.drop("rank"), "customer_id")
    found = [by_name]
    for part in _bounded_parts(patterns.where("digits").select("term", "pattern")):
        found.append(dated.join(F.broadcast(part), F.like(F.col("id").cast("string"), F.col("pattern"))))
    first = [top_k_per_group(f.select("term", "id", "customer_id", "sale_date"), ["term"], newest_first(), k).drop("rank")
             for f in found]
    inv_hits = first[0]
    for f in first[1:]:
        inv_hits = inv_hits.unionByName(f)
    top = top_k_per_group(inv_hits.distinct(), ["term"], newest_first(), k)
    names = customers.select("customer_id", "customer_name").hint("merge")
    results.append(top.join(names, "customer_id", "left").select(
        "term", F.lit("invoice").alias("entity"), F.col("rank").cast("int").alias("rank"), "id",
        label_or(F.col("customer_name"), "Walk-in").alias("label")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------- list filters

def filter_catalog(medicines: DataFrame, category: str = "All", term: str = "") -> DataFrame:
    """The sellable catalogue by exact category and a name or barcode fragment.

    Without a term each store shows only its first page of 50 rows by name.
    """
    rows = sellable_catalog(medicines)
    if category != "All":
        rows = rows.where(F.col("category") == F.lit(category))
    if term:
        rows = rows.where(literal_contains(F.col("medicine_name"), term)
                          | literal_contains(F.col("barcode"), term))
    else:
        rows = top_k_per_group(rows, ["store_id"], [F.col("medicine_name").asc(),
                                                    F.col("medicine_id").asc()], CATALOG_PAGE)
    return rows.select("store_id", "medicine_id", "medicine_name", "barcode", "price", "stock")


def filter_inventory(medicines: DataFrame, term: str = "") -> DataFrame:
    """Inventory rows whose name, displayed SKU or category contains the untrimmed term."""
    rows = inventory_listing(medicines)
    if term:
        rows = rows.where(_any([F.coalesce(literal_contains(F.col(c), term), F.lit(False))
                                for c in ("medicine_name", "sku", "category")]))
    return rows.select("medicine_id", "store_id")


def filter_customers(customers: DataFrame, term: str = "") -> DataFrame:
    """Customer cards whose name or displayed phone contains the term."""
    rows = customer_directory(customers)
    if term:
        rows = rows.where(_any([F.coalesce(literal_contains(F.col(c), term), F.lit(False))
                                for c in ("customer_name", "phone_label")]))
    return rows.select("customer_id", "store_id")


# -------------------------------------------------------------- scanning

# Codes are looked up by pieces of these lengths: the longest that the code holds.
PIECE_LENGTHS = (1, 2, 4, 8, 16, 32)


def _grams(text: Column, lengths: list[int]) -> Column:
    """Distinct lower-case substrings of the given lengths of a text."""
    low = F.lower(text)
    return F.array_distinct(F.concat(*[_pieces(low, g) for g in lengths]))


def _piece_length(code: Column) -> Column:
    """The longest of ``PIECE_LENGTHS`` that fits into a code."""
    return F.greatest(*[F.when(F.length(F.lower(code)) >= g, F.lit(g)) for g in PIECE_LENGTHS], F.lit(1))


def scan_candidates(asked: DataFrame, catalog: DataFrame) -> DataFrame:
    """(store_id, code, medicine_id) of the products that may hold a code in their name or barcode.

    This is an equi-join on (store, n-gram): every catalogue row is
    indexed by the distinct substrings of its name and barcode, and
    each code looks up the one of its own pieces that is rarest in its store
    (barcodes share long prefixes, so the first piece would match the whole
    store). A piece is at least half as long as its code, up to 32 characters, because a store
    has ever more products for each short one. A code with a piece absent from its store matches nothing.
    """
    lengths = sorted(r[0] for r in asked.select(_piece_length(F.col("code"))).distinct().collect()) or [1]
    index = catalog.select("store_id", "medicine_id",
                           F.explode(F.array_distinct(F.concat(
                               _grams(F.col("medicine_name"), lengths),
                               F.coalesce(_grams(F.col("barcode"), lengths), F.array().cast("array<string>")))))
                           .alias("gram")).hint("merge")  # far larger than the catalogue whose size Spark goes by
    freq = index.groupBy("store_id", "gram").agg(F.count(F.lit(1)).alias("df")).hint("merge")
    pieces = asked.select("store_id", "code", F.explode(F.array_distinct(
        _pieces(F.lower("code"), _piece_length(F.col("code"))))).alias("gram"))
    rarity = F.coalesce(F.col("df"), F.lit(0))
    probes = pieces.join(freq, ["store_id", "gram"], "left").groupBy("store_id", "code").agg(
        F.min_by("gram", rarity).alias("gram"), F.min(rarity).alias("df")).where(F.col("df") > 0)
    return probes.join(index, ["store_id", "gram"]).select("store_id", "code", "medicine_id")


def resolve_scans(scans: DataFrame, medicines: DataFrame, k: int = SCAN_CANDIDATES) -> DataFrame:
    """Resolve typed or scanned codes to sellable products of the same store.

    A scan lists the first k matches by name (ids of products whose name or
    barcode contains the code, ignoring case) and resolves when it has exactly
    one match whose barcode equals the code. Each distinct code of a store is
    looked up once, however often it was scanned.

    ``scan_candidates`` finds the products that may match, and a substring test
    confirms each. An empty code matches the whole store and is answered from the store's first products.
    """
    catalog = sellable_catalog(medicines).select(
        "store_id", "medicine_id", "medicine_name", "barcode")
    asked = scans.where(F.col("store_id").isNotNull() & (F.length("code") > 0)).select("store_id", "code").distinct()
    candidates = scan_candidates(asked, catalog).join(catalog.drop("store_id"), "medicine_id")
    matches = candidates.where(literal_contains_col(F.col("medicine_name"), F.col("code"))
                               | F.coalesce(literal_contains_col(F.col("barcode"), F.col("code")),
                                            F.lit(False)))

    def first_matches(rows: DataFrame, keys: list[str], code: Column) -> DataFrame:
        """The first matches of each key, two at least: enough to see whether there is only one."""
        top = top_k_per_group(rows, keys, [F.col("medicine_name").asc(), F.col("medicine_id").asc()], max(k, 2))
        same = F.lower(F.col("barcode")) == F.lower(code)
        return top.groupBy(*keys).agg(
            F.array_sort(F.collect_list(F.struct("rank", "medicine_id", same.alias("same")))).alias("found"))

    resolved = first_matches(matches, ["store_id", "code"], F.col("code")).unionByName(
        first_matches(catalog, ["store_id"], F.lit("")).withColumn("code", F.lit("")))
    out = scans.join(resolved, ["store_id", "code"], "left")
    only = F.get("found", F.lit(0))
    return out.select(
        "scan_id",
        F.coalesce(F.slice(F.transform("found", lambda m: m["medicine_id"]), 1, k),
                   F.array().cast("array<bigint>")).alias("candidates"),
        F.when((F.size("found") == 1) & only["same"], only["medicine_id"]).alias("medicine_id"))


def literal_contains_col(field: Column, code: Column) -> Column:
    return F.lower(field).contains(F.lower(code))
