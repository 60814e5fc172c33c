"""Search term dialect, and multi-term search against the single-term searches."""

import pytest
from pyspark.sql import functions as F

from dispensary.functions.expressions import like_contains_pattern, search_pattern_col, search_term
from dispensary.operators import search
from dispensary.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("term,pattern", [
    ("ab", "%ab%"), ("x_z", "%x_z%"), ("50%", "%50%%"), ("a\\b", "%ab%"), ("a\\%b", "%a\\%b%"),
    ("a\\\\b", "%a\\\\b%"), ("ab\\", "%ab\\\\%"),
])
def test_like_pattern(term, pattern):
    assert like_contains_pattern(term) == pattern


def test_pattern_column_matches_python(spark):
    terms = ["ab", " a ", "%", "x_z", "a\\b", "a\\%b", "ab\\", "  Pa ra  ", "x", None, "\tTab\n"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: r.p for r in df.select("term", search_pattern_col(F.col("term")).alias("p")).collect()}
    for t in terms:
        s = search_term(t)
        assert got[t] == (None if s is None else like_contains_pattern(s).lower())


def test_short_terms_find_nothing(spark):
    m = load_tables(spark, data_dir("sf0.001")).medicines
    assert search.search_products(m, " a ").count() == 0


def test_global_search_equals_single_searches(spark):
    t = load_tables(spark, data_dir("odd"))
    terms = ["tab", "555", "walk", " a ", "%", "x_z", "Par", "in", "1%0"]
    df = spark.createDataFrame([(x,) for x in terms], "term string")
    many = search.global_search(df, t.medicines, t.invoices, t.customers, t.suppliers).collect()
    got = {}
    for r in many:
        got.setdefault((r.term, r.entity), []).append((r.rank, r.id, r.label))
    for term in terms:
        singles = {
            "product": [(r.rank, r.id, r.name) for r in search.search_products(t.medicines, term).collect()],
            "invoice": [(r.rank, r.id, r.customer) for r in
                        search.search_invoices(t.invoices, t.customers, term).collect()],
            "customer": [(r.rank, r.id, r.name) for r in search.search_customers(t.customers, term).collect()],
            "supplier": [(r.rank, r.id, r.name) for r in search.search_suppliers(t.suppliers, term).collect()],
        }
        for entity, expected in singles.items():
            assert sorted(got.get((term, entity), [])) == sorted(expected), (term, entity)


def test_resolve_scans_brute_force(spark):
    t = load_tables(spark, data_dir("odd"))
    cat = [r for r in t.medicines.where("stock > 0").collect()]
    scans = [(1, 1, "PAR"), (2, 1, ""), (3, 2, "zz-no-match"), (4, 1, cat[0].barcode or "x"),
             (5, cat[0].store_id, (cat[0].barcode or "xx").lower())]
    df = spark.createDataFrame(scans, "scan_id long, store_id long, code string")
    got = {r.scan_id: (list(r.candidates), r.medicine_id) for r in search.resolve_scans(df, t.medicines).collect()}
    for scan_id, store, code in scans:
        hits = sorted([r for r in cat if r.store_id == store and (
            code.lower() in r.medicine_name.lower() or (r.barcode is not None and code.lower() in r.barcode.lower()))],
            key=lambda r: (r.medicine_name.encode("utf-8"), r.medicine_id))
        exact = hits[0].medicine_id if len(hits) == 1 and hits[0].barcode is not None and \
            hits[0].barcode.lower() == code.lower() else None
        assert got[scan_id] == ([r.medicine_id for r in hits[:10]], exact), scan_id


def test_global_search_in_small_passes(spark, monkeypatch):
    t = load_tables(spark, data_dir("sf0.001"))
    terms = ["%a%", "x_z", "1_", "5%5", "tab", "55"]
    df = spark.createDataFrame([(x,) for x in terms], "term string")
    whole = sorted(map(tuple, search.global_search(df, t.medicines, t.invoices, t.customers, t.suppliers).collect()))
    monkeypatch.setattr(search, "MAX_TERMS_PER_PASS", 2)
    parts = sorted(map(tuple, search.global_search(df, t.medicines, t.invoices, t.customers, t.suppliers).collect()))
    assert parts == whole and len(whole) > 0


def test_terms_are_trimmed_alike(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    term = " ta "
    df = spark.createDataFrame([(term,)], "term string")
    many = search.global_search(df, t.medicines, t.invoices, t.customers, t.suppliers).where("entity = 'product'")
    one = search.search_products(t.medicines, term)
    assert {r.id for r in many.collect()} == {r.id for r in one.collect()} != set()


def test_global_search_broadcasts_terms_not_the_pieces_of_the_tables(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    terms = spark.createDataFrame([("tab",), ("555",)], "term string")
    found = search.global_search(terms, t.medicines, t.invoices, t.customers, t.suppliers)
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    pieces = [i for i, line in enumerate(plan) if "Generate explode" in line]
    assert len(pieces) == 4
    for i in pieces:
        join = max(j for j in range(i) if depths[j] < depths[i] and "Join" in plan[j])
        assert "BroadcastHashJoin" in plan[join] and "BuildRight" in plan[join]


def test_scanned_barcodes_have_few_candidates_in_a_large_store(spark):
    # Made-up products of one store.
    n = 5000
    catalog = spark.range(n).select(F.lit(1).cast("long").alias("store_id"), F.col("id").alias("medicine_id"),
                                    F.lit("Alpha").alias("medicine_name"),
                                    (8900000000000 + F.col("id") * 1000003).cast("string").alias("barcode"))
    asked = catalog.select("store_id", F.col("barcode").alias("code"))
    found = search.scan_candidates(asked, catalog)
    assert found.count() < 2 * n
    assert found.join(catalog, "medicine_id").where("code = barcode").count() == n
