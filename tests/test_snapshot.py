"""Versioned snapshots: all-or-nothing publication, carry-over, appends and reruns."""

import os

from pyspark.sql import functions as F

from dispensary.plans import quality_jobs
from dispensary.schemas import TABLE_SCHEMAS
from dispensary.sources.snapshot import VersionedTables
from dispensary.sources.tables import SchemaMismatch, check_schema
from tests.conftest import data_dir


def test_versions_carry_over_and_append(spark, scratch):
    store = VersionedTables(spark, scratch)
    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([(2, "y")], "id long, v string")
    assert store.publish(rewritten={"t": a, "u": a}) == 1
    assert store.publish(appended={"t": b}) == 2
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]
    assert [r.id for r in store.read("u").collect()] == [1]
    assert [r.id for r in store.read("t", 1).collect()] == [1]
    # Data written without a manifest is invisible until published.
    b.write.parquet(os.path.join(scratch, "data", "v=00000003", "t"))
    assert store.latest_version() == 2


def test_a_table_is_worked_out_from_those_written_with_it(spark, scratch):
    store = VersionedTables(spark, scratch)
    store.publish(rewritten={"t": spark.range(3), "sizes": lambda read: read("t").groupBy().count()})
    store.publish(rewritten={"t": spark.range(5), "sizes": lambda read: read("t").groupBy().count()})
    assert [store.read("sizes", version).first()[0] for version in (1, 2)] == [3, 5]


def test_changed_rows_replace_and_delete_and_folders_are_merged(spark, scratch):
    store, schema = VersionedTables(spark, scratch), TABLE_SCHEMAS["customers"]
    expected = {i: "old" for i in range(5)}
    store.publish(rewritten={"customers": spark.createDataFrame([(i, "old", None, None, 1) for i in expected], schema)})
    for version in range(2, 20):
        gone = version % 5 == 0
        key = version % 7
        change = spark.createDataFrame([(key, f"v{version}", None, None, 1)], schema).withColumn("_gone", F.lit(gone))
        store.publish(changed={"customers": change}, appended={"log": spark.createDataFrame([(version,)], "v int")})
        expected = {k: v for k, v in expected.items() if k != key} | ({} if gone else {key: f"v{version}"})
    assert {r.customer_id: r.customer_name for r in store.read("customers").collect()} == expected
    assert sorted(r.v for r in store.read("log").collect()) == list(range(2, 20))
    source = store.sources()
    assert len(source["customers"].changes) < 8 and len(source["log"].paths) < 8
    followed = [r.v for version in range(1, 20) for path in store.sources(version).get("log", source["customers"]).added
                for r in spark.read.parquet(path).collect() if "v" in r]
    assert followed == list(range(2, 20))


def test_snapshot_rerun_gives_same_report(spark, scratch):
    location = data_dir("odd")
    first = sorted(quality_jobs.load_domain_snapshot(spark, location, out=scratch).collect())
    second = sorted(quality_jobs.load_domain_snapshot(spark, location, out=scratch).collect())
    assert first == second
    report = {r.table_name: r for r in first}
    assert report["invoice_items"].repeats > 0 and report["medicines"].repeats == 0
    store = VersionedTables(spark, scratch)
    assert store.read("invoice_items").count() == report["invoice_items"].rows_kept


def test_schema_drift_fails(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "store_id int, store_name string")
    df.write.parquet(os.path.join(scratch, "stores.parquet"))
    try:
        check_schema(spark, scratch, "stores")
    except SchemaMismatch:
        return
    raise AssertionError("a drifted table was accepted")


def test_declared_schemas_match_tables(spark):
    for name in TABLE_SCHEMAS:
        check_schema(spark, data_dir("sf0.001"), name)


def test_store_scoped_bundle(spark):
    from dispensary.operators import revenue
    from dispensary.sources.tables import load_tables
    from tests.oracle import rows

    location = data_dir("sf0.001")
    one = load_tables(spark, location, store_id=1)
    everything = load_tables(spark, location)
    scoped = rows(revenue.dashboard_kpis(one.invoices, one.invoice_items, one.medicines))
    direct = rows(revenue.dashboard_kpis(everything.invoices, everything.invoice_items, everything.medicines,
                                         store_id=1))
    assert scoped == direct and len(scoped) == 1
