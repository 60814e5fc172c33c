"""Relinking the invoices and sale lines of merged customers: spread over tasks, and moved once."""

import os

from pyspark.sql import functions as F

from dispensary.operators.duplicate_customers import merge_duplicate_customers
from dispensary.plans import maintenance_jobs
from dispensary.schemas import TABLE_SCHEMAS
from dispensary.sources.snapshot import VersionedTables


def table(name, rows, **values):
    schema = TABLE_SCHEMAS[name]
    return rows.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def test_rows_of_one_customer_are_dealt_out(spark):
    rows = spark.range(1000).coalesce(1)
    people = table("customers", spark.range(1, 4), customer_id=F.col("id"), store_id=F.lit(1),  # made up for the test
                   customer_name=F.when(F.col("id") < 3, "Ann Example").otherwise("Bo Example"))
    owner = F.when(F.col("id") > 0, 2)
    merged = merge_duplicate_customers(people, table("invoices", rows, invoice_id=F.col("id"), customer_id=owner),
                                       table("invoice_items", rows, sale_id=F.col("id"), customer_id=owner))
    for relinked in (merged.invoices, merged.invoice_items):
        found = relinked.withColumn("task", F.spark_partition_id()) \
            .groupBy("customer_id").agg(F.count(F.lit(1)), F.countDistinct("task"))
        by_customer = {r[0]: (r[1], r[2]) for r in found.collect()}
        assert by_customer[None][0] == 1 and by_customer[1][0] == 999 and len(by_customer) == 2
        assert by_customer[1][1] > 2


def small_tables(spark):
    """Customers 1 and 2 are one buyer and 3 has no name; all made up for the test. Every line is there twice."""
    ids = spark.range(1, 7)
    owner = F.when(F.col("id") < 5, F.col("id"))
    name = F.when(F.col("id") < 3, "Ann Example").when(F.col("id") == 4, "Bo Example")
    return {"customers": table("customers", ids.where("id < 5"), customer_id=F.col("id"), store_id=F.lit(1), customer_name=name),
            "invoices": table("invoices", ids, invoice_id=F.col("id"), customer_id=owner),
            "invoice_items": table("invoice_items", ids.unionByName(ids), sale_id=F.col("id"), customer_id=owner)}


def test_references_of_small_tables(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "store")
    for name, rows in small_tables(spark).items():
        rows.write.parquet(os.path.join(raw, f"{name}.parquet"))
    merged = maintenance_jobs.merge_duplicate_customers(spark, raw, out=out)
    assert {tuple(r) for r in merged.collect()} == {(1, None, 2, 2, 2), (3, None, 1, 1, 1), (4, None, 1, 1, 1)}
    lines = VersionedTables(spark, out).read("invoice_items").select("sale_id", "customer_id").collect()
    assert sorted(map(tuple, lines)) == [(1, 1), (2, 1), (3, 3), (4, 4), (5, None), (6, None)]


def test_copies_of_lines_are_dropped_where_they_are_relinked(spark):
    lines = merge_duplicate_customers(*small_tables(spark).values()).invoice_items
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1
