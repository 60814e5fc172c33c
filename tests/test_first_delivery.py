"""Repeated deliveries are dropped by small tasks."""

from pyspark.sql import functions as F

from dispensary.sources.tables import first_delivery


def test_one_row_a_key_is_found_without_grouping_whole_files(spark):
    twice = spark.range(1000).unionByName(spark.range(500)).withColumn("units", F.lit(1))
    once = first_delivery(twice, "id")
    assert once.count() == 1000
    plan = once._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan.split("Aggregate")[-1]
