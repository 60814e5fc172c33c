"""Ranking helpers agree with a plain window, also when one group holds most rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from dispensary.functions.ranking import rank_all, top_k_per_group
from tests.oracle import rows


def test_rank_all_splits_a_hot_group(spark):
    # Made-up rows: group 1 holds 90% of them, group NULL a few, ties broken by id.
    data = [(1 if i % 10 else (2 if i % 20 else None), i % 7, i) for i in range(5000)]
    df = spark.createDataFrame(data, "g long, v int, id long").repartition(4)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_all(df, ["g"], order)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert rows(got.select("g", "v", "id", "rank")) == rows(want.select("g", "v", "id", "rank"))
    limited = top_k_per_group(df, ["g"], order, 3)
    assert rows(limited.select("g", "id", "rank")) == rows(want.where("rank <= 3").select("g", "id", "rank"))
