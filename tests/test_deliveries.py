"""Repeated deliveries: each row is kept once, without a hash table over all rows."""

from dispensary.sources.tables import first_delivery


def test_copies_are_dropped_by_sorting(spark, capsys):
    rows = spark.createDataFrame([(i % 50, i % 50 * 2) for i in range(120)] + [(None, 7), (None, 7)], "sale_id long, quantity int")
    once = first_delivery(rows, "sale_id")
    assert sorted(once.collect(), key=str) == sorted(rows.distinct().collect(), key=str)
    once.explain()
    assert "Aggregate" not in capsys.readouterr().out
