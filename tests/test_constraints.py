"""The constraint report counts keys without turning every value into a text."""

from dispensary.operators import quality
from dispensary.sources.tables import load_tables
from tests.conftest import data_dir


def test_only_broken_rules_are_exploded(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    report = quality.check_constraints({name: getattr(t, name) for name in quality.CHECKED_TABLES})
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Generate explode") == len(quality.CHECKED_TABLES)
    assert report.count() > 0
