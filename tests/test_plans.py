"""Physical plans: pushdown reaches the scan, top-k is limited per task, no Python in the hot path."""

from dispensary.plans import revenue_reports, stock_reports
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_revenue_pushes_date_filter(spark):
    plan = _plan(revenue_reports.monthly_revenue_profit(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_store_top_k_is_limited_before_the_shuffle(spark):
    df = revenue_reports.recent_sales(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(stock_reports.low_stock_list(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<medicine_id:bigint,medicine_name:string,stock:int>" in plan
