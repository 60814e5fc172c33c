"""Demand forecast: the distributed sums equal a direct fit, and the rate predicts held-out demand."""

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dispensary.operators import suppliers
from dispensary.schemas import TABLE_SCHEMAS
from dispensary.sources.tables import load_tables
from tests.conftest import data_dir

AS_OF = dt.date(2024, 12, 1)
HALF_LIFE = 60


def test_sums_equal_a_direct_fit(spark):
    location = data_dir("sf0.001")
    t = load_tables(spark, location)
    got = {r.medicine_id: r for r in suppliers.forecast_restock_demand(
        t.invoice_items, t.medicines, t.purchases, AS_OF, half_life_days=HALF_LIFE).collect()}
    lines = pq.read_table(f"{location}/invoice_items.parquet").to_pandas().drop_duplicates("sale_id")
    lines = lines[lines.sale_date < AS_OF]
    products = pq.read_table(f"{location}/medicines.parquet").to_pandas().set_index("medicine_id")
    lines = lines[lines.medicine_id.isin(products.index)]
    first_day = lines.groupby(lines.medicine_id.map(products.store_id)).sale_date.min()
    daily = lines.groupby(["medicine_id", "sale_date"]).quantity.sum()
    for mid in daily.index.get_level_values(0).unique()[:25]:
        start = first_day[products.store_id[mid]]
        y = np.zeros((AS_OF - start).days)
        for day, q in daily.loc[mid].items():
            y[(day - start).days] = q
        weights = 0.5 ** (np.arange(len(y), 0, -1) / HALF_LIFE)
        slope, _ = np.polyfit(np.arange(len(y)), y, 1)
        assert abs(got[mid].trend_per_day - slope) < 1e-5
        assert abs(got[mid].mean_daily_units - np.average(y, weights=weights)) < 1e-3


def test_orders_last_until_the_next_delivery(spark):
    purchases = spark.createDataFrame(
        [(1, 1, 7, 5, day, None, None, 1) for day in (dt.date(2024, 1, 1), dt.date(2024, 1, 11), dt.date(2024, 1, 11),
                                                      dt.date(2024, 1, 31))]
        + [(2, 1, 8, 5, dt.date(2024, 1, 1), None, None, 1)], TABLE_SCHEMAS["purchases"])
    assert {r.supplier_id: r.delivery_gap for r in suppliers.delivery_gaps(purchases, AS_OF).collect()} == {7: 15.0, 8: None}


def test_held_out_demand_beats_flat_guesses(spark):
    location = data_dir("sf0.01")
    t = load_tables(spark, location)
    train_end = dt.date(2024, 12, 1)
    fc = suppliers.forecast_restock_demand(t.invoice_items, t.medicines, t.purchases, train_end)
    actual = t.invoice_items.dropDuplicates(["sale_id"]).where(
        (F.col("sale_date") >= F.lit(train_end)) & (F.col("sale_date") < F.lit(dt.date(2024, 12, 31)))) \
        .groupBy("medicine_id").agg((F.sum("quantity") / 30.0).alias("actual"))
    joined = fc.join(actual, "medicine_id", "left").fillna(0.0, ["actual"])
    chain_rate = joined.agg(F.avg("mean_daily_units")).first()[0]
    err = joined.agg(F.avg((F.col("daily_demand") - F.col("actual")) ** 2).alias("model"),
                     F.avg(F.col("actual") ** 2).alias("zero"),
                     F.avg((F.col("mean_daily_units") - F.col("actual")) ** 2).alias("own_mean"),
                     F.avg((F.lit(chain_rate) - F.col("actual")) ** 2).alias("same_for_all")).first()
    assert err.model < err.zero
    assert err.model < err.own_mean
    assert err.model < err.same_for_all


def test_restock_plan_sums_the_forecast(spark):
    t = load_tables(spark, data_dir("odd"))
    fc = suppliers.forecast_restock_demand(t.invoice_items, t.medicines, t.purchases, AS_OF)
    plan = suppliers.supplier_restock_plan(fc, t.suppliers)
    want = fc.where("supplier_id IS NOT NULL AND reorder_quantity > 0").agg(
        F.count(F.lit(1)), F.sum("reorder_quantity")).first()
    got = plan.agg(F.sum("products"), F.sum("units")).first()
    assert tuple(got) == tuple(want)
    assert plan.select("supplier_id").distinct().count() == plan.count()
