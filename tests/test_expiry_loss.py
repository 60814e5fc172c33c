"""Stock that will expire unsold, on a few made-up products."""

import datetime as dt
from decimal import Decimal as D

from dispensary.operators.expiry import expiry_loss_forecast
from dispensary.schemas import TABLE_SCHEMAS

TODAY = dt.date(2025, 1, 1)


def test_forecast_of_made_up_products(spark):
    def product(key, stock, days_left, cost):
        expiry = None if days_left is None else TODAY + dt.timedelta(days_left)
        return (key, "Name", None, D("9.00"), stock, None, expiry, cost, None, None, None, 1)

    def line(key, product_id, quantity, days_ago):
        return (key, product_id, None, quantity, TODAY - dt.timedelta(days_ago), None, None, 2)

    products = [product(1, 10, 45, D("2.50")), product(2, 10, 45, None), product(3, 5, 0, D("1.00")), product(4, 5, -1, D("1.00")),
                product(5, 0, 9, D("1.00")), product(6, 5, None, D("1.00")), product(7, 5, 90, D("1.00"))]
    lines = [line(1, 1, 9, 90), line(1, 1, 9, 90), line(2, 1, 50, 91), line(3, 1, 50, 0), line(4, 1, None, 3), line(5, 1, -4, 3),
             line(6, 7, 5, 1)]
    found = expiry_loss_forecast(spark.createDataFrame(products, TABLE_SCHEMAS["medicines"]),
                                 spark.createDataFrame(lines, TABLE_SCHEMAS["invoice_items"]), TODAY)
    assert {(r.medicine_id, r.sold, r.unsold, r.loss) for r in found.collect()} == {
        (1, 9, 6, D("15.00")), (2, 0, 10, None), (3, 0, 5, D("5.00"))}
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "date", "int", "bigint", "bigint", "decimal(38,2)"]
