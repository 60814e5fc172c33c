import datetime as dt
import random

from dispensary.operators.transfers import plan_stock_transfers

SCHEMA = ("medicine_id long, store_id long, medicine_name string, stock int, minimum_stock_level int, expiry_date date")
SOON, LATE = dt.date(2025, 2, 1), dt.date(2026, 2, 1)


def plan(spark, rows):
    found = plan_stock_transfers(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted((r.from_medicine_id, r.to_medicine_id, r.units) for r in found)


def one_by_one(rows):
    """Every offer in turn fills the first need that is not yet full."""
    moved = []
    for item in {r[2].strip().lower() for r in rows}:
        own = [r for r in rows if r[2].strip().lower() == item]
        needs = [[r[0], r[4] - r[3]] for r in sorted(own, key=lambda r: (r[3], r[0])) if r[3] < r[4]]
        for r in sorted(own, key=lambda r: (r[5], r[0])):
            left = r[3] - r[4] if r[5] == SOON else 0
            for need in needs:
                units = min(left, need[1])
                if units > 0:
                    moved.append((r[0], need[0], units))
                    left, need[1] = left - units, need[1] - units
    return sorted(moved)


def test_equals_filling_needs_one_by_one(spark):
    chance = random.Random(8)
    rows = [(i, i % 7, chance.choice(["Zinc", " zinc", "Iron", "Salt"]), chance.choice([0, 3, 10, 11, 25, 400]),
             chance.choice([10, 20]), chance.choice([SOON, LATE])) for i in range(300)]
    assert plan(spark, rows) == one_by_one(rows)


def test_huge_stocks(spark):
    rows = [(1, 1, "Zinc", 2_000_000_000, 0, SOON), (2, 2, "Zinc", 0, 2_000_000_000, LATE), (3, 3, "Zinc", 5, 0, SOON)]
    assert plan(spark, rows) == one_by_one(rows) == [(1, 2, 2_000_000_000)]


def test_nothing_to_move(spark):
    assert plan(spark, [(1, 1, "Zinc", 50, 0, SOON), (2, None, "Zinc", 0, 9, SOON), (3, 1, None, 0, 9, SOON)]) == []
