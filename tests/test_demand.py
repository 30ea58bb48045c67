"""Demand forecasts: accuracy on held-out weeks, no look ahead, and odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators.demand import product_demand_forecast
from tillroll.plans.sales_load import daily_sales

SCHEMA = "date string, product_id long, quantity long, revenue decimal(18,4)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_better_than_repeating_the_last_known_week(spark, scale):
    sales = daily_sales(spark, data_dir(scale))
    rows = product_demand_forecast(sales).collect()
    dated = sales.where("product_id IS NOT NULL AND date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND try_cast(date AS date) IS NOT NULL")
    last = dt.date.fromisoformat(dated.agg(F.max("date")).first()[0])
    week = (F.lit(last) - F.to_date("date")).cast("int")
    units = {(r[0], -r[1]): r[2] or 0 for r in dated.groupBy("product_id", F.floor(week / 7)).agg(F.sum("quantity")).collect()}
    products = {r["product_id"] for r in dated.select("product_id").distinct().collect()}
    assert {(r["product_id"], r["week"]) for r in rows} == {(p, w) for p in products for w in range(-3, 5)} and len(rows) == 8 * len(products)
    past = [r for r in rows if r["week"] <= 0]
    assert all(r["units"] == units.get((r["product_id"], r["week"]), 0) for r in past)
    assert all(r["units"] is None for r in rows if r["week"] > 0)
    assert all(r["week_end"] == last + dt.timedelta(days=7 * r["week"]) and r["forecast"] >= 0 for r in rows)
    error = sum((r["forecast"] - r["units"]) ** 2 for r in past)
    assert error < 0.7 * sum((units.get((r["product_id"], -4), 0) - r["units"]) ** 2 for r in past)


def _weekly(first, weeks, units):
    return [((first + dt.timedelta(days=7 * i)).isoformat(), p, units(i, p), None) for i in range(weeks) for p in (1, 2)]


def test_tested_forecasts_see_no_later_sales(spark):
    first = dt.date(2023, 1, 1)
    rows = _weekly(first, 120, lambda i, p: (i * 7 + p * 3) % 11)
    changed = rows[:-8] + [(day, p, 1000, None) for day, p, _, _ in rows[-8:]]
    before, after = (
        {(r["product_id"], r["week"]): r["forecast"] for r in product_demand_forecast(spark.createDataFrame(x, SCHEMA)).collect()}
        for x in (rows, changed)
    )
    assert all(before[key] == after[key] for key in before if key[1] <= 0)
    assert any(before[key] != after[key] for key in before if key[1] > 0)


def test_the_season_returns(spark):
    rows = _weekly(dt.date(2022, 1, 1), 156, lambda i, p: p * (50 if i % 52 in (0, 1, 44, 45) else 10))
    found = {(r["product_id"], r["week"]): r["forecast"] for r in product_demand_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1, 1] > 3 * found[1, 3] and found[2, 1] == pytest.approx(2 * found[1, 1])


def test_new_products_and_unusable_rows(spark):
    rows = [("2024-05-01", 1, None, None), ("2024-05-01", 1, 7, None), ("5/1/2024", 2, 5, None), ("2024-02-30", 3, 5, None), (None, 4, 5, None), ("2024-05-09", None, 5, None)]
    found = product_demand_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["week"], r["units"]) for r in found} == {(-3, 0), (-2, 0), (-1, 0), (0, 7), (1, None), (2, None), (3, None), (4, None)}
    assert {r["product_id"] for r in found} == {1} and all(r["forecast"] is not None for r in found)
    assert product_demand_forecast(spark.createDataFrame(rows[2:], SCHEMA)).count() == 0
