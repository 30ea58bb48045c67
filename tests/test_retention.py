"""Movements of revenue, late reorders and the test of old scores, against plain Python and their laws."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from tillroll.operators import customers, retention, trends

LINE = "InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, CustomerID long, TotalPrice decimal(38,4)"


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up lines over two years: gaps, returns, repeats and every kind of null."""
    rng = random.Random(9)
    rows = []
    for _ in range(900):
        day = dt.datetime(2023, 1, 10, 9) + dt.timedelta(days=rng.choice([0, 30, 61, 210, 400, 430, 700]) + rng.randrange(25), minutes=rng.randrange(800))
        day = day if rng.random() < 0.95 else None
        price = None if rng.random() < 0.1 else Decimal(rng.randrange(-200, 2000)) / 100
        invoice = None if rng.random() < 0.1 else f"i{rng.randrange(400)}"
        code = rng.choice(["mug", "lamp", "Mug", None])
        rows.append((invoice, code, rng.choice(["A mug", "Lamp", None]), rng.randrange(-2, 9), day, rng.randrange(25), price))
    return spark.createDataFrame(rows, LINE).repartition(4)


@pytest.mark.parametrize("freq", ["day", "week", "month", "quarter"])
def test_bridge_adds_up_to_the_trend(lines, freq):
    now, before, rows = Counter(), Counter(), Counter()
    for r in retention.revenue_bridge(lines, freq).collect():
        now[r["period"]] += r["revenue_now"]
        before[r["period"]] += r["revenue_before"]
        rows[r["period"]] += 1
    trend = {r["InvoiceDate"]: r["TotalPrice"] for r in trends.revenue_trend(lines, freq).collect()}
    assert dict(now) == trend and set(rows.values()) == {len(retention.MOVEMENTS)}
    periods = sorted(trend)
    assert [before[p] for p in periods] == [0] + [trend[p] for p in periods[:-1]]


def test_bridge_names_each_movement(spark):
    visits = {1: {1: 5, 2: 5, 5: 1}, 2: {1: 5, 2: 6, 3: 2}, 3: {5: 4}}  # revenue by customer and month
    rows = [("i", "mug", None, 1, dt.datetime(2024, m, 3), c, Decimal(v)) for c, months in visits.items() for m, v in months.items()]
    found = {(r["period"].month, r["movement"]): (r["customers"], r["revenue_before"], r["revenue_now"]) for r in retention.revenue_bridge(spark.createDataFrame(rows, LINE)).collect() if r["customers"]}
    assert found == {
        (1, "new"): (2, 0, 10), (2, "steady"): (1, 5, 5), (2, "grown"): (1, 5, 6), (3, "lost"): (1, 5, 0),
        (3, "shrunk"): (1, 6, 2), (4, "lost"): (1, 2, 0), (5, "new"): (1, 0, 4), (5, "won_back"): (1, 0, 1),
    }


def test_reminders_match_plain_python(lines):
    rows = lines.collect()
    days = defaultdict(Counter)
    for r in rows:
        if r["Quantity"] > 0 and r["InvoiceDate"] and r["StockCode"]:
            days[r["CustomerID"], r["StockCode"]][r["InvoiceDate"].date()] += r["Quantity"]
    today = max(r["InvoiceDate"] for r in rows if r["InvoiceDate"]).date() + dt.timedelta(days=1)
    expected = {}
    for key, units in days.items():
        order = sorted(units)
        gap = median((b - a).days for a, b in zip(order, order[1:])) if len(order) > 1 else 0
        since = (today - order[-1]).days
        if len(order) >= 4 and since > gap:
            expected[key] = (len(order), order[-1], since, gap, median(units.values()))
    found = retention.reorder_reminders(lines, regular=4).drop("Description").collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected and len(found) == len(expected) > 5


def test_backtest_knows_nothing_of_later_lines(lines):
    latest = lines.select(F.max("InvoiceDate")).first()[0]
    cut = latest - dt.timedelta(days=365)
    past = lines.where(F.col("InvoiceDate") <= F.lit(cut).cast("timestamp_ntz"))
    scores = {r["CustomerID"]: (r["Segment"], r["clv"]) for r in customers.customer_table(past).collect()}
    orders, revenue = defaultdict(set), Counter()
    for r in lines.collect():
        if r["InvoiceDate"] and r["InvoiceDate"] > cut:
            orders[r["CustomerID"]] |= {r["InvoiceNo"]} - {None}
            revenue[r["CustomerID"]] += r["TotalPrice"] or 0
    found = retention.customer_score_backtest(lines).collect()
    assert {r["CustomerID"]: (r["Segment"], r["clv"]) for r in found} == scores and len(found) == len(scores)
    assert all((r["actual_orders"], r["actual_revenue"]) == (len(orders[r["CustomerID"]]), revenue[r["CustomerID"]]) for r in found)


def test_no_lines_no_rows(lines):
    undated = lines.where(F.col("InvoiceDate").isNull())
    for report in (retention.revenue_bridge, retention.reorder_reminders, retention.customer_score_backtest):
        assert report(undated).count() == 0
