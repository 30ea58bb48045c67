"""Segments at each quarter's end against the plain job on the lines up to then, and the laws of both reports."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import customers, movements

LINE = "InvoiceNo string, Quantity long, InvoiceDate timestamp_ntz, CustomerID long, Country string, TotalPrice decimal(38,4)"


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up lines: a quarter without sales, invoices over two quarters, and every kind of null."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        day = dt.datetime(2024, 1, 15, 9) + dt.timedelta(days=rng.choice([0, 1, 2, 3, 8, 9, 10]) * 45 + rng.randrange(30), minutes=rng.randrange(600))
        day = day if rng.random() < 0.95 else None
        price = None if rng.random() < 0.1 else Decimal(rng.randrange(-200, 2000)) / 100
        invoice = None if rng.random() < 0.1 else f"i{rng.randrange(150)}"
        rows.append((invoice, rng.randrange(1, 9), day, rng.randrange(30), rng.choice(["France", "Spain ", None]), price))
    return spark.createDataFrame(rows, LINE).repartition(4)


def test_segments_at_each_quarter_end(lines):
    found = {}
    for r in movements.segments_by_quarter(lines).collect():
        found.setdefault(r["quarter"], {})[r["CustomerID"]] = r["Segment"]
    first, last = lines.select(F.min("InvoiceDate"), F.max("InvoiceDate")).first()
    quarters = [dt.date(y, m, 1) for y in (2024, 2025) for m in (1, 4, 7, 10)]
    assert sorted(found) == [q for q in quarters if first.date().replace(day=1) <= q <= last.date()]
    for quarter, segments in found.items():
        known = lines.where(F.col("InvoiceDate") < F.add_months(F.lit(quarter), 3))
        expected = customers.rfm_segments(customers.customer_table(known)).collect()
        assert segments == {r["CustomerID"]: r["Segment"] for r in expected}


def test_migration_adds_up(lines):
    rows = movements.segment_migration(lines).collect()
    after, before = Counter(), Counter()
    for r in rows:
        after[r["quarter"], r["to_segment"]] += r["customers"]
        before[r["quarter"], r["from_segment"]] += r["customers"]
    quarters = sorted({r["quarter"] for r in rows})
    for earlier, later in zip(quarters, quarters[1:]):
        assert {s: n for (q, s), n in after.items() if q == earlier} == {s: n for (q, s), n in before.items() if q == later and s}
    assert movements.segment_migration(lines.limit(0)).count() == 0


def test_drilldown_levels_agree(lines):
    segments = customers.customer_table(lines).select("CustomerID", "Segment")
    rows = movements.revenue_drilldown(lines, segments).collect()
    total = rows and next(r for r in rows if r["period_level"] == "all" and not r["by_country"] and not r["by_segment"])
    exact = lines.agg(F.sum("TotalPrice"), F.sum("Quantity"), F.count_distinct("CustomerID"), F.count_distinct("InvoiceNo")).first()
    assert (total["revenue"], total["units"], total["customers"], total["orders"]) == tuple(exact)
    revenue = Counter()
    for r in rows:
        revenue[r["period_level"], r["by_country"], r["by_segment"]] += r["revenue"]
    assert len(revenue) == 16 and set(revenue.values()) == {total["revenue"]}
    by_month = {r["period_start"]: r["orders"] for r in rows if r["period_level"] == "month" and not r["by_country"] and not r["by_segment"]}
    months = lines.groupBy(F.trunc("InvoiceDate", "month")).agg(F.count_distinct("InvoiceNo")).collect()
    assert by_month == {m: n for m, n in months}
    assert movements.revenue_drilldown(lines.limit(0), segments).count() == 0


def test_scores_of_single_and_undated_customers(spark):
    rows = [("a", 1, 5, 1, 10), ("b", 1, None, 1, 10), ("b", 2, 3, 2, 20), ("b", 3, 3, 3, 30)]
    metrics = spark.createDataFrame(rows, "shop string, CustomerID long, Recency long, Frequency long, MonetaryValue long")
    scores = {(r["shop"], r["CustomerID"]): (r["R"], r["F"], r["M"]) for r in customers.scores_within(metrics, "shop").collect()}
    assert scores == {("a", 1): (2, 2, 2), ("b", 1): (2, 1, 1), ("b", 2): (2, 2, 2), ("b", 3): (2, 4, 4)}
