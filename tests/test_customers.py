"""Customer results on the hand-checked edge table and degenerate inputs."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import INVOICE_SCHEMA, edge_lines, edge_rows
from tillroll.operators import customers as cust
from tillroll.operators import prepare as prep
from tillroll.operators import sales, trends

EXPECTED = {
    # id: recency, frequency, monetary, R, F, M, segment, units, lifespan, clv
    1: (1, 4, 185, 4, 4, 4, "Best Customers", 24, 85, 785.17),
    2: (1, 2, 20, 4, 3, 2, "Loyal Customers", 3, 0, 7300.00),
    3: (1, 1, 200, 3, 1, 4, "Big Spenders", 5, 0, 73000.00),
    4: (43, 1, 3, 3, 1, 2, "Others", 3, 0, 1095.00),
    5: (90, 3, 40, 1, 4, 3, "Needs Attention", 6, 2, 4866.67),
    9: (79, 1, 0, 2, 2, 1, "At Risk", 6, 0, 0.00),
    10: (79, 1, 1, 1, 2, 1, "At Risk", 1, 0, 365.00),
}


@pytest.fixture(scope="module")
def edge(spark):
    return prep.prepare_lines(edge_lines(spark))


def test_rfm_and_clv_on_edge_table(edge):
    table = {r["CustomerID"]: r for r in cust.customer_table(edge).collect()}
    assert sorted(table) == sorted(EXPECTED)
    for cid, (rec, freq, mon, r, f, m, seg, units, life, clv) in EXPECTED.items():
        row = table[cid]
        assert (row["Recency"], row["Frequency"], row["MonetaryValue"]) == (rec, freq, Decimal(mon))
        assert (row["R"], row["F"], row["M"], row["Segment"]) == (r, f, m, seg)
        assert row["RFM_Segment"] == f"{r}{f}{m}" and row["RFM_Score"] == r + f + m
        assert (row["total_products"], row["purchase_lifespan"]) == (units, life)
        assert round(row["clv"], 2) == pytest.approx(clv)


def test_kpis_products_countries(edge):
    k = sales.kpis(edge).first()
    assert (k["total_revenue"], k["total_customers"], k["total_orders"]) == (Decimal(449), 7, 13)
    assert round(k["avg_order_value"], 2) == 34.54
    top = sales.top_products_by_units(edge, 5).collect()
    assert [(r["rank"], r["Description"], r["Quantity"]) for r in top] == [
        (1, "MUG", 24),
        (2, "CAFÉ SET", 7),
        (3, 'LAMP, 12" TALL', 7),
        (4, "PEN", 7),
    ]
    ranking = sales.country_ranking(edge).collect()
    assert [(r["rank"], r["Country"], r["TotalPrice"]) for r in ranking] == [
        (1, "Spain", Decimal(220)),
        (2, "France", Decimal(185)),
        (3, "Italy", Decimal(41)),
    ]


def test_trends(edge):
    def as_dict(freq):
        return {str(r[0]): r[1] for r in trends.revenue_trend(edge, freq).collect()}

    daily = as_dict("D")
    assert len(daily) == 92 and sum(1 for v in daily.values() if v != 0) == 10
    assert daily["2024-01-04"] == Decimal(-15)
    weekly = as_dict("W")
    assert len(weekly) == 14
    assert {k: v for k, v in weekly.items() if v != 0} == {
        "2024-01-07": 65, "2024-01-14": 80, "2024-01-21": 1, "2024-02-25": 3, "2024-03-03": 60, "2024-04-07": 240,
    }
    assert as_dict("M") == {"2024-01-31": 146, "2024-02-29": 63, "2024-03-31": 0, "2024-04-30": 240}
    assert as_dict("Q") == {"2024-03-31": 209, "2024-06-30": 240}
    assert as_dict("QS") == {"2024-01-01": 209, "2024-04-01": 240}
    assert as_dict("YE") == {"2024-12-31": 449}


def test_trend_ignores_session_time_zone(spark, edge):
    before = sorted(trends.revenue_trend(edge, "hour").collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(trends.revenue_trend(prep.prepare_lines(edge_lines(spark)), "hour").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert sum(r[1] for r in before) == Decimal(449)


def test_clv_histogram(edge):
    hist = cust.clv_histogram(cust.customer_table(edge)).collect()
    assert len(hist) == 50
    assert {r["bin"]: r["count"] for r in hist if r["count"]} == {1: 4, 4: 1, 6: 1, 50: 1}


def test_single_customer_scores_two(spark):
    one = [r for r in edge_rows() if r[6] == 1]
    row = cust.customer_table(prep.prepare_lines(spark.createDataFrame(one, INVOICE_SCHEMA))).first()
    assert (row["R"], row["F"], row["M"], row["Segment"]) == (2, 2, 2, "At Risk")


def test_bucket_edges_for_small_counts(spark):
    for n, expected in [(2, [1, 4]), (3, [1, 2, 4]), (6, [1, 1, 2, 3, 4, 4]), (7, [1, 1, 2, 2, 3, 4, 4])]:
        rows = [(f"I{i}", "S", "X", 1, "1/1/2024 10:00", Decimal(i), i, "Z") for i in range(1, n + 1)]
        table = cust.customer_table(prep.prepare_lines(spark.createDataFrame(rows, INVOICE_SCHEMA)))
        assert [r["M"] for r in table.orderBy("CustomerID").collect()] == expected


def test_undated_customer_makes_every_r_two(spark):
    rows = edge_rows() + [("A99", "S1", "MUG", 1, None, Decimal("2.50"), 77, "France")]
    table = cust.customer_table(prep.prepare_lines(spark.createDataFrame(rows, INVOICE_SCHEMA))).collect()
    assert {r["R"] for r in table} == {2}
    assert {r["CustomerID"]: r["Recency"] for r in table}[77] is None


def test_customer_without_invoice_numbers(spark):
    rows = edge_rows() + [(None, "S1", "MUG", 1, "1/5/2024 10:00", Decimal("2.50"), 88, "France")]
    table = {r["CustomerID"]: r for r in cust.customer_table(prep.prepare_lines(spark.createDataFrame(rows, INVOICE_SCHEMA))).collect()}
    assert table[88]["Frequency"] == 0
    assert table[88]["avg_order_value"] is None and table[88]["clv"] is None


def test_empty_input(spark):
    lines = spark.createDataFrame([r for r in edge_rows() if r[6] is None], INVOICE_SCHEMA)
    prepared = prep.prepare_lines(lines)
    k = sales.kpis(prepared).first()
    assert (k["total_revenue"], k["total_customers"], k["total_orders"], k["avg_order_value"]) == (0, 0, 0, None)
    assert cust.customer_table(prepared).count() == 0
    assert trends.revenue_trend(prepared, "M").count() == 0


def test_preparation_is_idempotent_and_order_free(spark):
    lines = edge_lines(spark)
    once = prep.dedup_lines(lines)
    assert sorted(prep.dedup_lines(once).collect()) == sorted(once.collect())
    shuffled = lines.repartition(5).orderBy(F.rand(7))
    assert sorted(prep.prepare_lines(shuffled).collect()) == sorted(prep.prepare_lines(lines).collect())


def test_unreadable_invoice_date_fails(spark):
    rows = edge_rows() + [("A98", "S1", "MUG", 1, "2024-01-05", Decimal("2.50"), 1, "France")]
    with pytest.raises(Exception, match="unreadable InvoiceDate"):
        prep.prepare_lines(spark.createDataFrame(rows, INVOICE_SCHEMA)).collect()
