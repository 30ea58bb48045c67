"""Laws that hold whatever the data: totals agree across reports, and partitioning does not matter."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import customers as cust
from tillroll.operators import sales, trends
from tillroll.plans import dashboard


@pytest.fixture(scope="module")
def prepared(spark):
    return dashboard.prepared(spark, data_dir("odd")).cache()


def test_every_trend_sums_to_dated_revenue(prepared):
    dated = prepared.where(F.col("InvoiceDate").isNotNull()).select(F.sum("TotalPrice")).first()[0]
    for freq in ("hour", "day", "week", "month", "quarter", "year", "month_start", "quarter_start", "year_start"):
        rows = trends.revenue_trend(prepared, freq).collect()
        assert sum(r["TotalPrice"] for r in rows) == dated, freq
        labels = [r["InvoiceDate"] for r in rows]
        assert len(labels) == len(set(labels)), freq


def test_segments_cover_every_customer(prepared):
    customers = cust.customer_table(prepared)
    n = sales.kpis(prepared).first()["total_customers"]
    dist = cust.segment_distribution(customers).collect()
    assert sum(r["count"] for r in dist) == n
    assert abs(sum(r["share"] for r in dist) - 1.0) < 1e-9
    assert sum(r["customers"] for r in cust.segment_revenue(customers).collect()) == n


def test_results_ignore_partition_count(spark, prepared):
    def snapshot():
        table = cust.customer_table(prepared.repartition(5))
        return sorted(table.select("CustomerID", "R", "F", "M", "Segment", "clv").collect())

    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert few == many
