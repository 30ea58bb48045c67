"""Every upload's dashboard equals that of its lines alone."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import customers as cust
from tillroll.operators import sales, trends
from tillroll.operators.dashboards import dashboards
from tillroll.plans import uploads


def _alone(lines, freq, n):
    """The reports of one source from the jobs that know only one."""
    table = cust.customer_table(lines)
    kpis = sales.kpis(lines).first().asDict()
    pairs = {
        "trend": trends.revenue_trend(lines, freq),
        "top_products": sales.top_products_by_units(lines, n).select("Description", "Quantity"),
        "segments": cust.segment_distribution(table).select("Segment", "count"),
        "top_customers": cust.top_customers(table).select("CustomerID", "clv"),
        "clv_histogram": cust.clv_histogram(table).select("bin", "count"),
        "countries": sales.country_revenue(lines),
    }
    found = {(report, str(item)): value for report, rows in pairs.items() for item, value in rows.collect()}
    return {k: v if v is None else pytest.approx(float(v)) for k, v in (found | {("kpis", k): v for k, v in kpis.items()}).items()}


@pytest.mark.parametrize(("freq", "n"), [("month", 10), ("W", 5)])
def test_each_upload_has_the_dashboard_of_its_lines(spark, freq, n):
    tables = data_dir("sf0.001")
    rows = uploads.upload_dashboard(spark, tables, freq, n).collect()
    lines = uploads.prepare_transactions(spark, tables)
    sizes = lines.groupBy("upload_id").count().orderBy(F.desc("count")).collect()
    assert {r["upload_id"] for r in rows} == {r["upload_id"] for r in sizes}
    for upload in (sizes[0]["upload_id"], sizes[-1]["upload_id"]):
        found = {(r["report"], r["item"]): r["value"] for r in rows if r["upload_id"] == upload}
        assert found == _alone(lines.where(F.col("upload_id") == upload).drop("upload_id"), freq, n)


def test_lines_without_dates_prices_or_names(spark):
    schema = "shop string, InvoiceNo string, Description string, Quantity long, InvoiceDate timestamp_ntz, CustomerID long, Country string, TotalPrice decimal(38,4)"
    lines = spark.createDataFrame([("a", None, None, None, None, 1, None, None)], schema)
    rows = dashboards(lines, cust.customer_tables(lines, "shop"), "shop").collect()
    assert {(r["report"], r["item"], r["value"]) for r in rows} == {
        ("kpis", "total_revenue", 0.0), ("kpis", "total_customers", 1.0), ("kpis", "total_orders", 0.0), ("kpis", "avg_order_value", None),
        ("segments", "At Risk", 1.0), ("top_customers", "1", None),
    }
    assert dashboards(lines.limit(0), cust.customer_tables(lines.limit(0), "shop"), "shop").count() == 0
