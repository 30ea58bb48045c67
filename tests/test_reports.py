"""The full report set on the edge table, and the command-line job list."""

from tests.fixtures import edge_lines
from tillroll.__main__ import jobs
from tillroll.plans.reports import build_reports


def test_report_set(spark, scratch_dir):
    index = {r["report"]: r for r in build_reports(edge_lines(spark), f"{scratch_dir}/reports", "M", 5).collect()}
    rows = {name: r["rows"] for name, r in index.items()}
    assert rows == {
        "kpis": 1,
        "revenue_trend": 4,
        "top_products": 4,
        "rfm_segments": 7,
        "segment_distribution": 6,
        "customer_lifetime_value": 7,
        "top_customers": 7,
        "clv_histogram": 50,
        "country_revenue": 3,
    }
    assert {r["period"] for r in index.values()} == {"month"}
    stored = spark.read.parquet(index["rfm_segments"]["location"])
    assert stored.where("Segment = 'Best Customers'").count() == 1


def test_command_line_lists_the_jobs():
    names = jobs()
    for expected in ("rfm_segments", "sales_etl", "prepare_transactions", "report_tables", "trend_weekly"):
        assert expected in names
    assert "prepared" in names and "invoice_lines" in names


def test_command_line_runs_a_job(spark, scratch_dir, capsys):
    from tests.conftest import data_dir
    from tillroll.__main__ import main

    assert main(["kpi_summary", data_dir("sf0.001"), "--show", "1"]) == 0
    assert "total_revenue" in capsys.readouterr().out
    assert main(["trend_monthly", data_dir("sf0.001"), "--out", f"{scratch_dir}/monthly"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/monthly").count() > 0
