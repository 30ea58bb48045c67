"""The dashboard's full set of result tables, built from one prepared table.

The prepared lines are stored once; every report reads that table, and the
customer reports share one checkpointed customer aggregate. Each result is
stored as its own table under the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers as cust
from tillroll.operators import prepare as prep
from tillroll.operators import sales, trends
from tillroll.plans.dashboard import invoice_lines
from tillroll.session import work_dir
from tillroll.sources.sinks import replace_path


def build_reports(lines: DataFrame, out_dir: str, freq: str = "M", n: int = 10) -> DataFrame:
    """Store every dashboard result under ``out_dir``; return one row per stored table.

    ``freq`` picks the trend period (``D``, ``W``, ``M``, ``Q``, ...) and ``n``
    the number of top products (5 to 20).
    """
    spark = lines.sparkSession
    prepared = replace_path(prep.prepare_lines(lines), f"{out_dir}/prepared_lines")
    customers = cust.customer_table(prepared)
    results = {
        "kpis": sales.kpis(prepared),
        "revenue_trend": trends.revenue_trend(prepared, freq),
        "top_products": sales.top_products_by_units(prepared, n),
        "rfm_segments": cust.rfm_segments(customers),
        "segment_distribution": cust.segment_distribution(customers),
        "customer_lifetime_value": cust.lifetime_value(customers),
        "top_customers": cust.top_customers(customers),
        "clv_histogram": cust.clv_histogram(customers),
        "country_revenue": sales.country_ranking(prepared),
    }
    index = []
    for name, result in results.items():
        stored = replace_path(result, f"{out_dir}/{name}")
        index.append((name, stored.count(), f"{out_dir}/{name}"))
    return spark.createDataFrame(index, "report string, rows bigint, location string").withColumn(
        "period", F.lit(trends.period(freq).name)
    )


def report_tables(spark: SparkSession, tables_dir: str, freq: str = "M", n: int = 10) -> DataFrame:
    """All dashboard results, with trends per period ``freq`` and the top ``n`` products."""
    return build_reports(invoice_lines(spark, tables_dir), work_dir(spark, "reports"), freq, n)
