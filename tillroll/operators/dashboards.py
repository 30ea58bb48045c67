"""The whole dashboard for many sources at once, such as uploaded files.

Each source is treated as if its lines were the only ones: ranks, snapshots,
calendars and bins are its own. All sources go through the same few jobs, so the
work does not depend on how many there are, and one may hold most of the lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.customers import HISTOGRAM_BINS, bin_of
from tillroll.operators.trends import gap_filled, period

_DEC = "decimal(38,4)"
TOP_CUSTOMERS = 10


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("double")


def _first_in_group(rows: DataFrame, within: str, order: list[Column], n: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(within).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def _kpis(prepared: DataFrame, customers: DataFrame, within: str) -> DataFrame:
    # (source, invoice) pairs are counted as rows, so a large source is spread over tasks
    orders = prepared.where(F.col("InvoiceNo").isNotNull()).select(within, "InvoiceNo").distinct().groupBy(within).agg(F.count(F.lit(1)).alias("orders"))
    figures = (
        customers.groupBy(within)
        .agg(_total("total_revenue").alias("total_revenue"), F.count(F.lit(1)).cast("double").alias("total_customers"))
        .join(orders, within, "left")
        .withColumn("total_orders", F.coalesce("orders", F.lit(0)).cast("double"))
        .withColumn("avg_order_value", F.try_divide("total_revenue", "total_orders"))
    )
    names = ("total_revenue", "total_customers", "total_orders", "avg_order_value")
    return figures.select(within, F.inline(F.array(*[F.struct(F.lit(n).alias("item"), F.col(n).alias("value")) for n in names])))


def _trend(prepared: DataFrame, within: str, freq: str) -> DataFrame:
    p = period(freq)
    totals = (
        prepared.where(F.col("InvoiceDate").isNotNull())
        .groupBy(within, p.start(F.col("InvoiceDate")).alias("start"))
        .agg(_total("TotalPrice").alias("value"))
    )
    filled = gap_filled(totals, p, "start", {"value": F.lit(0.0)}, within)
    return filled.select(within, p.label(F.col("start")).cast("string").alias("item"), "value")


def _histogram(customers: DataFrame, within: str) -> DataFrame:
    valued = customers.where(F.col("clv").isNotNull()).select(within, "clv")
    ends = valued.groupBy(within).agg(F.min("clv").alias("lo"), F.max("clv").alias("hi"))
    place = bin_of(F.col("clv"), F.col("lo"), F.col("hi"), HISTOGRAM_BINS)
    counted = valued.join(ends, within).select(within, place.alias("bin"), F.lit(1).alias("one"))
    empty = ends.select(within, F.explode(F.sequence(F.lit(1), F.lit(HISTOGRAM_BINS))).alias("bin"), F.lit(0).alias("one"))
    return counted.unionByName(empty).groupBy(within, F.col("bin").cast("string").alias("item")).agg(_total("one").alias("value"))


def dashboards(prepared: DataFrame, customers: DataFrame, within: str, freq: str = "month", n: int = 10) -> DataFrame:
    """One row per source ``within``, report and item, with its value.

    Reports: ``kpis``, ``trend`` (labels of the periods, empty ones included),
    ``top_products`` (net units of the ``n`` best), ``segments`` (customers),
    ``top_customers`` (lifetime value), ``clv_histogram`` (customers per bin) and
    ``countries`` (revenue). ``customers`` comes from
    :func:`tillroll.operators.customers.customer_tables`.
    """
    if not 5 <= n <= 20:
        raise ValueError("the number of top products must be between 5 and 20")
    units = (
        prepared.where(F.col("Description").isNotNull())
        .groupBy(within, F.col("Description").alias("item"))
        .agg(F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"))
    )
    best = _first_in_group(customers.select(within, "CustomerID", "clv"), within, [F.col("clv").desc_nulls_last(), F.col("CustomerID").asc()], TOP_CUSTOMERS)
    reports = {
        "kpis": _kpis(prepared, customers, within),
        "trend": _trend(prepared, within, freq),
        "top_products": _first_in_group(units, within, [F.col("units").desc(), F.col("item").asc()], n).select(
            within, "item", F.col("units").cast("double").alias("value")
        ),
        "segments": customers.groupBy(within, F.col("Segment").alias("item")).agg(F.count(F.lit(1)).cast("double").alias("value")),
        "top_customers": best.select(within, F.col("CustomerID").cast("string").alias("item"), F.col("clv").alias("value")),
        "clv_histogram": _histogram(customers, within),
        "countries": prepared.where(F.col("Country").isNotNull())
        .groupBy(within, F.col("Country").alias("item"))
        .agg(_total("TotalPrice").alias("value")),
    }
    named = [rows.select(within, F.lit(name).alias("report"), "item", "value") for name, rows in reports.items()]
    return reduce(DataFrame.unionByName, named)
