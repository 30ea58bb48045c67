"""One-row data-quality reports: what cleaning removes and what stays doubtful."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_time_or_fail, iso_date
from tillroll.sources.tables import INVOICE_COLUMNS


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def line_quality_report(lines: DataFrame) -> DataFrame:
    """Rows, anonymous rows, exact repeats, prepared rows and doubtful prepared rows.

    One grouping over all eight columns gives every distinct line with its
    number of copies; one more aggregate over those rows gives the report.
    """
    copies = lines.groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    named = F.col("CustomerID").isNotNull()
    n = F.col("_copies")
    return copies.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~named, n)), F.lit(0)).cast("bigint").alias("anonymous_rows"),
        (F.coalesce(F.sum(F.when(named, n - 1)), F.lit(0))).cast("bigint").alias("duplicate_rows"),
        _count_if(named).alias("prepared_rows"),
        _count_if(named & invoice_time_or_fail(F.col("InvoiceDate")).isNull()).alias("undated_rows"),
        _count_if(named & F.col("UnitPrice").isNull()).alias("unpriced_rows"),
        _count_if(named & (F.col("Quantity") < 0)).alias("return_rows"),
        _count_if(named & F.col("Description").isNull()).alias("no_description_rows"),
        _count_if(named & F.col("Country").isNull()).alias("no_country_rows"),
    )


def sales_quality_report(sales: DataFrame) -> DataFrame:
    """Rows dropped, filled, unranked, malformed and repeated in the daily sales.

    Grouping over all columns gives each distinct row with its copies, so
    the report is one more aggregate over those rows.
    """
    copies = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_copies"))
    kept = F.col("date").isNotNull()
    n = F.col("_copies")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return copies.agg(
        rows_where(F.lit(True)).alias("rows"),
        rows_where(~kept).alias("undated_rows"),
        rows_where(kept).alias("kept_rows"),
        rows_where(kept & F.col("quantity").isNull()).alias("filled_quantity_rows"),
        rows_where(kept & F.col("revenue").isNull()).alias("filled_revenue_rows"),
        rows_where(kept & F.col("product_id").isNull()).alias("unranked_rows"),
        rows_where(kept & iso_date(F.col("date")).isNull()).alias("malformed_date_rows"),
        (rows_where(F.lit(True)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


# Reference SQL (DuckDB) for the two reports.
LINE_QUALITY_REPORT_SQL = """
WITH named AS (SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL),
d AS (SELECT DISTINCT * FROM named)
SELECT (SELECT COUNT(*) FROM invoice_lines) AS rows,
       (SELECT COUNT(*) FROM invoice_lines WHERE CustomerID IS NULL) AS anonymous_rows,
       (SELECT COUNT(*) FROM named) - (SELECT COUNT(*) FROM d) AS duplicate_rows,
       (SELECT COUNT(*) FROM d) AS prepared_rows,
       (SELECT COUNT(*) FROM d WHERE InvoiceDate IS NULL) AS undated_rows,
       (SELECT COUNT(*) FROM d WHERE UnitPrice IS NULL) AS unpriced_rows,
       (SELECT COUNT(*) FROM d WHERE Quantity < 0) AS return_rows,
       (SELECT COUNT(*) FROM d WHERE Description IS NULL) AS no_description_rows,
       (SELECT COUNT(*) FROM d WHERE Country IS NULL) AS no_country_rows
"""

SALES_QUALITY_REPORT_SQL = """
WITH k AS (SELECT * FROM daily_sales WHERE date IS NOT NULL)
SELECT (SELECT COUNT(*) FROM daily_sales) AS rows,
       (SELECT COUNT(*) FROM daily_sales WHERE date IS NULL) AS undated_rows,
       (SELECT COUNT(*) FROM k) AS kept_rows,
       (SELECT COUNT(*) FROM k WHERE quantity IS NULL) AS filled_quantity_rows,
       (SELECT COUNT(*) FROM k WHERE revenue IS NULL) AS filled_revenue_rows,
       (SELECT COUNT(*) FROM k WHERE product_id IS NULL) AS unranked_rows,
       (SELECT COUNT(*) FROM k WHERE NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                         AND TRY_CAST(date AS DATE) IS NOT NULL)) AS malformed_date_rows,
       (SELECT COUNT(*) FROM daily_sales) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_sales)) AS repeated_rows
"""
