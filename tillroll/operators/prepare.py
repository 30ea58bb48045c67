"""Cleaning and typing of invoice lines and daily sales.

Invoice lines are prepared in a fixed order: drop anonymous lines, drop
exact repeats (comparing InvoiceDate as text), parse the invoice time and
add the line total. Returns, zero and missing prices and undated lines are
kept. Sales rows lose only rows without a date; missing measures become 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_time_or_fail
from tillroll.sources.tables import INVOICE_COLUMNS


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Lines that carry a CustomerID; guest orders cannot be attributed to anyone."""
    return lines.where(F.col("CustomerID").isNotNull())


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One of each set of lines equal in every column (NULL equals NULL).

    Each task collapses its own copies before the shuffle, so even a line
    repeated millions of times leaves every task as one row and no reducer
    receives the whole group.
    """
    return lines.dropDuplicates()


def parse_invoice_date(lines: DataFrame) -> DataFrame:
    """InvoiceDate text ``M/d/yyyy H:mm[:ss]`` becomes TIMESTAMP_NTZ; other text fails.

    The time is exploded from an array of one, which gives one row for each line: so
    every text is parsed, even if no later step reads the date, and only once.
    """
    return lines.withColumn("InvoiceDate", F.explode(F.array(invoice_time_or_fail(F.col("InvoiceDate")))))


def line_total(lines: DataFrame) -> DataFrame:
    """Add TotalPrice = Quantity x UnitPrice as an exact DECIMAL(38,4)."""
    return lines.withColumn(
        "TotalPrice",
        (F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice")).cast("decimal(38,4)"),
    )


def prepare_lines(lines: DataFrame) -> DataFrame:
    """The prepared invoice lines every dashboard report starts from."""
    return (
        lines.select(*INVOICE_COLUMNS)
        .transform(drop_anonymous)
        .transform(dedup_lines)
        .transform(parse_invoice_date)
        .transform(line_total)
    )


def drop_undated(sales: DataFrame) -> DataFrame:
    """Sales rows with a date; malformed date text is kept as written."""
    return sales.where(F.col("date").isNotNull())


def fill_measures(sales: DataFrame) -> DataFrame:
    """Missing quantity and revenue become 0."""
    return sales.withColumns(
        {
            "quantity": F.coalesce(F.col("quantity"), F.lit(0).cast("bigint")),
            "revenue": F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,4)")),
        }
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Rows the sales load stores: dated rows with measures filled."""
    return sales.transform(drop_undated).transform(fill_measures)


# Reference SQL (DuckDB) for the same steps over the table ``invoice_lines``.
PREPARED_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity,
       CAST(strptime(InvoiceDate, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) AS TIMESTAMP) AS InvoiceDate,
       UnitPrice, CustomerID, Country,
       CAST(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice AS DECIMAL(38,4)) AS TotalPrice
FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
                      UnitPrice, CustomerID, Country
      FROM invoice_lines WHERE CustomerID IS NOT NULL)
"""

DROP_ANONYMOUS_SQL = "SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL"

DEDUP_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"

PARSE_INVOICE_DATE_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity,
       CAST(strptime(InvoiceDate, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) AS TIMESTAMP) AS InvoiceDate,
       UnitPrice, CustomerID, Country
FROM invoice_lines
"""

LINE_TOTAL_SQL = """
SELECT *, CAST(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice AS DECIMAL(38,4)) AS TotalPrice
FROM invoice_lines
"""

DROP_UNDATED_SQL = "SELECT * FROM daily_sales WHERE date IS NOT NULL"

FILL_MEASURES_SQL = """
SELECT date, product_id, COALESCE(quantity, 0) AS quantity,
       CAST(COALESCE(revenue, 0) AS DECIMAL(18,4)) AS revenue
FROM daily_sales
"""

CLEAN_SALES_SQL = """
SELECT date, product_id, COALESCE(quantity, 0) AS quantity,
       CAST(COALESCE(revenue, 0) AS DECIMAL(18,4)) AS revenue
FROM daily_sales WHERE date IS NOT NULL
"""
