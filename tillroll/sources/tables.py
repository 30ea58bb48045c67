"""Typed readers for the stored Parquet tables.

Each reader selects and casts the declared columns, so a scan reads only
those columns and later filters reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight invoice-line columns every transactions source must carry.
INVOICE_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

INVOICE_TYPES = {
    "InvoiceNo": "string",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "bigint",
    "InvoiceDate": "string",
    "UnitPrice": "decimal(18,4)",
    "CustomerID": "bigint",
    "Country": "string",
}

SALES_TYPES = {
    "date": "string",
    "product_id": "bigint",
    "quantity": "bigint",
    "revenue": "decimal(18,4)",
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines as exported: eight columns, InvoiceDate still text."""
    return _typed(spark.read.parquet(path), INVOICE_TYPES)


def read_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """Daily product sales: date (text), product_id, quantity, revenue."""
    return _typed(spark.read.parquet(path), SALES_TYPES)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed sales CSV files kept line by line: file_name, line_no, line."""
    return _typed(
        spark.read.parquet(path),
        {"file_name": "string", "line_no": "bigint", "line": "string"},
    )


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded transaction CSV files kept line by line as raw bytes."""
    return _typed(
        spark.read.parquet(path),
        {"upload_id": "bigint", "line_no": "bigint", "content": "binary"},
    )
