"""Sales jobs: the stored daily sales and the landed sales feed.

The sales load reads every landed file, cleans the rows (drop undated
rows, fill missing measures with 0), replaces the stored sales table and
reports the ten products with the most revenue from what it stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import demand
from tillroll.operators import prepare as prep
from tillroll.operators import quality
from tillroll.operators import sales
from tillroll.operators import stock
from tillroll.session import lasting_name
from tillroll.sources import feed
from tillroll.sources.sinks import append_table, replace_path, replace_table
from tillroll.sources.tables import read_daily_sales, read_feed_lines, table_path


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily sales, typed."""
    return read_daily_sales(spark, table_path(tables_dir, "daily_sales"))


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed sales files, line by line."""
    return read_feed_lines(spark, table_path(tables_dir, "sales_feed_lines"))


def cleaned_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales as the load keeps them: dated rows, missing measures as zero."""
    return prep.clean_sales(daily_sales(spark, tables_dir))


def drop_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales rows that have a date; malformed date text is kept."""
    return prep.drop_undated(daily_sales(spark, tables_dir))


def fill_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales with missing quantity and revenue set to zero."""
    return prep.fill_measures(daily_sales(spark, tables_dir))


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product from the cleaned daily sales."""
    return sales.product_revenue(cleaned_sales(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the most revenue in the daily sales, ranked."""
    return sales.top_products_by_revenue(cleaned_sales(spark, tables_dir), n)


def sales_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, units and revenue per real sale date."""
    return sales.sales_daily_revenue(cleaned_sales(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units expected of every product, for the next four weeks and, as a test, the last four."""
    return demand.product_demand_forecast(daily_sales(spark, tables_dir))


def stock_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's class by revenue (A, B, C) and by steadiness of demand (X, Y, Z)."""
    return stock.stock_classes(daily_sales(spark, tables_dir))


def sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and products where the stored daily sales and the landed files differ."""
    return stock.sales_reconciliation(cleaned_sales(spark, tables_dir), feed.cleaned_feed(feed_lines(spark, tables_dir)))


def sales_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row report of dropped, filled, unranked, malformed and repeated sales rows."""
    return quality.sales_quality_report(daily_sales(spark, tables_dir))


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned daily sales to the shop's stored sales and read them back; each call adds them once more."""
    return append_table(cleaned_sales(spark, tables_dir), lasting_name("appended_sales", tables_dir))


def scan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every landed sales file, each bound by its own header."""
    return feed.parse_sales_lines(feed_lines(spark, tables_dir))


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: data lines, rows kept and revenue."""
    return feed.feed_file_summary(feed_lines(spark, tables_dir))


def merge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier per-product totals (daily sales) plus the landed feed's totals."""
    earlier = sales.product_revenue(cleaned_sales(spark, tables_dir))
    batch = sales.product_revenue(feed.cleaned_feed(feed_lines(spark, tables_dir)))
    return sales.merge_totals(earlier, batch)


def load_sales(lines: DataFrame, target: str, n: int = 10, store: Callable[[DataFrame, str], DataFrame] = replace_path) -> DataFrame:
    """Replace the stored sales table ``target`` with the cleaned feed; top ``n`` by revenue.

    ``store`` says whether ``target`` is a path or, with ``replace_table``, a catalog table.

    The source is resolved before the old table is replaced, and the report
    is computed from the stored table, not by parsing the feed again.
    """
    stored = store(feed.cleaned_feed(lines), target)
    return sales.top_products_by_revenue(stored, n)


def sales_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole sales load of the landed feed; returns the top 10 products by revenue."""
    target = lasting_name("sales", tables_dir)
    return load_sales(feed_lines(spark, tables_dir), target, store=replace_table).select("product_id", "revenue")


def _feed_sql(body: str) -> str:
    return f"WITH cleaned AS ({feed.CLEANED_FEED_SQL}) {body}"


# Reference SQL (DuckDB) for the feed jobs.
SALES_ETL_SQL = _feed_sql(
    """SELECT product_id, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
FROM cleaned WHERE product_id IS NOT NULL GROUP BY product_id
ORDER BY revenue DESC, product_id LIMIT 10"""
)
MERGE_TOTALS_SQL = f"""
WITH feed_clean AS ({feed.CLEANED_FEED_SQL}),
sales_clean AS (SELECT product_id, COALESCE(revenue, 0) AS revenue FROM daily_sales WHERE date IS NOT NULL)
SELECT product_id, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
FROM (SELECT product_id, revenue FROM feed_clean UNION ALL SELECT product_id, revenue FROM sales_clean)
WHERE product_id IS NOT NULL GROUP BY product_id
"""
