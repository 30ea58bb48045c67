"""Dashboard load of uploaded transaction files: validate, quarantine, prepare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.customers import CLV_COLUMNS, RFM_COLUMNS, customer_tables
from tillroll.operators.dashboards import dashboards
from tillroll.session import lasting_name, work_dir
from tillroll.sources import uploads as up
from tillroll.sources.sinks import replace_path, replace_table
from tillroll.sources.tables import read_upload_lines, table_path


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uploaded transaction files, line by line as bytes."""
    return read_upload_lines(spark, table_path(tables_dir, "upload_lines"))


def missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload, the required columns its header lacks."""
    return up.missing_columns(upload_lines(spark, tables_dir))


def upload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: whether it can be loaded, and why not."""
    return up.upload_validation(upload_lines(spark, tables_dir))


def scan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines of every readable upload."""
    return up.scan_transactions(upload_lines(spark, tables_dir))


def load_uploads(uploads: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Store rejected uploads with their reason and accepted uploads as prepared lines.

    Returns the accepted prepared lines as stored.
    """
    # one row per upload, stored once and used for both tables
    checked = replace_path(up.upload_validation(uploads), f"{quarantine_path}_checked")
    replace_path(checked.where(F.col("status") != up.OK), quarantine_path)
    return replace_path(up.prepare_uploads(uploads, checked), accepted_path)


def prepare_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every upload, quarantine the rejected ones and prepare the rest."""
    base = work_dir(spark, "uploads")
    return load_uploads(upload_lines(spark, tables_dir), f"{base}/accepted", f"{base}/quarantine")


def upload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every upload and store the rejected ones with their reasons."""
    rejected = up.upload_validation(upload_lines(spark, tables_dir)).where(F.col("status") != up.OK)
    return replace_path(rejected, f"{work_dir(spark, 'uploads')}/quarantine")


def upload_dashboard(spark: SparkSession, tables_dir: str, freq: str = "month", n: int = 10) -> DataFrame:
    """The whole dashboard of every accepted upload, each from its own lines alone.

    Also stores the segments and the lifetime value of every upload's customers.
    ``freq`` picks the trend period and ``n`` the number of top products.
    """
    lines = prepare_transactions(spark, tables_dir)
    customers = replace_table(customer_tables(lines, "upload_id"), lasting_name("upload_customers", tables_dir))
    for name, columns in {"upload_rfm_segments": RFM_COLUMNS, "upload_lifetime_values": CLV_COLUMNS}.items():
        replace_table(customers.select("upload_id", *columns), lasting_name(name, tables_dir))
    return dashboards(lines, customers, "upload_id", freq, n)
