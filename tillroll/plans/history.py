"""The shop's invoice history: one lasting table that uploads are added to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.prepare import PREPARED_LINES_SQL
from tillroll.plans.dashboard import prepared
from tillroll.plans.uploads import prepare_transactions
from tillroll.session import lasting_name
from tillroll.sources.sinks import add_new_rows, replace_table
from tillroll.sources.uploads import PREPARE_TRANSACTIONS_SQL


def invoice_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the lines of all accepted uploads to the stored invoice history and read it back.

    The history starts as the shop's prepared lines. A line that it holds already,
    or that several uploads share, is not added again, so a load can be repeated.
    """
    history = lasting_name("invoice_history", tables_dir)
    if not spark.catalog.tableExists(history):
        replace_table(prepared(spark, tables_dir), history)
    return add_new_rows(prepare_transactions(spark, tables_dir).drop("upload_id"), history)


# Reference SQL (DuckDB) over ``invoice_lines`` and ``upload_lines``.
INVOICE_HISTORY_SQL = f"""
WITH history AS ({PREPARED_LINES_SQL}), uploaded AS ({PREPARE_TRANSACTIONS_SQL})
SELECT * FROM history UNION ALL (SELECT * EXCLUDE (upload_id) FROM uploaded EXCEPT SELECT * FROM history)"""
