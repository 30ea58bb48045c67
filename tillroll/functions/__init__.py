"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` made of Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from tillroll.functions.nulls import NULL_TOKENS, null_if_token
from tillroll.functions.dates import (
    elapsed_days,
    invoice_time,
    invoice_time_or_fail,
    iso_date,
)
from tillroll.functions.csv import csv_fields, field_named

__all__ = [
    "NULL_TOKENS",
    "null_if_token",
    "elapsed_days",
    "invoice_time",
    "invoice_time_or_fail",
    "iso_date",
    "csv_fields",
    "field_named",
]
