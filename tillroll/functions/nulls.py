"""Field values that mean "missing" in the shop's CSV exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The texts a CSV field may hold to mean a missing value (the default
# missing-value markers of the spreadsheet and pandas tools the exports
# come from), matched exactly, case included.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_token(field: Column) -> Column:
    """The field, or NULL when it is one of :data:`NULL_TOKENS`."""
    return F.when(~field.isin(*NULL_TOKENS), field)
