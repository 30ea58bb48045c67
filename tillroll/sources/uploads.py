"""Uploaded transaction CSV files: decoding, validation and typing.

Each upload is one Latin-1 CSV file kept line by line as raw bytes. Line 1
is the header; columns bind by exact header name, in any order. Fields use
RFC 4180 quoting. An upload is checked as a whole before any of it loads:

* ``unreadable`` when a data line has more fields than the header,
* ``missing_columns`` when a required column is absent (names are exact:
  ``country`` is not ``Country``),
* ``bad_date`` when a line that would survive cleaning has an InvoiceDate
  in neither accepted format,
* ``ok`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv import csv_fields, field_named
from tillroll.functions.dates import invoice_time, invoice_time_or_fail
from tillroll.functions.nulls import null_if_token
from tillroll.functions.numbers import decimal_field, whole_number
from tillroll.operators.prepare import line_total
from tillroll.sources.lines import numbered_lines, with_headers
from tillroll.sources.tables import INVOICE_COLUMNS

OK = "ok"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
BAD_DATE = "bad_date"


def _required() -> Column:
    return F.array(*[F.lit(c) for c in INVOICE_COLUMNS])


def decoded_lines(uploads: DataFrame) -> DataFrame:
    """upload_id, line_no and the line text decoded from Latin-1."""
    return uploads.select(
        "upload_id", "line_no", F.decode(F.col("content"), "ISO-8859-1").alias("line")
    )


def read_upload_files(spark, path: str) -> DataFrame:
    """Read a folder of uploaded CSV files into the line form the checks work on.

    Each file is one upload: ``upload_id`` is the file name, ``line_no`` the
    1-based line number and ``content`` the line's raw bytes.
    """
    return numbered_lines(spark, path).withColumnRenamed("file_name", "upload_id")


def upload_headers(uploads: DataFrame) -> DataFrame:
    """One row per upload: its header names and the required names it lacks."""
    return (
        decoded_lines(uploads)
        .where(F.col("line_no") == 1)
        .select("upload_id", csv_fields(F.col("line")).alias("_header"))
        .withColumn(
            "missing_columns",
            F.filter(_required(), lambda name: ~F.array_contains(F.col("_header"), name)),
        )
    )


def missing_columns(uploads: DataFrame) -> DataFrame:
    """Per upload, the required columns its header lacks, in the required order."""
    return upload_headers(uploads).select("upload_id", "missing_columns")


def data_fields(uploads: DataFrame) -> DataFrame:
    """Non-blank data lines with their fields and their upload's header."""
    data = (
        decoded_lines(uploads)
        .where((F.col("line_no") > 1) & (F.col("line") != ""))
        .select("upload_id", "line_no", csv_fields(F.col("line")).alias("_fields"))
    )
    return with_headers(data, upload_headers(uploads), "upload_id")


def _named(name: str) -> Column:
    return null_if_token(field_named(F.col("_fields"), F.col("_header"), name))


def upload_validation(uploads: DataFrame) -> DataFrame:
    """One row per upload: status, missing columns and the number of data lines."""
    per_upload = data_fields(uploads).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.max(F.size("_fields") > F.size("_header")).alias("_too_long"),
        F.max(
            _named("CustomerID").isNotNull()
            & _named("InvoiceDate").isNotNull()
            & invoice_time(_named("InvoiceDate")).isNull()
        ).alias("_bad_date"),
    )
    return (
        upload_headers(uploads)
        .join(per_upload, "upload_id", "left")
        .select(
            "upload_id",
            F.when(F.col("_too_long"), UNREADABLE)
            .when(F.size("missing_columns") > 0, MISSING_COLUMNS)
            .when(F.col("_bad_date"), BAD_DATE)
            .otherwise(OK)
            .alias("status"),
            "missing_columns",
            F.coalesce("data_lines", F.lit(0).cast("bigint")).alias("data_lines"),
        )
    )


def _typed(raw: DataFrame, *keep: str) -> DataFrame:
    """Type the named text fields: whole numbers, four-place prices; other columns stay text."""
    where = _where()
    return raw.select(
        *keep,
        "InvoiceNo",
        "StockCode",
        "Description",
        whole_number(F.col("Quantity"), where).alias("Quantity"),
        "InvoiceDate",
        decimal_field(F.col("UnitPrice"), where).alias("UnitPrice"),
        whole_number(F.col("CustomerID"), where).alias("CustomerID"),
        "Country",
    )


def _named_fields(rows: DataFrame, *extra: Column) -> DataFrame:
    return rows.select("upload_id", "line_no", *[_named(c).alias(c) for c in INVOICE_COLUMNS], *extra)


def _where() -> Column:
    return F.concat(
        F.lit("upload "), F.col("upload_id").cast("string"), F.lit(" line "), F.col("line_no").cast("string")
    )


def _with_status(uploads: DataFrame, keep, validation: DataFrame | None = None) -> DataFrame:
    checked = validation if validation is not None else upload_validation(uploads)
    status = checked.where(keep(F.col("status"))).select("upload_id")
    return data_fields(uploads).join(status, "upload_id", "left_semi")


def scan_transactions(uploads: DataFrame) -> DataFrame:
    """Typed invoice lines of every readable upload; absent columns are NULL."""
    rows = _with_status(uploads, lambda s: s != UNREADABLE)
    return _typed(_named_fields(rows), "upload_id", "line_no")


def prepare_uploads(uploads: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Prepared invoice lines of the uploads that pass validation.

    Within each upload: drop lines without a customer, keep one of lines
    equal in every typed column (extra columns included, InvoiceDate as
    text), then parse InvoiceDate and add TotalPrice. ``validation`` may pass
    an already computed :func:`upload_validation`.
    """
    rows = _with_status(uploads, lambda s: s == OK, validation)
    extras = F.filter(
        F.zip_with(
            F.col("_header"),
            F.col("_fields"),
            lambda h, f: F.struct(h.alias("name"), null_if_token(f).alias("value")),
        ),
        lambda x: ~F.array_contains(_required(), x["name"]),
    )
    typed = _typed(_named_fields(rows, extras.alias("_extra")), "upload_id", "line_no", "_extra")
    return (
        typed.drop("line_no")
        .where(F.col("CustomerID").isNotNull())
        .dropDuplicates()
        .drop("_extra")
        .withColumn("InvoiceDate", invoice_time_or_fail(F.col("InvoiceDate")))
        .transform(line_total)
    )


# Reference SQL (DuckDB) over ``upload_lines``. DuckDB cannot decode Latin-1,
# but casting the bytes to text escapes only non-ASCII bytes and the double
# quote (as \x22, put back below), which leaves every comma and quote in
# place: enough to split fields and validate.
_TOKENS = ", ".join(f"'{t}'" for t in ("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL",
                                         "null", "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND",
                                         "1.#QNAN", "-1.#QNAN"))
_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in INVOICE_COLUMNS) + "]"

_SPLIT_CTE = f"""
l AS (SELECT upload_id, line_no, replace(CAST(content AS VARCHAR), '\\x22', '"') AS line FROM upload_lines),
f AS (SELECT upload_id, line_no, line,
             list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                            lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                      THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
      FROM l),
h AS (SELECT upload_id, fields AS hdr,
             list_filter({_REQUIRED_LIST}, lambda x: NOT list_contains(fields, x)) AS missing_columns
      FROM f WHERE line_no = 1)
"""

MISSING_COLUMNS_SQL = f"WITH {_SPLIT_CTE} SELECT upload_id, missing_columns FROM h"

UPLOAD_VALIDATION_SQL = f"""
WITH {_SPLIT_CTE},
d AS (SELECT f.upload_id, f.fields, h.hdr,
             f.fields[list_position(h.hdr, 'CustomerID')] AS cid,
             f.fields[list_position(h.hdr, 'InvoiceDate')] AS dt
      FROM f JOIN h USING (upload_id) WHERE f.line_no > 1 AND f.line <> ''),
v AS (SELECT upload_id, COUNT(*) AS data_lines,
             bool_or(len(fields) > len(hdr)) AS too_long,
             bool_or(cid IS NOT NULL AND cid NOT IN ({_TOKENS})
                     AND dt IS NOT NULL AND dt NOT IN ({_TOKENS})
                     AND (NOT regexp_full_match(dt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?')
                          OR try_strptime(dt, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) IS NULL)) AS bad_date
      FROM d GROUP BY upload_id)
SELECT h.upload_id,
       CASE WHEN v.too_long THEN 'unreadable'
            WHEN len(h.missing_columns) > 0 THEN 'missing_columns'
            WHEN v.bad_date THEN 'bad_date' ELSE 'ok' END AS status,
       h.missing_columns, COALESCE(v.data_lines, 0) AS data_lines
FROM h LEFT JOIN v USING (upload_id)
"""


def _latin1_text_sql(blob: str) -> str:
    """DuckDB expression decoding Latin-1 bytes: cast to text, then undo each ``\\xNN`` escape.

    The cast escapes control bytes, bytes above 0x7F, the quotes and the
    backslash; the backslash is restored last so no new escape appears.
    """
    escaped = [b for b in range(1, 256) if b < 0x20 or b >= 0x7F or b in (0x22, 0x27)]
    expr = f"CAST({blob} AS VARCHAR)"
    for b in escaped + [0x5C]:
        expr = f"replace({expr}, '\\x{b:02X}', chr({b}))"
    return expr


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _field(name: str) -> str:
    return _tok(f"fields[list_position(hdr, '{name}')]")


_TYPED_COLUMNS_SQL = f"""
{_field('InvoiceNo')} AS InvoiceNo, {_field('StockCode')} AS StockCode, {_field('Description')} AS Description,
CAST(CAST({_field('Quantity')} AS DECIMAL(38,6)) AS BIGINT) AS Quantity, {_field('InvoiceDate')} AS InvoiceDate,
CAST({_field('UnitPrice')} AS DECIMAL(18,4)) AS UnitPrice,
CAST(CAST({_field('CustomerID')} AS DECIMAL(38,6)) AS BIGINT) AS CustomerID, {_field('Country')} AS Country
"""

_DECODED_SPLIT_CTE = _SPLIT_CTE.replace(
    """replace(CAST(content AS VARCHAR), '\\x22', '"')""", _latin1_text_sql("content")
)

SCAN_TRANSACTIONS_SQL = f"""
WITH {_DECODED_SPLIT_CTE},
checked AS ({UPLOAD_VALIDATION_SQL}),
d AS (SELECT f.upload_id, f.line_no, f.fields, h.hdr FROM f JOIN h USING (upload_id)
      WHERE f.line_no > 1 AND f.line <> ''
        AND f.upload_id IN (SELECT upload_id FROM checked WHERE status <> 'unreadable'))
SELECT upload_id, line_no, {_TYPED_COLUMNS_SQL} FROM d
"""

PREPARE_TRANSACTIONS_SQL = f"""
WITH {_DECODED_SPLIT_CTE},
checked AS ({UPLOAD_VALIDATION_SQL}),
d AS (SELECT f.upload_id, f.fields, h.hdr FROM f JOIN h USING (upload_id)
      WHERE f.line_no > 1 AND f.line <> ''
        AND f.upload_id IN (SELECT upload_id FROM checked WHERE status = 'ok')),
typed AS (SELECT DISTINCT upload_id, {_TYPED_COLUMNS_SQL},
                 list_transform(list_filter(range(1, len(hdr) + 1),
                                            lambda i: NOT list_contains({_REQUIRED_LIST}, hdr[i])),
                                lambda i: {_tok('fields[i]')}) AS extra
          FROM d)
SELECT upload_id, InvoiceNo, StockCode, Description, Quantity,
       CAST(strptime(InvoiceDate, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) AS TIMESTAMP) AS InvoiceDate,
       UnitPrice, CustomerID, Country,
       CAST(CAST(Quantity AS DECIMAL(20,0)) * UnitPrice AS DECIMAL(38,4)) AS TotalPrice
FROM typed WHERE CustomerID IS NOT NULL
"""

UPLOAD_QUARANTINE_SQL = f"SELECT * FROM ({UPLOAD_VALIDATION_SQL}) WHERE status <> 'ok'"
