"""Figures at every level of period, country and segment, and moves between segments.

Both reports ask the same lines many questions: sixteen groupings with exact
distinct counts, and a segment for every customer at every quarter's end. The
lines are read once and summed per invoice or per customer and quarter; all
that follows works on those sums.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_days
from tillroll.operators.customers import scores_within, with_segments
from tillroll.session import checkpointed

_DEC = "decimal(38,4)"
#: Period level, whether by country, whether by segment.
WAYS = tuple(product(("all", "year", "quarter", "month"), (False, True), (False, True)))
_ROW = ("period_level", "period_start", "by_country", "Country", "by_segment", "Segment")


def _row(way: tuple[str, bool, bool], month: Column, country: Column, segment: Column) -> Column:
    """The report row that a month, country and segment count towards if split that way."""
    level, by_country, by_segment = way
    values = (
        F.lit(level), F.lit(None).cast("date") if level == "all" else F.trunc(month, level),
        F.lit(by_country), country if by_country else F.lit(None).cast("string"),
        F.lit(by_segment), segment if by_segment else F.lit(None).cast("string"),
    )
    return F.struct(*[value.alias(name) for value, name in zip(values, _ROW, strict=True)])


def _distinct_counts(facts: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct ``key`` values in every report row.

    The cells of month, country and segment in which a value occurs are gathered
    first (mostly one, and never more than the report has rows). The value then
    counts once in each row that any of them belongs to.
    """
    cells = (
        facts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.collect_set(F.struct("month", "Country", "Segment")).alias("cells"))
    )
    def rows_of(way: tuple[str, bool, bool]) -> Column:
        return F.array_distinct(F.transform("cells", lambda cell: _row(way, cell["month"], cell["Country"], cell["Segment"])))

    rows = F.flatten(F.array(*[rows_of(way) for way in WAYS]))
    return cells.select(F.inline(rows)).groupBy(*_ROW).agg(F.count(F.lit(1)).alias(name))


def revenue_drilldown(prepared: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue, units, customers and orders for each of 16 ways to split the lines.

    Ways combine no period, years, quarters or months with or without countries and
    with or without segments. A column that is not split by is NULL; where it is
    split by, NULL stands for lines without a date or country. ``segments`` has the
    Segment of every CustomerID.
    """
    month = F.trunc(F.col("InvoiceDate").cast("date"), "month").alias("month")
    invoices = prepared.groupBy("CustomerID", "InvoiceNo", month, "Country").agg(
        F.sum("TotalPrice").cast(_DEC).alias("revenue"), F.sum("Quantity").alias("units")
    )
    facts = checkpointed(invoices.join(segments.select("CustomerID", "Segment"), "CustomerID"))
    sums = facts.groupBy("month", "Country", "Segment").agg(F.sum("revenue").cast(_DEC).alias("revenue"), F.sum("units").alias("units"))
    rows = F.array(*[_row(way, F.col("month"), F.col("Country"), F.col("Segment")) for way in WAYS])
    spread = sums.select("revenue", "units", F.inline(rows))
    parts = (spread, _distinct_counts(facts, "CustomerID", "customers"), _distinct_counts(facts, "InvoiceNo", "orders"))
    measures = {"revenue": _DEC, "units": "bigint", "customers": "bigint", "orders": "bigint"}
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    totals = stacked.groupBy(*_ROW).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in measures.items()])
    return totals.withColumn("avg_order_value", F.try_divide(F.col("revenue").cast("double"), F.col("orders")))


def segments_by_quarter(prepared: DataFrame) -> DataFrame:
    """Segment of every customer at the end of each quarter, from the lines up to then.

    Covers every quarter from a customer's first line to the last line of all.
    Columns: quarter (its first day), CustomerID, Segment. Undated lines are left out.
    """
    quarter = F.trunc(F.col("InvoiceDate").cast("date"), "quarter").alias("quarter")
    invoices = (
        prepared.where(F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID", "InvoiceNo", quarter)
        .agg(F.sum("TotalPrice").alias("revenue"), F.max("InvoiceDate").alias("last"))
    )
    # An invoice counts as an order from the first quarter that has a line of it.
    first_seen = F.row_number().over(Window.partitionBy("CustomerID", "InvoiceNo").orderBy("quarter")) == 1
    changes = (
        invoices.withColumn("new", first_seen & F.col("InvoiceNo").isNotNull())
        .groupBy("CustomerID", "quarter")
        .agg(F.sum("revenue").alias("revenue"), F.max("last").alias("last"), F.count_if("new").alias("orders"))
    )
    changes = checkpointed(changes)
    latest = changes.select(F.max("quarter")).scalar()
    by_quarter = Window.partitionBy("CustomerID").orderBy("quarter")
    so_far = by_quarter.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each customer and active quarter, whose totals hold until the next one.
    totals = changes.select(
        "CustomerID",
        "quarter",
        F.coalesce(F.add_months(F.lead("quarter").over(by_quarter), -3), latest).alias("until"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast(_DEC).alias("MonetaryValue"),
        F.sum("orders").over(so_far).alias("Frequency"),
        F.max("last").over(so_far).alias("last"),
    ).withColumn("quarter", F.explode(F.sequence("quarter", "until", F.expr("INTERVAL 3 MONTHS"))))
    # one row for each quarter of the calendar
    snapshots = totals.groupBy("quarter").agg((F.max("last") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
    metrics = totals.join(F.broadcast(snapshots), "quarter").withColumn("Recency", elapsed_days(F.col("snapshot"), F.col("last")))
    return with_segments(scores_within(metrics, "quarter")).select("quarter", "CustomerID", "Segment")


def segment_migration(prepared: DataFrame) -> DataFrame:
    """Customers by their segment at the end of each quarter and of the one before.

    ``quarter`` is the last day. ``from_segment`` is NULL for customers who had not
    bought before. Those who stay in their segment are counted too.
    """
    before = F.lag("Segment").over(Window.partitionBy("CustomerID").orderBy("quarter"))
    return (
        segments_by_quarter(prepared)
        .withColumn("from_segment", before)
        .groupBy(F.last_day(F.add_months("quarter", 2)).alias("quarter"), "from_segment", F.col("Segment").alias("to_segment"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def _drilldown_sql() -> str:
    from tillroll.operators.customers import RFM_SEGMENTS_SQL
    from tillroll.operators.prepare import PREPARED_LINES_SQL

    ways = []
    for level, by_country, by_segment in WAYS:
        start = "CAST(NULL AS DATE)" if level == "all" else f"CAST(date_trunc('{level}', InvoiceDate) AS DATE)"
        ways.append(
            f"""SELECT '{level}' AS period_level, {start} AS period_start, {by_country} AS by_country,
       {"Country" if by_country else "NULL"} AS Country, {by_segment} AS by_segment, {"Segment" if by_segment else "NULL"} AS Segment,
       CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS revenue, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS units,
       COUNT(DISTINCT CustomerID) AS customers, COUNT(DISTINCT InvoiceNo) AS orders,
       CAST(COALESCE(SUM(TotalPrice), 0) AS DOUBLE) / NULLIF(COUNT(DISTINCT InvoiceNo), 0) AS avg_order_value
FROM lines GROUP BY ALL HAVING COUNT(*) > 0"""
        )
    return f"""
WITH prepared AS ({PREPARED_LINES_SQL}), segments AS ({RFM_SEGMENTS_SQL}),
lines AS MATERIALIZED (SELECT p.*, s.Segment FROM prepared p JOIN segments s USING (CustomerID))
{" UNION ALL ".join(ways)}"""


# Reference SQL (DuckDB) over ``invoice_lines``.
REVENUE_DRILLDOWN_SQL = _drilldown_sql()
