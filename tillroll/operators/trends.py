"""Revenue trends and monthly customer activity over a gap-free calendar.

Lines are summed per period start first, so only one row per period leaves
each task. The calendar runs from the first to the last period with a
dated line and is generated from period starts (a month sequence that
started on the 29th would otherwise drift). Its size depends on the time
span, not on the data. All arithmetic is on dates and TIMESTAMP_NTZ, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DEC = "decimal(38,4)"


@dataclass(frozen=True)
class Period:
    name: str
    start: Callable[[Column], Column]  # invoice time -> period start
    step: str  # interval between period starts
    label: Callable[[Column], Column]  # period start -> label


def _day(ts: Column) -> Column:
    return ts.cast("date")


def _hour_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def _trunc(unit: str) -> Callable[[Column], Column]:
    return lambda ts: F.trunc(ts.cast("date"), unit)


def _same(start: Column) -> Column:
    return start


PERIODS = {
    "hour": Period("hour", _hour_start, "INTERVAL 1 HOUR", _same),
    "day": Period("day", _day, "INTERVAL 1 DAY", _same),
    "week": Period("week", _trunc("week"), "INTERVAL 7 DAYS", lambda s: F.date_add(s, 6)),
    "month": Period("month", _trunc("month"), "INTERVAL 1 MONTH", F.last_day),
    "quarter": Period(
        "quarter", _trunc("quarter"), "INTERVAL 3 MONTHS", lambda s: F.last_day(F.add_months(s, 2))
    ),
    "year": Period(
        "year", _trunc("year"), "INTERVAL 1 YEAR", lambda s: F.make_date(F.year(s), F.lit(12), F.lit(31))
    ),
    "month_start": Period("month_start", _trunc("month"), "INTERVAL 1 MONTH", _same),
    "quarter_start": Period("quarter_start", _trunc("quarter"), "INTERVAL 3 MONTHS", _same),
    "year_start": Period("year_start", _trunc("year"), "INTERVAL 1 YEAR", _same),
}

# Frequency codes as the dashboard's users write them (pandas offset aliases).
FREQUENCY_ALIASES = {
    "H": "hour",
    "h": "hour",
    "D": "day",
    "W": "week",
    "W-SUN": "week",
    "M": "month",
    "ME": "month",
    "Q": "quarter",
    "QE": "quarter",
    "Q-DEC": "quarter",
    "Y": "year",
    "YE": "year",
    "A": "year",
    "MS": "month_start",
    "QS": "quarter_start",
    "YS": "year_start",
    "AS": "year_start",
}


def period(freq: str) -> Period:
    """The period for a name (``month``) or a frequency code (``M``, ``W``, ``QS``)."""
    name = FREQUENCY_ALIASES.get(freq, freq)
    if name not in PERIODS:
        raise ValueError(f"unsupported trend period: {freq!r}")
    return PERIODS[name]


def gap_filled(
    totals: DataFrame, p: Period, start: str, values: dict[str, Column], within: str | None = None
) -> DataFrame:
    """One row per period from the first to the last start in ``totals``, or in each group ``within``.

    Each total row also emits the empty periods up to the next start, with
    the ``values`` expressions' zero. ``totals`` holds one row per period
    with data, so the window that finds the next start orders a table whose
    size is set by the time span, not by the number of lines.
    """
    groups = [within] if within else []
    by_start = Window.partitionBy(*groups).orderBy(start)
    with_next = totals.withColumn("_next", F.lead(start).over(by_start))
    last_of_gap = F.coalesce(F.col("_next") - F.expr(p.step), F.col(start))
    spread = with_next.select(
        "*", F.explode(F.sequence(F.col(start), last_of_gap, F.expr(p.step))).alias("_period")
    )
    own = F.col("_period") == F.col(start)
    return spread.select(
        *groups,
        F.col("_period").alias(start),
        *[F.when(own, F.col(name)).otherwise(zero).alias(name) for name, zero in values.items()],
    )


def revenue_trend(prepared: DataFrame, freq: str = "month") -> DataFrame:
    """Revenue per period with 0 for empty periods, labelled as the period asks."""
    p = period(freq)
    totals = (
        prepared.where(F.col("InvoiceDate").isNotNull())
        .groupBy(p.start(F.col("InvoiceDate")).alias("_start"))
        .agg(F.coalesce(F.sum("TotalPrice"), F.lit(0).cast(_DEC)).cast(_DEC).alias("TotalPrice"))
    )
    filled = gap_filled(totals, p, "_start", {"TotalPrice": F.lit(0).cast(_DEC)})
    return filled.select(p.label(F.col("_start")).alias("InvoiceDate"), "TotalPrice")


def _month(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def monthly_active_customers(prepared: DataFrame) -> DataFrame:
    """Active customers, orders and revenue per calendar month, empty months as 0."""
    totals = (
        prepared.where(F.col("InvoiceDate").isNotNull())
        .groupBy(_month(F.col("InvoiceDate")).alias("month"), "InvoiceNo", "CustomerID")
        .agg(F.sum("TotalPrice").alias("_revenue"))
        .groupBy("month")
        .agg(
            F.count_distinct("CustomerID").alias("active_customers"),
            F.count_distinct("InvoiceNo").alias("orders"),
            F.coalesce(F.sum("_revenue"), F.lit(0).cast(_DEC)).cast(_DEC).alias("revenue"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return gap_filled(
        totals,
        PERIODS["month_start"],
        "month",
        {"active_customers": zero, "orders": zero, "revenue": F.lit(0).cast(_DEC)},
    )


def _customer_months(prepared: DataFrame) -> DataFrame:
    """Distinct (CustomerID, month) pairs with the customer's first month."""
    active = (
        prepared.where(F.col("InvoiceDate").isNotNull())
        .select("CustomerID", _month(F.col("InvoiceDate")).alias("month"))
        .distinct()
    )
    # one row per customer and active month, so even the busiest account is small here
    per_customer = Window.partitionBy("CustomerID")
    return active.withColumn("first_month", F.min("month").over(per_customer))


def new_and_returning_monthly(prepared: DataFrame) -> DataFrame:
    """Per month: customers buying for the first time and customers coming back."""
    months = _customer_months(prepared)
    totals = months.groupBy("month").agg(
        F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new_customers"),
        F.count(F.when(F.col("month") > F.col("first_month"), 1)).alias("returning_customers"),
    )
    zero = F.lit(0).cast("bigint")
    return gap_filled(
        totals, PERIODS["month_start"], "month", {"new_customers": zero, "returning_customers": zero}
    )


def customer_cohorts(prepared: DataFrame) -> DataFrame:
    """Retention by first-purchase month for every month offset up to the last month.

    The counts per (cohort, offset) are a table of at most months-squared
    rows; the windows below, including the one over all of it for the last
    month, order only that table.
    """
    months = _customer_months(prepared)
    offset = F.months_between("month", "first_month").cast("int")
    active = months.groupBy(F.col("first_month").alias("cohort"), offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    cohort = Window.partitionBy("cohort").orderBy("month_offset")
    everything = Window.partitionBy(F.lit(0))
    last = F.max(F.add_months(F.col("cohort"), F.col("month_offset"))).over(everything)
    with_context = active.select(
        "*",
        F.first("active_customers").over(cohort).alias("cohort_size"),
        F.lead("month_offset").over(cohort).alias("_next"),
        F.months_between(last, F.col("cohort")).cast("int").alias("_span"),
    )
    spread = with_context.select(
        "*",
        F.explode(
            F.sequence(F.col("month_offset"), F.coalesce(F.col("_next") - 1, F.col("_span")))
        ).alias("_offset"),
    )
    return spread.select(
        "cohort",
        F.col("_offset").alias("month_offset"),
        "cohort_size",
        F.when(F.col("_offset") == F.col("month_offset"), F.col("active_customers"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("active_customers"),
    ).withColumn("retention", F.col("active_customers").cast("double") / F.col("cohort_size"))


# Reference SQL (DuckDB): per period, how a time maps to its period start,
# the step between starts and the label of a start ``s``.
_SQL_PERIODS = {
    "hour": ("date_trunc('hour', InvoiceDate)", "INTERVAL 1 HOUR", "s"),
    "day": ("CAST(InvoiceDate AS DATE)", "INTERVAL 1 DAY", "CAST(s AS DATE)"),
    "week": ("date_trunc('week', InvoiceDate)", "INTERVAL 7 DAY", "CAST(s + INTERVAL 6 DAY AS DATE)"),
    "month": ("date_trunc('month', InvoiceDate)", "INTERVAL 1 MONTH", "last_day(CAST(s AS DATE))"),
    "quarter": (
        "date_trunc('quarter', InvoiceDate)",
        "INTERVAL 3 MONTH",
        "CAST(s + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)",
    ),
    "year": ("date_trunc('year', InvoiceDate)", "INTERVAL 1 YEAR", "make_date(year(s), 12, 31)"),
    "month_start": ("date_trunc('month', InvoiceDate)", "INTERVAL 1 MONTH", "CAST(s AS DATE)"),
    "quarter_start": ("date_trunc('quarter', InvoiceDate)", "INTERVAL 3 MONTH", "CAST(s AS DATE)"),
    "year_start": ("date_trunc('year', InvoiceDate)", "INTERVAL 1 YEAR", "CAST(s AS DATE)"),
}


def _trend_sql(name: str) -> str:
    from tillroll.operators.prepare import PREPARED_LINES_SQL

    start, step, label = _SQL_PERIODS[name]
    return f"""
WITH prepared AS ({PREPARED_LINES_SQL}),
t AS (SELECT CAST({start} AS TIMESTAMP) AS s, TotalPrice FROM prepared WHERE InvoiceDate IS NOT NULL),
cal AS (SELECT generate_series AS s
        FROM generate_series((SELECT MIN(s) FROM t), (SELECT MAX(s) FROM t), {step})),
agg AS (SELECT s, SUM(TotalPrice) AS total FROM t GROUP BY s)
SELECT {label} AS InvoiceDate, CAST(COALESCE(agg.total, 0) AS DECIMAL(38,4)) AS TotalPrice
FROM cal LEFT JOIN agg USING (s)
"""


TREND_SQL = {name: _trend_sql(name) for name in _SQL_PERIODS}

_MONTHS_CTE = """
WITH prepared AS ({prepared}),
dated AS (SELECT *, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month FROM prepared WHERE InvoiceDate IS NOT NULL),
cal AS (SELECT CAST(generate_series AS DATE) AS month
        FROM generate_series(CAST((SELECT MIN(month) FROM dated) AS TIMESTAMP),
                             CAST((SELECT MAX(month) FROM dated) AS TIMESTAMP), INTERVAL 1 MONTH)),
firsts AS (SELECT CustomerID, MIN(month) AS first_month FROM dated GROUP BY CustomerID)
"""


def _months_sql(body: str) -> str:
    from tillroll.operators.prepare import PREPARED_LINES_SQL

    return _MONTHS_CTE.format(prepared=PREPARED_LINES_SQL) + body


MONTHLY_ACTIVE_CUSTOMERS_SQL = _months_sql(
    """SELECT cal.month, COUNT(DISTINCT d.CustomerID) AS active_customers, COUNT(DISTINCT d.InvoiceNo) AS orders,
       CAST(COALESCE(SUM(d.TotalPrice), 0) AS DECIMAL(38,4)) AS revenue
FROM cal LEFT JOIN dated d USING (month) GROUP BY cal.month"""
)
NEW_AND_RETURNING_MONTHLY_SQL = _months_sql(
    """, cm AS (SELECT DISTINCT d.CustomerID, d.month, f.first_month FROM dated d JOIN firsts f USING (CustomerID))
SELECT cal.month, COUNT(DISTINCT CASE WHEN cm.month = cm.first_month THEN cm.CustomerID END) AS new_customers,
       COUNT(DISTINCT CASE WHEN cm.month > cm.first_month THEN cm.CustomerID END) AS returning_customers
FROM cal LEFT JOIN cm USING (month) GROUP BY cal.month"""
)
CUSTOMER_COHORTS_SQL = _months_sql(
    """, sizes AS (SELECT first_month AS cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY first_month),
grid AS (SELECT cohort, cohort_size, CAST(o AS INTEGER) AS month_offset
         FROM sizes, range(0, CAST(datediff('month', cohort, (SELECT MAX(month) FROM dated)) AS BIGINT) + 1) r(o)),
act AS (SELECT f.first_month AS cohort, CAST(datediff('month', f.first_month, d.month) AS INTEGER) AS month_offset,
               COUNT(DISTINCT d.CustomerID) AS active_customers
        FROM dated d JOIN firsts f USING (CustomerID) GROUP BY 1, 2)
SELECT g.cohort, g.month_offset, g.cohort_size, COALESCE(a.active_customers, 0) AS active_customers,
       CAST(COALESCE(a.active_customers, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a USING (cohort, month_offset)"""
)
