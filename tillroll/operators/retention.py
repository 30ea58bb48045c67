"""Keeping customers: where revenue came from and went, who is late in reordering, and whether scores foretold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.customers import CLV_HORIZON_DAYS, customer_table
from tillroll.operators.sales import stock_code_revenue
from tillroll.operators.trends import period
from tillroll.session import checkpointed

_DEC = "decimal(38,4)"
MOVEMENTS = ("new", "won_back", "grown", "shrunk", "steady", "lost")
REGULAR = 3  # purchase days from which on a customer buys a product regularly


def revenue_bridge(prepared: DataFrame, freq: str = "month") -> DataFrame:
    """Each period's revenue next to that of the period before, by what became of the customers.

    One row for each period and movement, also for those nobody made. Periods run from
    the first to the last dated line and are labelled as in the revenue trends. A
    customer is lost once, in the first period without a line of theirs.
    """
    p = period(freq)
    step = F.expr(p.step)
    active = checkpointed(
        prepared.where(F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID", p.start(F.col("InvoiceDate")).alias("start"))
        .agg(F.coalesce(F.sum("TotalPrice"), F.lit(0)).cast(_DEC).alias("revenue"))
    )
    by_time = Window.partitionBy("CustomerID").orderBy("start")
    before, last_start = F.col("before"), F.col("last_start")
    now = F.col("revenue")
    following = F.col("start") + step
    moves = active.select(
        "start", "revenue", F.lag("revenue").over(by_time).alias("before"), F.lag("start").over(by_time).alias("last_start"), F.lead("start").over(by_time).alias("next_start")
    )
    kept = F.when(now > before, "grown").when(now < before, "shrunk").otherwise("steady")
    stays = last_start + step == F.col("start")
    none = F.lit(0).cast(_DEC)
    arrival = F.struct(
        F.col("start").alias("at"),
        F.when(last_start.isNull(), "new").when(stays, kept).otherwise("won_back").alias("movement"),
        F.when(stays, before).otherwise(none).alias("revenue_before"),
        now.alias("revenue_now"),
    )
    # NULL if the customer is active in the following period as well.
    leaving = F.when(
        F.col("next_start").isNull() | (F.col("next_start") > following),
        F.struct(following.alias("at"), F.lit("lost").alias("movement"), now.alias("revenue_before"), none.alias("revenue_now")),
    )
    sums = (
        moves.select(F.inline(F.array_compact(F.array(arrival, leaving))))
        .groupBy("at", "movement")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue_before").alias("revenue_before"), F.sum("revenue_now").alias("revenue_now"))
    )
    calendar = active.agg(F.min("start").alias("first"), F.max("start").alias("last")).select(
        F.explode(F.sequence("first", "last", step)).alias("at")
    )
    rows = calendar.select("at", F.explode(F.array(*map(F.lit, MOVEMENTS))).alias("movement"))
    return rows.join(sums, ["at", "movement"], "left").select(
        p.label(F.col("at")).alias("period"),
        "movement",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        *[F.coalesce(name, none).cast(_DEC).alias(name) for name in ("revenue_before", "revenue_now")],
    )


def reorder_reminders(prepared: DataFrame, regular: int = REGULAR) -> DataFrame:
    """Products that a customer buys regularly and has not bought for longer than usual.

    A customer buys a product regularly from ``regular`` different days on. The usual gap
    and units are medians over those days; returns don't take a purchase back.
    """
    if regular < 2:
        raise ValueError("a gap between purchases takes at least two of them")
    today = F.date_add(prepared.select(F.max("InvoiceDate")).scalar().cast("date"), 1)
    bought = (F.col("Quantity") > 0) & F.col("InvoiceDate").isNotNull() & F.col("StockCode").isNotNull()
    days = (
        prepared.where(bought)
        .groupBy("CustomerID", "StockCode", F.col("InvoiceDate").cast("date").alias("day"))
        .agg(F.sum("Quantity").alias("units"))
    )
    before = F.lag("day").over(Window.partitionBy("CustomerID", "StockCode").orderBy("day"))
    habits = (
        days.withColumn("gap", F.date_diff("day", before))
        .groupBy("CustomerID", "StockCode")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.max("day").alias("last_purchase"),
            F.median("gap").alias("usual_gap"),
            F.median("units").alias("usual_units"),
        )
        .where(F.col("purchase_days") >= regular)
        .withColumn("days_since", F.date_diff(today, F.col("last_purchase")).cast("bigint"))
        .where(F.col("days_since") > F.col("usual_gap"))
    )
    names = stock_code_revenue(prepared).select("StockCode", "Description")
    return habits.join(names, "StockCode").select(
        "CustomerID", "StockCode", "Description", "purchase_days", "last_purchase", "days_since", "usual_gap", "usual_units"
    )


def customer_score_backtest(prepared: DataFrame, days: int = CLV_HORIZON_DAYS) -> DataFrame:
    """What customers bought in the last ``days`` days, next to the segment and value they had before.

    Segment and value are computed from the earlier lines alone. Customers who came later
    have no row; those who never came back have zeros. Undated lines are left out.
    """
    cut = prepared.select(F.max("InvoiceDate")).scalar() - F.expr(f"INTERVAL {days} DAYS")
    scores = customer_table(prepared.where(F.col("InvoiceDate") <= cut)).select("CustomerID", "Segment", "clv")
    later = (
        prepared.where(F.col("InvoiceDate") > cut)
        .groupBy("CustomerID", "InvoiceNo")
        .agg(F.sum("TotalPrice").alias("revenue"))
        .groupBy("CustomerID")
        .agg(F.count("InvoiceNo").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return scores.join(later, "CustomerID", "left").select(
        "CustomerID",
        "Segment",
        "clv",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("actual_orders"),
        F.coalesce("revenue", F.lit(0)).cast(_DEC).alias("actual_revenue"),
    )


def _prepared_sql(body: str) -> str:
    from tillroll.operators.prepare import PREPARED_LINES_SQL

    return f"WITH prepared AS MATERIALIZED ({PREPARED_LINES_SQL}), {body}"


# Reference SQL (DuckDB) over ``invoice_lines``.
REVENUE_BRIDGE_SQL = _prepared_sql(
    """active AS (SELECT CustomerID, date_trunc('month', InvoiceDate) AS m, COALESCE(SUM(TotalPrice), 0) AS revenue
           FROM prepared WHERE InvoiceDate IS NOT NULL GROUP BY ALL),
calendar AS (SELECT UNNEST(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS m FROM active),
firsts AS (SELECT CustomerID, MIN(m) AS first FROM active GROUP BY CustomerID),
pairs AS (SELECT c.m, CustomerID, n.revenue AS now, b.revenue AS before, first
          FROM calendar c CROSS JOIN firsts LEFT JOIN active n USING (m, CustomerID)
          LEFT JOIN (SELECT CustomerID, m + INTERVAL 1 MONTH AS m, revenue FROM active) b USING (m, CustomerID)
          WHERE n.revenue IS NOT NULL OR b.revenue IS NOT NULL),
moves AS (SELECT *, CASE WHEN now IS NULL THEN 'lost' WHEN first = m THEN 'new' WHEN before IS NULL THEN 'won_back'
                         WHEN now > before THEN 'grown' WHEN now < before THEN 'shrunk' ELSE 'steady' END AS movement FROM pairs)
SELECT CAST(last_day(c.m) AS DATE) AS period, movement, COUNT(CustomerID) AS customers,
       CAST(COALESCE(SUM(before), 0) AS DECIMAL(38,4)) AS revenue_before, CAST(COALESCE(SUM(now), 0) AS DECIMAL(38,4)) AS revenue_now
FROM calendar c CROSS JOIN (SELECT UNNEST(['new', 'won_back', 'grown', 'shrunk', 'steady', 'lost']) AS movement)
LEFT JOIN moves USING (m, movement) GROUP BY ALL"""
)
REORDER_REMINDERS_SQL = _prepared_sql(
    """days AS (SELECT CustomerID, StockCode, CAST(InvoiceDate AS DATE) AS day, SUM(Quantity) AS units FROM prepared
         WHERE Quantity > 0 AND InvoiceDate IS NOT NULL AND StockCode IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, day - LAG(day) OVER (PARTITION BY CustomerID, StockCode ORDER BY day) AS gap FROM days),
named AS (SELECT StockCode, Description, ROW_NUMBER() OVER (PARTITION BY StockCode ORDER BY COUNT(*) DESC, Description) AS place
          FROM prepared WHERE Description IS NOT NULL GROUP BY StockCode, Description),
habits AS (SELECT CustomerID, StockCode, COUNT(*) AS purchase_days, MAX(day) AS last_purchase,
                  (SELECT CAST(MAX(InvoiceDate) AS DATE) + 1 FROM prepared) - MAX(day) AS days_since,
                  quantile_cont(CAST(gap AS DOUBLE), 0.5) AS usual_gap, quantile_cont(CAST(units AS DOUBLE), 0.5) AS usual_units
           FROM gaps GROUP BY CustomerID, StockCode)
SELECT CustomerID, h.StockCode, Description, purchase_days, last_purchase, days_since, usual_gap, usual_units
FROM habits h LEFT JOIN named d ON d.StockCode = h.StockCode AND place = 1
WHERE purchase_days >= 3 AND days_since > usual_gap"""
)
