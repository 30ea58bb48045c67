"""Sales figures over prepared invoice lines and stored daily sales.

Grouped totals follow one rule for missing values: a NULL group key is
left out and a sum over nothing (or only NULLs) is 0, so totals per
country or product can fall short of the overall revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date
from tillroll.operators.ranking import ordinal_rank, top_n

_DEC = "decimal(38,4)"


def _zero():
    return F.lit(0).cast(_DEC)


def _revenue(col: str = "TotalPrice"):
    return F.coalesce(F.sum(col), _zero()).cast(_DEC)


def kpis(prepared: DataFrame) -> DataFrame:
    """One row: total revenue, distinct customers, distinct orders, revenue per order.

    Lines are first summed per (invoice, customer), so the two distinct
    counts work on one row per invoice instead of one per line.
    """
    per_invoice = prepared.groupBy("InvoiceNo", "CustomerID").agg(F.sum("TotalPrice").alias("_revenue"))
    return per_invoice.agg(
        F.coalesce(F.sum("_revenue"), _zero()).cast(_DEC).alias("total_revenue"),
        F.count_distinct("CustomerID").alias("total_customers"),
        F.count_distinct("InvoiceNo").alias("total_orders"),
    ).withColumn(
        "avg_order_value",
        F.when(
            F.col("total_orders") > 0,
            F.col("total_revenue").cast("double") / F.col("total_orders"),
        ),
    )


def product_units(prepared: DataFrame) -> DataFrame:
    """Net units per Description exactly as written (returns net off)."""
    return (
        prepared.where(F.col("Description").isNotNull())
        .groupBy("Description")
        .agg(F.coalesce(F.sum("Quantity"), F.lit(0).cast("bigint")).alias("Quantity"))
    )


def top_products_by_units(prepared: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` descriptions with the most net units, ties by Description."""
    if not 5 <= n <= 20:
        raise ValueError("the number of top products must be between 5 and 20")
    return top_n(
        product_units(prepared), [F.col("Quantity").desc(), F.col("Description").asc()], n
    )


def country_revenue(prepared: DataFrame) -> DataFrame:
    """Revenue per Country exactly as written."""
    return (
        prepared.where(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(_revenue().alias("TotalPrice"))
    )


def country_ranking(prepared: DataFrame) -> DataFrame:
    """Every country ranked by revenue, largest first, ties by Country."""
    return ordinal_rank(
        country_revenue(prepared), [F.col("TotalPrice").desc(), F.col("Country").asc()]
    ).select("rank", "Country", "TotalPrice")


def invoice_totals(prepared: DataFrame) -> DataFrame:
    """Per invoice: lines, units, value, time and customers."""
    return (
        prepared.where(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("Quantity"), F.lit(0).cast("bigint")).alias("units"),
            _revenue().alias("revenue"),
            F.min("InvoiceDate").alias("invoice_time"),
            F.count_distinct("CustomerID").alias("customers"),
        )
    )


def country_kpis(prepared: DataFrame) -> DataFrame:
    """Revenue, customers, orders and revenue per order for each country as written.

    As in :func:`kpis`, the distinct counts work on one row per invoice.
    """
    return (
        prepared.where(F.col("Country").isNotNull())
        .groupBy("Country", "InvoiceNo", "CustomerID")
        .agg(F.sum("TotalPrice").alias("_revenue"))
        .groupBy("Country")
        .agg(
            _revenue("_revenue").alias("revenue"),
            F.count_distinct("CustomerID").alias("customers"),
            F.count_distinct("InvoiceNo").alias("orders"),
        )
        .withColumn(
            "avg_order_value",
            F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")),
        )
    )


def product_country_units(prepared: DataFrame) -> DataFrame:
    """Net units and revenue per (Description, Country), both as written."""
    return (
        prepared.where(F.col("Description").isNotNull() & F.col("Country").isNotNull())
        .groupBy("Description", "Country")
        .agg(
            F.coalesce(F.sum("Quantity"), F.lit(0).cast("bigint")).alias("units"),
            _revenue().alias("revenue"),
        )
    )


def returns_by_country(prepared: DataFrame) -> DataFrame:
    """Returned lines (negative quantity), units and value per country."""
    return (
        prepared.where(F.col("Country").isNotNull() & (F.col("Quantity") < 0))
        .groupBy("Country")
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            (-F.sum("Quantity")).alias("returned_units"),
            (-_revenue()).cast(_DEC).alias("returned_value"),
        )
    )


def description_variants(lines: DataFrame) -> DataFrame:
    """Stock codes sold under two or more descriptions, with the descriptions."""
    return (
        lines.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode")
        .agg(
            F.array_sort(F.collect_set("Description")).alias("descriptions"),
            F.count(F.lit(1)).alias("lines"),
        )
        .withColumn("variants", F.size("descriptions").cast("bigint"))
        .where(F.col("variants") >= 2)
        .select("StockCode", "variants", "descriptions", "lines")
    )


def product_return_rates(prepared: DataFrame) -> DataFrame:
    """Per description as written: units sold, units returned and the share returned.

    Sold units are positive quantities, returned units the negated negative
    ones; return_rate is returned / sold, NULL when nothing was sold.
    """
    q = F.col("Quantity")
    return (
        prepared.where(F.col("Description").isNotNull())
        .groupBy("Description")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0).cast("bigint")).alias("units_sold"),
            F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0).cast("bigint")).alias("units_returned"),
        )
        .withColumn(
            "return_rate",
            F.when(F.col("units_sold") > 0, F.col("units_returned").cast("double") / F.col("units_sold")),
        )
    )


def customer_country_spellings(prepared: DataFrame) -> DataFrame:
    """Customers whose lines carry more than one Country text, with those texts sorted.

    Country reports count such a customer once per spelling; this lists them
    so the spellings can be fixed at the source.
    """
    return (
        prepared.where(F.col("Country").isNotNull())
        .select("CustomerID", "Country")
        .distinct()
        .groupBy("CustomerID")
        .agg(F.array_sort(F.collect_list("Country")).alias("countries"))
        .withColumn("spellings", F.size("countries").cast("bigint"))
        .where(F.col("spellings") > 1)
    )


def invoice_value_histogram(prepared: DataFrame, bins: int = 50) -> DataFrame:
    """Invoices per value range in equal bins, for pricing and shipping thresholds."""
    from tillroll.operators.customers import equal_bins

    return equal_bins(invoice_totals(prepared), "revenue", bins)


def stock_code_revenue(prepared: DataFrame) -> DataFrame:
    """Revenue and net units per StockCode, named by its most frequent description.

    Ranking by stock code is immune to spelling variants of a description.
    The name is the description on the most lines (ties by binary text order).
    Lines are grouped once by code and description and then by code, so a
    catch-all code with very many descriptions is combined in every task.
    """
    per_description = (
        prepared.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.sum("Quantity").alias("_units"), F.sum("TotalPrice").alias("_revenue"), F.count(F.lit(1)).alias("_lines"))
    )
    most_lines = F.when(F.col("Description").isNotNull(), F.struct((-F.col("_lines")).alias("_order"), "Description"))
    return (
        per_description.groupBy("StockCode")
        .agg(
            F.min(most_lines).alias("_name"),
            F.coalesce(F.sum("_units"), F.lit(0).cast("bigint")).alias("units"),
            _revenue("_revenue").alias("revenue"),
        )
        .select("StockCode", "_name.Description", "units", "revenue")
    )


def product_revenue(cleaned_sales: DataFrame) -> DataFrame:
    """Revenue per non-null product_id."""
    return (
        cleaned_sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_revenue("revenue").alias("revenue"))
    )


def top_products_by_revenue(cleaned_sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most revenue, ties by product_id."""
    return top_n(
        product_revenue(cleaned_sales), [F.col("revenue").desc(), F.col("product_id").asc()], n
    )


def merge_totals(earlier: DataFrame, batch: DataFrame, key: str = "product_id", value: str = "revenue") -> DataFrame:
    """Add a batch's per-key totals to earlier totals; a key missing on one side counts 0.

    Both sides are unioned and re-aggregated, so Spark combines each side's
    rows before the shuffle and the order of merging does not matter.
    """
    return (
        earlier.select(key, value)
        .unionByName(batch.select(key, value))
        .groupBy(key)
        .agg(_revenue(value).alias(value))
    )


def sales_daily_revenue(cleaned_sales: DataFrame) -> DataFrame:
    """Rows, units and revenue per sale date, counting only real ``yyyy-MM-dd`` dates."""
    return (
        cleaned_sales.withColumn("date", iso_date(F.col("date")))
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("quantity"),
            _revenue("revenue").alias("revenue"),
        )
    )


# Reference SQL (DuckDB) over ``invoice_lines`` and ``daily_sales``.
def _with_prepared(body: str) -> str:
    from tillroll.operators.prepare import PREPARED_LINES_SQL

    return f"WITH prepared AS ({PREPARED_LINES_SQL}) {body}"


def _with_cleaned(body: str) -> str:
    from tillroll.operators.prepare import CLEAN_SALES_SQL

    return f"WITH cleaned AS ({CLEAN_SALES_SQL}) {body}"


KPI_SUMMARY_SQL = _with_prepared(
    """SELECT CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS total_revenue,
       COUNT(DISTINCT CustomerID) AS total_customers, COUNT(DISTINCT InvoiceNo) AS total_orders,
       CASE WHEN COUNT(DISTINCT InvoiceNo) > 0
            THEN CAST(COALESCE(SUM(TotalPrice), 0) AS DOUBLE) / COUNT(DISTINCT InvoiceNo) END AS avg_order_value
FROM prepared"""
)
PRODUCT_UNITS_SQL = _with_prepared(
    """SELECT Description, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS Quantity
FROM prepared WHERE Description IS NOT NULL GROUP BY Description"""
)
TOP_PRODUCTS_BY_UNITS_SQL = _with_prepared(
    """SELECT CAST(ROW_NUMBER() OVER (ORDER BY Quantity DESC, Description) AS INTEGER) AS rank, Description, Quantity
FROM (SELECT Description, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS Quantity
      FROM prepared WHERE Description IS NOT NULL GROUP BY Description)
ORDER BY Quantity DESC, Description LIMIT 10"""
)
COUNTRY_REVENUE_SQL = _with_prepared(
    """SELECT Country, CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS TotalPrice
FROM prepared WHERE Country IS NOT NULL GROUP BY Country"""
)
COUNTRY_RANKING_SQL = _with_prepared(
    """SELECT ROW_NUMBER() OVER (ORDER BY TotalPrice DESC, Country) AS rank, Country, TotalPrice
FROM (SELECT Country, CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS TotalPrice
      FROM prepared WHERE Country IS NOT NULL GROUP BY Country)"""
)
INVOICE_TOTALS_SQL = _with_prepared(
    """SELECT InvoiceNo, COUNT(*) AS lines, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS revenue, MIN(InvoiceDate) AS invoice_time,
       COUNT(DISTINCT CustomerID) AS customers
FROM prepared WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo"""
)
COUNTRY_KPIS_SQL = _with_prepared(
    """SELECT Country, CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS revenue,
       COUNT(DISTINCT CustomerID) AS customers, COUNT(DISTINCT InvoiceNo) AS orders,
       CASE WHEN COUNT(DISTINCT InvoiceNo) > 0
            THEN CAST(COALESCE(SUM(TotalPrice), 0) AS DOUBLE) / COUNT(DISTINCT InvoiceNo) END AS avg_order_value
FROM prepared WHERE Country IS NOT NULL GROUP BY Country"""
)
PRODUCT_COUNTRY_UNITS_SQL = _with_prepared(
    """SELECT Description, Country, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS revenue
FROM prepared WHERE Description IS NOT NULL AND Country IS NOT NULL GROUP BY Description, Country"""
)
RETURNS_BY_COUNTRY_SQL = _with_prepared(
    """SELECT Country, COUNT(*) AS return_lines, CAST(-SUM(Quantity) AS BIGINT) AS returned_units,
       CAST(-COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS returned_value
FROM prepared WHERE Country IS NOT NULL AND Quantity < 0 GROUP BY Country"""
)
DESCRIPTION_VARIANTS_SQL = """
SELECT StockCode, CAST(COUNT(DISTINCT Description) AS BIGINT) AS variants,
       list_sort(list(DISTINCT Description) FILTER (WHERE Description IS NOT NULL)) AS descriptions,
       COUNT(*) AS lines
FROM invoice_lines WHERE StockCode IS NOT NULL
GROUP BY StockCode HAVING COUNT(DISTINCT Description) >= 2
"""
PRODUCT_RETURN_RATES_SQL = _with_prepared(
    """SELECT Description,
       CAST(COALESCE(SUM(CASE WHEN Quantity > 0 THEN Quantity END), 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(-SUM(CASE WHEN Quantity < 0 THEN Quantity END), 0) AS BIGINT) AS units_returned,
       CASE WHEN COALESCE(SUM(CASE WHEN Quantity > 0 THEN Quantity END), 0) > 0
            THEN COALESCE(-SUM(CASE WHEN Quantity < 0 THEN Quantity END), 0)
                 / CAST(SUM(CASE WHEN Quantity > 0 THEN Quantity END) AS DOUBLE) END AS return_rate
FROM prepared WHERE Description IS NOT NULL GROUP BY Description"""
)
CUSTOMER_COUNTRY_SPELLINGS_SQL = _with_prepared(
    """SELECT CustomerID, list_sort(list(DISTINCT Country)) AS countries,
       CAST(COUNT(DISTINCT Country) AS BIGINT) AS spellings
FROM prepared WHERE Country IS NOT NULL GROUP BY CustomerID HAVING COUNT(DISTINCT Country) > 1"""
)
STOCK_CODE_REVENUE_SQL = _with_prepared(
    """, names AS (
  SELECT StockCode, Description FROM (
    SELECT StockCode, Description,
           ROW_NUMBER() OVER (PARTITION BY StockCode ORDER BY COUNT(*) DESC, Description) AS pick
    FROM prepared WHERE StockCode IS NOT NULL AND Description IS NOT NULL
    GROUP BY StockCode, Description) WHERE pick = 1)
SELECT t.StockCode, n.Description, t.units, t.revenue
FROM (SELECT StockCode, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS units,
             CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS revenue
      FROM prepared WHERE StockCode IS NOT NULL GROUP BY StockCode) t
LEFT JOIN names n USING (StockCode)"""
)
INVOICE_VALUE_HISTOGRAM_SQL = _with_prepared(
    """, valued AS (
  SELECT CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS v
  FROM prepared WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo),
b AS (SELECT MIN(CAST(v AS DOUBLE)) AS lo, MAX(CAST(v AS DOUBLE)) AS hi, COUNT(*) AS n FROM valued),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                       ELSE LEAST(CAST(FLOOR((CAST(x.v AS DOUBLE) - b.lo) * 50 / (b.hi - b.lo)) AS INTEGER) + 1, 50) END AS bin
           FROM valued x, b)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 50) AS bin_start,
       b.lo + g.bin * ((b.hi - b.lo) / 50) AS bin_end,
       (SELECT COUNT(*) FROM binned WHERE binned.bin = g.bin) AS count
FROM (SELECT range AS bin FROM range(1, 51)) g, b WHERE b.n > 0"""
)
PRODUCT_REVENUE_SQL = _with_cleaned(
    """SELECT product_id, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
FROM cleaned WHERE product_id IS NOT NULL GROUP BY product_id"""
)
TOP_PRODUCTS_BY_REVENUE_SQL = _with_cleaned(
    """SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue
FROM (SELECT product_id, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
      FROM cleaned WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY revenue DESC, product_id LIMIT 10"""
)
SALES_DAILY_REVENUE_SQL = _with_cleaned(
    """SELECT CAST(date AS DATE) AS date, COUNT(*) AS rows, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
FROM cleaned WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY CAST(date AS DATE)"""
)
