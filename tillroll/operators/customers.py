"""Per-customer analytics: profile, RFM scores and segments, lifetime value.

All customer results derive from one aggregate of the prepared lines per
CustomerID. The aggregate is checkpointed once; RFM scores, segments and
CLV are then projections of those rows, so no customer table is joined to
another. Quartile scores need exact ranks, found with the range ranking in
:mod:`tillroll.operators.ranking` without a single-partition window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_days
from tillroll.functions.rfm import quartile_bucket, quartile_edges, rfm_code, segment_name
from tillroll.operators.ranking import ordinal_rank, rank_within, rows_at_ranks, running_total, top_n
from tillroll.session import checkpoint_dir, checkpointed

CLV_HORIZON_DAYS = 365
HISTOGRAM_BINS = 50

_DEC = "decimal(38,4)"


def _zero():
    return F.lit(0).cast(_DEC)


def _profile_aggregates() -> list[Column]:
    return [
        F.count_distinct("InvoiceNo").alias("total_transactions"),
        F.coalesce(F.sum("Quantity"), F.lit(0).cast("bigint")).alias("total_products"),
        F.coalesce(F.sum("TotalPrice"), _zero()).cast(_DEC).alias("total_revenue"),
        F.min("InvoiceDate").alias("first_purchase_date"),
        F.max("InvoiceDate").alias("last_purchase_date"),
    ]


def customer_profile(prepared: DataFrame) -> DataFrame:
    """Per customer: distinct invoices, net units, revenue, first and last purchase."""
    return prepared.groupBy("CustomerID").agg(*_profile_aggregates())


def snapshot_date(prepared: DataFrame) -> DataFrame:
    """One row: the latest invoice time plus exactly 24 hours (NULL if nothing is dated)."""
    return prepared.agg(
        (F.max("InvoiceDate") + F.expr("INTERVAL 1 DAY")).alias("snapshot_date")
    )


def _snapshot_of(profile: DataFrame) -> Column:
    return profile.select(F.max("last_purchase_date")).scalar() + F.expr("INTERVAL 1 DAY")


def with_rfm_metrics(profile: DataFrame) -> DataFrame:
    """Add Recency (whole days to the snapshot), Frequency and MonetaryValue to a profile."""
    return profile.withColumns(
        {
            "Recency": elapsed_days(_snapshot_of(profile), F.col("last_purchase_date")),
            "Frequency": F.col("total_transactions"),
            "MonetaryValue": F.col("total_revenue"),
        }
    )


def rfm_metrics(prepared: DataFrame) -> DataFrame:
    """Per customer: Recency in days, Frequency (orders) and MonetaryValue.

    The profile is checkpointed so the snapshot (its latest purchase) is
    read from the checkpoint instead of aggregating the lines again.
    """
    checkpoint_dir(prepared.sparkSession)
    profile = customer_profile(prepared).checkpoint()
    return with_rfm_metrics(profile).select("CustomerID", "Recency", "Frequency", "MonetaryValue")


def with_clv(profile: DataFrame, horizon_days: int = CLV_HORIZON_DAYS) -> DataFrame:
    """Add lifespan, order value, purchase rate and the projected value over ``horizon_days``."""
    tx = F.col("total_transactions")
    lifespan = elapsed_days(F.col("last_purchase_date"), F.col("first_purchase_date"))
    aov = F.when(tx > 0, F.col("total_revenue").cast("double") / tx)
    freq = tx.cast("double") / (F.col("purchase_lifespan") + 1)
    return (
        profile.withColumn("purchase_lifespan", lifespan)
        .withColumn("avg_order_value", aov)
        .withColumn("purchase_frequency", freq)
        .withColumn(
            "clv", F.col("avg_order_value") * F.col("purchase_frequency") * F.lit(float(horizon_days))
        )
    )


CLV_COLUMNS = (
    "CustomerID",
    "total_transactions",
    "total_products",
    "total_revenue",
    "first_purchase_date",
    "last_purchase_date",
    "purchase_lifespan",
    "avg_order_value",
    "purchase_frequency",
    "clv",
)

RFM_COLUMNS = (
    "CustomerID",
    "Recency",
    "Frequency",
    "MonetaryValue",
    "R",
    "F",
    "M",
    "RFM_Segment",
    "RFM_Score",
    "Segment",
)

_METRICS = ("Recency", "Frequency", "MonetaryValue")


def _after(value: Column, key: Column, edge) -> Column:
    """True when (value, key) sorts after the edge row (ascending, then by key)."""
    v, k = edge
    lit_v = F.lit(Decimal(v) if isinstance(v, Decimal) else v)
    return (value > lit_v) | ((value == lit_v) & (key > F.lit(k)))


def with_quartile_scores(metrics: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Add R, F and M: quartile buckets of each customer's rank on each metric.

    Ranks run 1..n ascending, ties by ascending key. Only the rows at the
    three bucket edges of each metric are needed; they are found exactly
    with one range-partitioned pass over the stacked metrics, and every
    customer is then scored by comparing itself with those nine rows. With
    one customer every score is 2; if any Recency is NULL every R is 2.
    """
    stacked = metrics.select(
        F.col(key),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_metric"), F.col(m).cast(_DEC).alias("_value"))
                    for i, m in enumerate(_METRICS)
                ]
            )
        ),
    )
    def edges_of(n: int) -> list[int]:
        return quartile_edges(n) if n > 1 else []

    picked, sizes = rows_at_ranks(
        stacked,
        [F.col("_value").asc_nulls_first(), F.col(key).asc()],
        group="_metric",
        wanted={i: edges_of for i in range(len(_METRICS))},
    )
    n = max(sizes.values()) if sizes else 0
    has_null_recency = n > 0 and metrics.where(F.col("Recency").isNull()).limit(1).count() > 0
    at_rank = {(row["_metric"], row["_rank"]): (row["_value"], row[key]) for row in picked}
    edges = {i: [at_rank[(i, t)] for t in edges_of(sizes.get(i, 0))] for i in range(len(_METRICS))}

    def bucket(i: int) -> Column:
        value = F.col(_METRICS[i]).cast(_DEC)
        count = F.lit(1)
        for edge in edges[i]:
            count = count + F.when(_after(value, F.col(key), edge), 1).otherwise(0)
        return count

    neutral = F.lit(2)
    if n <= 1:
        r_score = f_score = m_score = neutral
    else:
        r_score = neutral if has_null_recency else (F.lit(5) - bucket(0))
        f_score, m_score = bucket(1), bucket(2)
    return metrics.withColumns(
        {"R": r_score.cast("int"), "F": f_score.cast("int"), "M": m_score.cast("int")}
    )


def scores_within(metrics: DataFrame, within: str, key: str = "CustomerID") -> DataFrame:
    """Add R, F and M to customers that are scored apart in each group ``within``.

    The rules are those of :func:`with_quartile_scores`, for any number of groups:
    all metrics of all groups are ranked in one pass. (``within``, ``key``) is
    unique and not NULL.
    """
    metrics = checkpointed(metrics)
    stacked = metrics.select(
        within,
        key,
        F.inline(F.array(*[F.struct(F.lit(i).alias("metric"), F.col(m).cast(_DEC).alias("value")) for i, m in enumerate(_METRICS)])),
    ).select(F.struct(within, "metric").alias("ranking"), key, "value")
    ranked = rank_within(stacked, [F.col("value").asc_nulls_first(), F.col(key).asc()], "ranking")
    bucket = F.when(F.col("n") > 1, quartile_bucket(F.col("rank"), F.col("n")))

    def bucket_of(metric: int) -> Column:
        return F.max(F.when(F.col("ranking.metric") == metric, bucket))

    scores = ranked.groupBy(F.col(f"ranking.{within}").alias(within), key).agg(*[bucket_of(i).alias(s) for i, s in enumerate("RFM")])
    undated = metrics.where(F.col("Recency").isNull()).select(within, F.lit(2).alias("_neutral")).distinct()
    scored = metrics.join(scores, [within, key]).join(undated, within, "left")
    return scored.withColumns(
        {
            "R": F.coalesce("_neutral", 5 - F.col("R"), F.lit(2)).cast("int"),
            "F": F.coalesce("F", F.lit(2)).cast("int"),
            "M": F.coalesce("M", F.lit(2)).cast("int"),
        }
    ).drop("_neutral")


def with_segments(scored: DataFrame) -> DataFrame:
    """Add RFM_Segment (digits), RFM_Score (sum) and the Segment name."""
    r, f, m = F.col("R"), F.col("F"), F.col("M")
    return scored.withColumns(
        {
            "RFM_Segment": rfm_code(r, f, m),
            "RFM_Score": (r + f + m).cast("int"),
            "Segment": segment_name(r, f, m),
        }
    )


def customer_table(prepared: DataFrame, countries: bool = False) -> DataFrame:
    """Every per-customer measure in one checkpointed table.

    Profile, RFM metrics, scores, segment and CLV columns, one row per
    CustomerID. ``countries`` adds a column of that name: the Country texts on
    the customer's lines (a handful per customer). The aggregate over the lines runs once;
    everything after it reads the checkpoint.
    """
    checkpoint_dir(prepared.sparkSession)
    profile = (
        prepared.groupBy("CustomerID")
        .agg(*_profile_aggregates(), *([F.collect_set("Country").alias("countries")] if countries else []))
        .checkpoint()
    )
    metrics = with_clv(with_rfm_metrics(profile))
    return with_segments(with_quartile_scores(metrics))


def customer_tables(prepared: DataFrame, within: str) -> DataFrame:
    """The columns of :func:`customer_table` for each group ``within``, whose lines alone count there.

    For any number of groups in one pass. ``within`` is not NULL.
    """
    profile = checkpointed(prepared.groupBy(within, "CustomerID").agg(*_profile_aggregates()))
    snapshots = profile.groupBy(within).agg((F.max("last_purchase_date") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))
    metrics = profile.join(snapshots, within).withColumns(
        {
            "Recency": elapsed_days(F.col("_snapshot"), F.col("last_purchase_date")),
            "Frequency": F.col("total_transactions"),
            "MonetaryValue": F.col("total_revenue"),
        }
    )
    return with_segments(scores_within(with_clv(metrics.drop("_snapshot")), within))


def rfm_segments(customers: DataFrame) -> DataFrame:
    """RFM metrics, scores, code, total score and segment per customer."""
    return customers.select(*RFM_COLUMNS)


def quartile_scores(customers: DataFrame) -> DataFrame:
    return customers.select("CustomerID", "R", "F", "M")


def lifetime_value(customers: DataFrame) -> DataFrame:
    """CLV columns per customer, highest projected value first (NULL last, ties by id)."""
    return customers.select(*CLV_COLUMNS).orderBy(
        F.col("clv").desc_nulls_last(), F.col("CustomerID").asc()
    )


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest projected lifetime value."""
    return top_n(
        customers.select(*CLV_COLUMNS),
        [F.col("clv").desc_nulls_last(), F.col("CustomerID").asc()],
        n,
    )


def money_rank(metrics: DataFrame) -> DataFrame:
    """Rank 1..n by MonetaryValue ascending, ties by ascending CustomerID."""
    return ordinal_rank(
        metrics.select("CustomerID", "MonetaryValue"),
        [F.col("MonetaryValue").asc(), F.col("CustomerID").asc()],
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per segment and their share, largest first (ties by name)."""
    counts = segments.groupBy("Segment").agg(F.count(F.lit(1)).alias("count"))
    # at most six rows, one per segment name
    everyone = Window.partitionBy(F.lit(1))
    return counts.withColumn(
        "share", F.col("count").cast("double") / F.sum("count").over(everyone)
    ).orderBy(F.col("count").desc(), F.col("Segment").asc())


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Customers and revenue per segment, with the segment's share of all revenue."""
    per = segments.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("MonetaryValue"), _zero()).cast(_DEC).alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return per.withColumn(
        "revenue_share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    )


def clv_by_segment(customers: DataFrame) -> DataFrame:
    """Customers, mean and total CLV and mean order value per segment."""
    return customers.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("clv").alias("avg_clv"),
        F.coalesce(F.sum("clv"), F.lit(0.0)).alias("total_clv"),
        F.avg("avg_order_value").alias("avg_order_value"),
    )


def country_segment_mix(customers: DataFrame) -> DataFrame:
    """Distinct customers per (Country as written, Segment), from the customer table alone."""
    return (
        customers.select("Segment", F.explode("countries").alias("Country"))
        .groupBy("Country", "Segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_revenue_share(profile: DataFrame) -> DataFrame:
    """Each customer's share of revenue and the cumulative share down the ranking."""
    revenue = profile.select("CustomerID", F.col("total_revenue").alias("revenue"))
    ranked = running_total(
        revenue,
        [F.col("revenue").desc(), F.col("CustomerID").asc()],
        "revenue",
        total_name="_cumulative",
        grand_name="_total",
    )
    total = F.col("_total").cast("double")
    return ranked.select(
        "CustomerID",
        "revenue",
        "rank",
        F.when(total != 0, F.col("revenue").cast("double") / total).alias("share"),
        F.when(total != 0, F.col("_cumulative").cast("double") / total).alias("cumulative_share"),
    )


def bin_of(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..``bins`` of a value between ``lo`` and ``hi``; the maximum is in the last one, or in 1 if all are equal."""
    place = F.floor((value - lo) * F.lit(float(bins)) / (hi - lo)) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(place, F.lit(bins))).cast("int")


def equal_bins(values: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Rows per range of ``column`` in ``bins`` equal bins over [min, max], empty bins included.

    Columns: bin (1..bins), bin_start, bin_end, count. The maximum falls in
    the last bin; if all values are equal everyone is in bin 1 and all edges
    equal that value. NULLs are left out; no rows when nothing is left.
    """
    valued = values.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("_v"))
    lo = valued.select(F.min("_v")).scalar()
    hi = valued.select(F.max("_v")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    counts = valued.groupBy(bin_of(F.col("_v"), lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = values.sparkSession
    edges = (
        spark.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .where(lo.isNotNull())
        .withColumns(
            {
                "bin_start": lo + (F.col("bin") - 1) * width,
                "bin_end": lo + F.col("bin") * width,
            }
        )
    )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        .orderBy("bin")
    )


def clv_histogram(customers: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Customers per CLV range in ``bins`` equal bins over [min, max], empty bins included."""
    return equal_bins(customers, "clv", bins)


# Reference SQL (DuckDB) over ``invoice_lines``; each reads the prepared lines
# as the CTE ``prepared`` and uses epoch arithmetic and rank edges rather
# than the Spark formulation above.
def _with_prepared(body: str) -> str:
    from tillroll.operators.prepare import PREPARED_LINES_SQL

    return f"WITH prepared AS ({PREPARED_LINES_SQL}), {body}"


_PROFILE_CTE = """
profile AS (
  SELECT CustomerID,
         COUNT(DISTINCT InvoiceNo) AS total_transactions,
         CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS total_products,
         CAST(COALESCE(SUM(TotalPrice), 0) AS DECIMAL(38,4)) AS total_revenue,
         MIN(InvoiceDate) AS first_purchase_date,
         MAX(InvoiceDate) AS last_purchase_date
  FROM prepared GROUP BY CustomerID),
metrics AS (
  SELECT CustomerID,
         CAST(FLOOR((epoch((SELECT MAX(last_purchase_date) FROM profile) + INTERVAL 1 DAY)
                     - epoch(last_purchase_date)) / 86400) AS BIGINT) AS Recency,
         total_transactions AS Frequency,
         total_revenue AS MonetaryValue
  FROM profile),
ranked AS (
  SELECT *, COUNT(*) OVER () AS n,
         MAX(CASE WHEN Recency IS NULL THEN 1 ELSE 0 END) OVER () AS undated,
         ROW_NUMBER() OVER (ORDER BY Recency, CustomerID) AS r_rank,
         ROW_NUMBER() OVER (ORDER BY Frequency, CustomerID) AS f_rank,
         ROW_NUMBER() OVER (ORDER BY MonetaryValue, CustomerID) AS m_rank
  FROM metrics),
scored AS (
  SELECT CustomerID, Recency, Frequency, MonetaryValue,
         CAST(CASE WHEN n = 1 OR undated = 1 THEN 2
              ELSE 5 - (CASE WHEN r_rank <= 1 + (n - 1) / 4.0 THEN 1
                             WHEN r_rank <= 1 + 2 * (n - 1) / 4.0 THEN 2
                             WHEN r_rank <= 1 + 3 * (n - 1) / 4.0 THEN 3 ELSE 4 END) END AS INTEGER) AS R,
         CAST(CASE WHEN n = 1 THEN 2
              WHEN f_rank <= 1 + (n - 1) / 4.0 THEN 1
              WHEN f_rank <= 1 + 2 * (n - 1) / 4.0 THEN 2
              WHEN f_rank <= 1 + 3 * (n - 1) / 4.0 THEN 3 ELSE 4 END AS INTEGER) AS F,
         CAST(CASE WHEN n = 1 THEN 2
              WHEN m_rank <= 1 + (n - 1) / 4.0 THEN 1
              WHEN m_rank <= 1 + 2 * (n - 1) / 4.0 THEN 2
              WHEN m_rank <= 1 + 3 * (n - 1) / 4.0 THEN 3 ELSE 4 END AS INTEGER) AS M
  FROM ranked),
segments AS (
  SELECT *, CAST(R AS VARCHAR) || CAST(F AS VARCHAR) || CAST(M AS VARCHAR) AS RFM_Segment,
         CAST(R + F + M AS INTEGER) AS RFM_Score,
         CASE WHEN R >= 4 AND F >= 4 AND M >= 4 THEN 'Best Customers'
              WHEN R >= 3 AND F >= 3 THEN 'Loyal Customers'
              WHEN R >= 3 AND M >= 3 THEN 'Big Spenders'
              WHEN R <= 2 AND F <= 2 THEN 'At Risk'
              WHEN R <= 2 THEN 'Needs Attention'
              ELSE 'Others' END AS Segment
  FROM scored),
clv AS (
  SELECT *, avg_order_value * purchase_frequency * 365 AS clv FROM (
    SELECT *, CASE WHEN total_transactions > 0 THEN CAST(total_revenue AS DOUBLE) / total_transactions END AS avg_order_value,
           CAST(total_transactions AS DOUBLE) / (purchase_lifespan + 1) AS purchase_frequency
    FROM (SELECT *, CAST(FLOOR((epoch(last_purchase_date) - epoch(first_purchase_date)) / 86400) AS BIGINT) AS purchase_lifespan
          FROM profile)))
"""

CUSTOMER_PROFILE_SQL = _with_prepared(_PROFILE_CTE + "SELECT * FROM profile")
SNAPSHOT_DATE_SQL = _with_prepared(
    _PROFILE_CTE + "SELECT MAX(last_purchase_date) + INTERVAL 1 DAY AS snapshot_date FROM profile"
)
RFM_METRICS_SQL = _with_prepared(_PROFILE_CTE + "SELECT * FROM metrics")
QUARTILE_SCORES_SQL = _with_prepared(_PROFILE_CTE + "SELECT CustomerID, R, F, M FROM scored")
RFM_SEGMENTS_SQL = _with_prepared(_PROFILE_CTE + "SELECT * FROM segments")
ORDINAL_RANK_SQL = _with_prepared(
    _PROFILE_CTE
    + "SELECT CustomerID, MonetaryValue, ROW_NUMBER() OVER (ORDER BY MonetaryValue, CustomerID) AS rank FROM metrics"
)
CUSTOMER_LIFETIME_VALUE_SQL = _with_prepared(
    _PROFILE_CTE
    + """SELECT CustomerID, total_transactions, total_products, total_revenue, first_purchase_date,
       last_purchase_date, purchase_lifespan, avg_order_value, purchase_frequency, clv FROM clv"""
)
TOP_CUSTOMERS_SQL = _with_prepared(
    _PROFILE_CTE
    + """SELECT CAST(ROW_NUMBER() OVER (ORDER BY clv DESC NULLS LAST, CustomerID) AS INTEGER) AS rank,
       CustomerID, total_transactions, total_products, total_revenue, first_purchase_date,
       last_purchase_date, purchase_lifespan, avg_order_value, purchase_frequency, clv
FROM clv ORDER BY clv DESC NULLS LAST, CustomerID LIMIT 10"""
)
SEGMENT_DISTRIBUTION_SQL = _with_prepared(
    _PROFILE_CTE
    + """SELECT Segment, COUNT(*) AS count, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM segments GROUP BY Segment"""
)
SEGMENT_REVENUE_SQL = _with_prepared(
    _PROFILE_CTE
    + """SELECT Segment, COUNT(*) AS customers, CAST(SUM(MonetaryValue) AS DECIMAL(38,4)) AS revenue,
       CASE WHEN SUM(SUM(MonetaryValue)) OVER () <> 0
            THEN CAST(SUM(MonetaryValue) AS DOUBLE) / CAST(SUM(SUM(MonetaryValue)) OVER () AS DOUBLE) END AS revenue_share
FROM segments GROUP BY Segment"""
)
CLV_BY_SEGMENT_SQL = _with_prepared(
    _PROFILE_CTE
    + """SELECT s.Segment, COUNT(*) AS customers, AVG(c.clv) AS avg_clv, COALESCE(SUM(c.clv), 0) AS total_clv,
       AVG(c.avg_order_value) AS avg_order_value
FROM segments s JOIN clv c USING (CustomerID) GROUP BY s.Segment"""
)
COUNTRY_SEGMENT_MIX_SQL = _with_prepared(
    _PROFILE_CTE
    + """SELECT p.Country, s.Segment, COUNT(DISTINCT p.CustomerID) AS customers
FROM prepared p JOIN segments s USING (CustomerID) WHERE p.Country IS NOT NULL
GROUP BY p.Country, s.Segment"""
)
CUSTOMER_REVENUE_SHARE_SQL = _with_prepared(
    _PROFILE_CTE
    + """SELECT CustomerID, total_revenue AS revenue,
       ROW_NUMBER() OVER (ORDER BY total_revenue DESC, CustomerID) AS rank,
       CASE WHEN SUM(total_revenue) OVER () <> 0
            THEN CAST(total_revenue AS DOUBLE) / CAST(SUM(total_revenue) OVER () AS DOUBLE) END AS share,
       CASE WHEN SUM(total_revenue) OVER () <> 0
            THEN CAST(SUM(total_revenue) OVER (ORDER BY total_revenue DESC, CustomerID
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                 / CAST(SUM(total_revenue) OVER () AS DOUBLE) END AS cumulative_share
FROM profile"""
)
CLV_HISTOGRAM_SQL = _with_prepared(
    _PROFILE_CTE
    + """, valued AS (SELECT clv FROM clv WHERE clv IS NOT NULL),
b AS (SELECT MIN(clv) AS lo, MAX(clv) AS hi, COUNT(*) AS n FROM valued),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                       ELSE LEAST(CAST(FLOOR((v.clv - b.lo) * 50 / (b.hi - b.lo)) AS INTEGER) + 1, 50) END AS bin
           FROM valued v, b)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 50) AS bin_start,
       b.lo + g.bin * ((b.hi - b.lo) / 50) AS bin_end,
       (SELECT COUNT(*) FROM binned WHERE binned.bin = g.bin) AS count
FROM (SELECT range AS bin FROM range(1, 51)) g, b WHERE b.n > 0"""
)
