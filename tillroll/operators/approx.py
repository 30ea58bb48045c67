"""Approximate answers that cost less than exact ones on large tables.

* distinct customers per country with a HyperLogLog sketch (exact for small groups),
* quantiles of invoice value and of the RFM metrics with Spark's
  Greenwald-Khanna sketch (``percentile_approx``), whose answers are values
  that occur,
* heavy-hitter products by units with a Misra-Gries summary: every task
  keeps at most ``k`` counters however many products it sees, and the
  summaries are merged in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import invoice_totals
from tillroll.session import checkpoint_dir

# Registers of the distinct-count sketch, as a power of two (error about 0.8%).
DISTINCT_REGISTERS = 14
# Rank accuracy of the quantile sketch: error at most 1/accuracy of the rows.
ORDER_VALUE_ACCURACY = 10_000
RFM_EDGE_ACCURACY = 1_000
# Counters kept per Misra-Gries summary: estimates fall short by at most U/(k+1).
HEAVY_HITTER_COUNTERS = 2_000
HEAVY_HITTER_SHARE = 0.0075


def approx_customers_per_country(prepared: DataFrame, log2_registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """Estimated distinct customers for each country as written, in one pass."""
    sketch = F.hll_sketch_agg("CustomerID", log2_registers)
    return (
        prepared.where(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("customers_estimate"))
    )


def approx_order_value_quantiles(prepared: DataFrame, accuracy: int = ORDER_VALUE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice value."""
    q = F.percentile_approx(F.col("revenue"), [0.5, 0.9, 0.99], accuracy)
    return (
        invoice_totals(prepared)
        .agg(q.alias("_q"))
        .select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


_RFM = ("Recency", "Frequency", "MonetaryValue")


def approx_rfm_edges(metrics: DataFrame, accuracy: int = RFM_EDGE_ACCURACY) -> DataFrame:
    """Approximate 25th, 50th and 75th percentile of each RFM metric (NULLs left out)."""
    stacked = metrics.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(38,4)").alias("value")) for m in _RFM]
            )
        )
    )
    edges = stacked.groupBy("metric").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    names = metrics.sparkSession.createDataFrame([(m,) for m in _RFM], "metric string")
    return names.join(edges, "metric", "left").select(
        "metric", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("q25", "q50", "q75"))]
    )


def _summaries(k: int):
    """The per-task Misra-Gries function for ``mapInPandas``.

    It is built here as a closure that refers to nothing in this package, so
    Spark ships it to the Python workers by value and they need only pandas.
    """

    def summarise(batches):
        import pandas

        def reduce(counts):
            # Misra-Gries: subtract the (k+1)-th largest count, keep what stays positive
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            reduced = counts - cut
            return reduced[reduced > 0]

        counts = pandas.Series(dtype="int64")
        units = 0
        for batch in batches:
            if batch.empty:
                continue
            units += int(batch["Quantity"].sum())
            sums = batch.groupby("Description", sort=False)["Quantity"].sum()
            counts = reduce(counts.add(sums, fill_value=0).astype("int64"))
        out = pandas.DataFrame({"Description": counts.index.astype(object), "count": counts.to_numpy(dtype="int64")})
        # the task's total units ride along on a row without a description
        total = pandas.DataFrame({"Description": [None], "count": [units]})
        yield pandas.concat([out, total], ignore_index=True)

    return summarise


def approx_top_products(
    prepared: DataFrame, k: int = HEAVY_HITTER_COUNTERS, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Descriptions whose units sold (positive quantities) exceed about ``share`` of all units.

    One pass over the lines: each task summarises its lines in at most ``k``
    counters and its total units; the summaries (at most k+1 rows per task)
    are checkpointed, summed per description and reduced once more to ``k``
    counters. An estimate falls short of the true units by at most U/(k+1),
    U being all units, so with ``share`` between 1/2 and 1 percent every
    description above 1% appears and none below 0.5% does.
    """
    checkpoint_dir(prepared.sparkSession)
    sold = prepared.where((F.col("Quantity") > 0) & F.col("Description").isNotNull()).select(
        "Description", "Quantity"
    )
    summaries = sold.mapInPandas(_summaries(k), "Description string, count bigint").checkpoint()
    total = summaries.where(F.col("Description").isNull()).select(F.sum("count")).scalar()
    merged = (
        summaries.where(F.col("Description").isNotNull())
        .groupBy("Description")
        .agg(F.sum("count").alias("count"))
    )
    cut = merged.orderBy(F.col("count").desc()).offset(k).limit(1).select("count")
    cut_value = F.coalesce(cut.scalar(), F.lit(0))
    return (
        merged.withColumn("estimated_units", (F.col("count") - cut_value).cast("double"))
        .where(F.col("estimated_units") >= F.lit(share) * total)
        .select("Description", "estimated_units")
    )
