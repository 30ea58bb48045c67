"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the mix divided
by its share of the documents. Each document is then repeated as often as a
Poisson variable with that mean says. Its randomness is a hash of the document
and a seed, so the same input gives the same mix, whatever the partitioning,
also after a lost executor. The copies are shuffled globally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.store import read_table, stored


def poisson_steps(mean: float) -> dict:
    """Where the distribution function of a Poisson variable lies strictly between 0 and 1.

    ``first`` is the smallest count of that range; ``steps[i]`` is the chance of
    at most ``first + i``. What lies outside has a chance below 1e-15.
    """
    spread = 12 * math.sqrt(mean) + 30
    first = max(0, math.floor(mean - spread))
    chances = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else float(k == 0)
        for k in range(first, math.ceil(mean + spread))
    )
    steps, total = [], 0.0
    for chance in chances:
        total += chance
        steps.append(total)
    return {"first": first, "steps": steps}


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5) -> DataFrame:
    """(source, n, rate): documents of each source, and how often each of them appears in the mix on average.

    ``weights`` gives target weights by source; sources that it does not name
    are left out of the mix. Without it, a source's weight is its document count
    to the power ``flatten``: 1 keeps the shares as they are, 0 makes all
    sources equal. On average the mix has as many documents as the input.
    Documents without a source form a source of their own.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source") == source, F.lit(float(value))).otherwise(weight)
    counts = stored(counts.withColumn("weight", weight), "source-weights")
    total = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    scale = (total["n"] or 0) / (total["weight"] or 1.0)
    return counts.select("source", "n", (F.col("weight") / F.col("n") * scale).alias("rate"))


def _uniform(row_hash: Column) -> Column:
    """A number in [0, 1) from the top 53 bits of a hash."""
    return F.shiftrightunsigned(row_hash, 11) * F.lit(2.0**-53)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, number: str | None = "copy") -> DataFrame:
    """Repeat each document by its Poisson count and shuffle all copies.

    The result has the columns of ``docs`` and one called ``number``, which counts
    the copies of a document from 1 (a column of that name, in upper or lower case,
    is replaced). With None, the columns stay just as they are. Documents
    that draw 0 are absent. Repeated rows draw the same count. Null ids and
    texts are allowed.
    """

    @F.pandas_udf("struct<first:long,steps:array<double>>")
    def invert(means: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_steps(m) for m in means], columns=["first", "steps"])

    tables = stored(rates.select(F.col("source").alias("rate_source"), invert("rate").alias("law")), "source-rates")
    name = F.xxhash64("row.doc_id", "row.text", F.lit(seed))
    drawn = (
        docs.select(F.struct("*").alias("row"))
        .join(tables, F.col("row.source").eqNullSafe(F.col("rate_source")))
        .withColumn("u", _uniform(name))
        .withColumn("times", F.col("law.first") + F.size(F.filter("law.steps", lambda step: step <= F.col("u"))))
        .filter("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy"))
        .withColumn("place", F.xxhash64("row.doc_id", "row.text", "copy", F.lit(seed + 1)))
    )
    columns = [F.col("row")[c].alias(c) for c in docs.columns if number is None or c.lower() != number.lower()]
    counted = [] if number is None else [F.col("copy").alias(number)]
    return drawn.repartition("place").sortWithinPartitions("place").select(*columns, *counted)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with their sources' shares flattened: large sources thinned out, small ones repeated."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, source_rates(docs))
