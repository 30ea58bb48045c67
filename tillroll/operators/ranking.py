"""Exact global rankings that never funnel all rows through one task.

A plain ``row_number() OVER (ORDER BY ...)`` moves every row to a single
partition. Here rows are range-partitioned on the sort key (Spark samples
the key only to balance the ranges), sorted within each range, and given
their position inside the range. That table is checkpointed, so every
later read sees the same ranges, and a small table of per-range counts
(one row per range) turns local positions into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

_PART = "_range"
_POS = "_range_pos"
# monotonically_increasing_id keeps the row's index within its partition
# in the lower 33 bits.
_LOCAL_MASK = (1 << 33) - 1


def _range_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranged_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: str | None = None,
    value: str | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Range-partition ``df`` on ``order`` (within ``group``) and checkpoint it.

    Returns ``(rows, ranges)``. ``rows`` is ``df`` plus the range number and
    the position inside the range. ``ranges`` has one row per range (and
    group) with the number of rows in earlier ranges (``_before``), the first
    local position (``_first``) and, when ``value`` is given, the sum of
    ``value`` in earlier ranges (``_sum_before``). Its size is bounded by the
    number of ranges times the number of groups, never by the data.
    """
    checkpoint_dir(df.sparkSession)
    keys = ([F.col(group).asc()] if group else []) + list(order)
    rows = (
        df.repartitionByRange(_range_count(df, partitions), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
        .checkpoint()
    )
    grp = [group] if group else []
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first")]
    if value:
        aggs.append(F.sum(value).alias("_sum"))
    counts = rows.groupBy(_PART, *grp).agg(*aggs)
    earlier = Window.partitionBy(*grp).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if value:
        ranges = ranges.withColumn(
            "_sum_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0).cast(counts.schema["_sum"].dataType))
        )
    return rows, ranges


def with_rank(
    rows: DataFrame, ranges: DataFrame, name: str = "rank", group: str | None = None
) -> DataFrame:
    """Attach the 1-based global rank (within ``group``) to checkpointed range rows."""
    keys = [_PART] + ([group] if group else [])
    offsets = ranges.select(*keys, "_before", "_first")
    return (
        rows.join(F.broadcast(offsets), keys)
        .withColumn(name, (F.col("_before") + F.col(_POS) - F.col("_first") + 1).cast("bigint"))
        .drop("_before", "_first")
    )


def ordinal_rank(
    df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order``; ``order`` must end in a unique key.

    Equal to ``row_number() OVER (ORDER BY order)`` but computed range by range.
    """
    rows, ranges = ranged_rows(df, order, partitions=partitions)
    return with_rank(rows, ranges, name).drop(_PART, _POS)


def rank_within(df: DataFrame, order: Sequence[Column], group: str, name: str = "rank", size: str = "n") -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order`` within each value of ``group``, and n as ``size``.

    ``order`` must be unique within a group, and ``group`` not NULL. There may be any
    number of groups, and one of them may hold most rows: it spans several ranges.
    """
    rows, ranges = ranged_rows(df, order, group=group)
    sizes = ranges.withColumn(size, F.sum("_n").over(Window.partitionBy(group)))
    return rows.join(sizes, [_PART, group]).select(
        *df.columns, (F.col("_before") + F.col(_POS) - F.col("_first") + 1).alias(name), size
    )


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    rank_name: str = "rank",
    total_name: str = "running_total",
    grand_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Rank rows by ``order`` and add the running sum of ``value`` down that order.

    With ``grand_name``, the sum of ``value`` over all rows is added as well,
    taken from the per-range sums rather than from another pass.
    """
    rows, ranges = ranged_rows(df, order, value=value, partitions=partitions)
    ranked = with_rank(rows, ranges.drop("_sum_before"), rank_name)
    offsets = ranges.select(_PART, "_sum_before", F.sum("_sum").over(Window.partitionBy(F.lit(0))).alias("_grand"))
    within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    out = ranked.join(F.broadcast(offsets), _PART).withColumn(
        total_name, F.col("_sum_before") + F.sum(value).over(within)
    )
    if grand_name:
        out = out.withColumnRenamed("_grand", grand_name)
    return out.drop("_sum_before", "_grand", _PART, _POS)


def rows_at_ranks(
    df: DataFrame, order: Sequence[Column], group: str, wanted: dict, partitions: int | None = None
) -> tuple[list, dict]:
    """Order statistics: the rows at given ranks within each group.

    ``wanted`` maps a group value to a function ``n -> list of ranks``, where
    ``n`` is the group's row count. Returns the selected rows, each with its
    rank in ``_rank`` (at most one row per rank asked for), and the row
    count of every group.
    """
    rows, ranges = ranged_rows(df, order, group=group, partitions=partitions)
    sizes: dict = {}
    # one row per range and group: bounded by the number of ranges, not the data
    for r in ranges.select(group, "_n").collect():
        sizes[r[group]] = sizes.get(r[group], 0) + r["_n"]
    targets = [(g, k) for g, pick in wanted.items() if sizes.get(g) for k in pick(sizes[g])]
    if not targets:
        return [], sizes
    cond = F.lit(False)
    for g, k in targets:
        cond = cond | ((F.col(group) == F.lit(g)) & (F.col("_rank") == F.lit(k)))
    # at most one row per requested rank
    picked = with_rank(rows, ranges, "_rank", group=group).where(cond).drop(_PART, _POS).collect()
    return picked, sizes


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``name`` = 1..n.

    Each partition keeps only its own best ``n`` rows before they are merged,
    so the work is bounded by ``n`` per partition.
    """
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias(name), *df.columns)
