"""Range ranking equals a global window, whatever the partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import ordinal_rank, running_total


def _data(spark):
    # heavy ties on value, unique id
    return spark.range(0, 5000).select(
        F.col("id").alias("key"), (F.col("id") * 7919 % 13).alias("value"), (F.col("id") % 5).alias("amount")
    )


def test_rank_equals_row_number(spark):
    df = _data(spark)
    order = [F.col("value").desc(), F.col("key").asc()]
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    for parts in (1, 3, 16):
        got = ordinal_rank(df.repartition(7), order, partitions=parts)
        assert sorted(got.collect()) == sorted(expected.collect())


def test_running_total_equals_window_sum(spark):
    df = _data(spark)
    order = [F.col("value").asc(), F.col("key").asc()]
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("key", F.row_number().over(Window.orderBy(*order)).alias("rank"), F.sum("amount").over(w).alias("t"))
    got = running_total(df, order, "amount", total_name="t", partitions=5).select("key", "rank", "t")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_only_the_range_counts_meet_in_one_partition(spark):
    df = _data(spark)
    plan = ordinal_rank(df, [F.col("value").asc(), F.col("key").asc()])._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            # the per-range counts: one row per range
            assert "HashAggregate(keys=[_range" in lines[i + 1]


def test_dedup_combines_copies_before_the_shuffle(spark):
    from tillroll.operators.prepare import dedup_lines

    # one line repeated many times: each task must shrink it to one row before the exchange
    copies = spark.range(0, 20000, numPartitions=8).select(F.lit("same").alias("a"), F.lit(1).alias("b"))
    plan = dedup_lines(copies)._jdf.queryExecution().executedPlan().toString()
    exchange_at = plan.index("Exchange hashpartitioning")
    assert "HashAggregate" in plan[exchange_at:]
    assert dedup_lines(copies).count() == 1
