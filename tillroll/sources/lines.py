"""Text files as numbered lines, read in splits, and lines joined to their file's header."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTS = 16  # tasks over which a join to headers can spread one file


def numbered_lines(spark: SparkSession, path: str, files: Sequence[str] | None = None) -> DataFrame:
    """(file_name, line_no, content) of every line in a folder of text files, or in some ``files`` of it.

    ``content`` holds the line's bytes as they are, without its end (``\\n`` or
    ``\\r\\n``); ``line_no`` starts at 1. A large file is read in many splits:
    lines are counted per split, and each split's numbers start after those of
    the splits before it. Files may also sit in ``file_name=<name>`` folders,
    which then name them.
    """
    reader = spark.read.option("lineSep", "\n").option("basePath", path)
    chosen = [re.sub(r"([][{}*?\\])", r"\\\1", file) for file in files] if files else path  # names are no patterns
    named = "file_name" in reader.text(chosen).columns
    read = reader.schema("value string, file_name string").text(chosen) if named else reader.text(chosen)
    lines = read.select(
        (F.col("file_name") if named else F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").cast("binary").alias("content"),
    )
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("_file", "_split")
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .select("_file", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    )
    ends_in_return = F.substring("content", -1, 1) == F.lit(b"\r")
    return lines.join(splits, ["_file", "_split"]).select(
        "file_name",
        (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("bigint").alias("line_no"),
        F.when(ends_in_return, F.col("content").substr(F.lit(1), F.octet_length("content") - 1))
        .otherwise(F.col("content"))
        .alias("content"),
    )


def with_headers(lines: DataFrame, headers: DataFrame, file: str) -> DataFrame:
    """Lines joined to the one row of ``headers`` of their file, named by column ``file``.

    Every header stands in ``PARTS`` places and each line asks one of them, so
    a huge file is spread over tasks, also if its lines are grouped by file next.
    """
    placed = headers.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return (
        lines.withColumn("_part", F.pmod("line_no", F.lit(PARTS)).cast("int")).join(placed, [file, "_part"]).drop("_part")
    )
