"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import work_dir
from tillroll.sources.tables import table_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs one read instead of the
    whole computation, and it frees later joins from the partitioning that
    ``df`` had, so adaptive execution can split a hot key.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))
