"""Writing result tables: replace or append, by catalog name or by path."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import lasting_dir, work_dir


def _computed(df: DataFrame) -> DataFrame:
    """``df`` written to a folder of its own and read back.

    A job that fails while computing rows has not touched the table they are for.
    """
    path = work_dir(df.sparkSession, "computed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on whatever storage it names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Replace the catalog table ``name`` with ``df`` and return the table as stored.

    The rows are written to a folder of their own. Only when they are complete does
    the catalog point the name there, in one step, so a job that breaks at any
    time leaves the old rows in place, and readers never see half a table. Only a
    change of columns takes two steps. Earlier versions stay on disk.
    """
    spark = df.sparkSession
    path = f"{lasting_dir(spark)}/tables/{name}/{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).save(path)
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # its files stay
    return spark.catalog.createTable(name, path, fmt, df.schema)


def append_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Append ``df`` to the catalog table ``name``, creating it when absent; rows already there stay as they are."""
    if not df.sparkSession.catalog.tableExists(name):
        return replace_table(df, name, fmt)
    df.write.mode("append").format(fmt).saveAsTable(name)
    return df.sparkSession.table(name)


def add_new_rows(df: DataFrame, name: str) -> DataFrame:
    """Append those rows of ``df`` that the catalog table ``name`` does not hold yet, once each.

    Rows are the same if all columns are equal; NULL equals NULL. So loading the same
    rows again adds nothing, and the order of loads does not matter. Of the stored
    table, only a hash of each row is compared first. Whole rows are compared with
    those of ``df`` whose hash occurs there, which are few unless a load is repeated.
    """
    table = df.sparkSession.table(name)
    digest = F.xxhash64(*[F.col(f.name).cast(f.dataType) for f in table.schema]).alias("digest")
    rows = _computed(df.select(table.columns).distinct())  # files have a known size, so Spark can decide to broadcast them

    likely = _computed(rows.select("*", digest).join(table.select(digest), "digest", "left_semi").drop("digest"))
    same = reduce(and_, [table[c].eqNullSafe(likely[c]) for c in table.columns])
    known = table.join(likely, same, "left_semi").distinct().alias("known")
    in_known = reduce(and_, [F.col(f"known.{c}").eqNullSafe(rows[c]) for c in table.columns])
    return append_table(_computed(rows.join(known, in_known, "left_anti")), name)


def replace_path(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table stored at ``path`` and return it read back.

    If computing ``df`` fails, the old table keeps its content.
    """
    if path_exists(df.sparkSession, path):
        df = _computed(df)
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def append_path(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Append to the table stored at ``path`` (created when absent) and read it back."""
    df.write.mode("append").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
