"""Session helpers: where jobs keep checkpoints and their own working tables."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting, which on a cluster names shared storage.
    A session without either is refused: a folder made up here might not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs that cut lineage or store tables write there"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession) -> str:
    """Folder for what later runs find again: stored tables, landed files, streaming progress.

    It lies under the ``spark.checkpoint.dir`` setting. A session that only has a
    folder set with ``setCheckpointDir`` keeps these things for as long as it lives.
    """
    own = checkpoint_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or own).rstrip('/')}/tillroll/lasting"


def lasting_name(name: str, tables_dir: str) -> str:
    """``name`` with a short mark of the folder that a shop's tables come from.

    Every shop's folder has stored tables of its own; the same folder finds them again.
    """
    return f"{name}_{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
