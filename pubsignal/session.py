"""Session helpers: table loading and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Jobs write exports, fitted models and lineage cuts below it.  On a local
    master with no setting, a fresh local folder is created and registered so
    that tests and laptops work; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="pubsignal-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several branches that must see identical rows
    (for example indexes derived from a sampled range partitioning) and where
    a lost executor must not trigger a recomputation that could differ.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
