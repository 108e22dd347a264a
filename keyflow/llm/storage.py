"""Intermediate tables in the folder that all executors share.

Jobs cut their lineage by writing a Parquet table and reading it back, so a
lost executor costs a re-read and not a recomputation.  The folder is the one
named in ``spark.checkpoint.dir``; only a local session without that setting
gets a temporary folder.  Tables are left for the cluster's clean-up of that
folder, since the returned DataFrames read them lazily.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one in local mode if unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        folder = tempfile.mkdtemp(prefix="keyflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` computed once: written below the shared folder and read back."""
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
