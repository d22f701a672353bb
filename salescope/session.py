"""Session helpers: shared work folders and lineage cuts.

Jobs that materialise intermediate data (sorted runs, streaming progress,
merged tables) write below the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor. The library never invents a machine-local folder on a cluster: it
only falls back to a temporary folder when the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="salescope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh (or named) folder for one job's outputs below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/salescope/{job}/{run_id or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, job: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as one table below the checkpoint root and read it back."""
    path = work_dir(df.sparkSession, job)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
