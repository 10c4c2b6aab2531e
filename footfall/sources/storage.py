"""Where jobs keep the tables and checkpoints they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor can read it, and it outlives lost
executors).  Only a local session without that setting gets a fresh folder
of its own under the system temp folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = current
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
            )
        root = tempfile.mkdtemp(prefix="footfall-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return join(root, f"footfall-{label}-{uuid.uuid4().hex[:12]}")


def join(root: str, *parts: str) -> str:
    """Join path parts, keeping URI roots such as ``hdfs://`` or ``file:`` intact."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder (set first if the session has none).

    The data is written to reliable storage and the lineage is cut, so a
    lost executor never forces the upstream work to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a compressed table under the checkpoint folder, and read back.

    It takes a fraction of a checkpoint's disk, readers load only the columns
    they use, and its size is known when Spark decides whether to broadcast it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
