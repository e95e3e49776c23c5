"""Where jobs keep the tables they write.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and lineage
can be cut by reading a written table back.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: its own
        # scratch folder is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cargoline-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared root."""
    return f"{shared_root(spark)}/cargoline/{purpose}-{uuid.uuid4().hex[:12]}"


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Everything that micro-batches have written under a folder; no rows if none has come or all were empty."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(schema).parquet(folder)
    return spark.createDataFrame([], schema)
