"""Session settings every job relies on, and where jobs keep the tables they write.

All flight times are zone-less UTC values and KPI snapshot times are UTC instants, so
every job pins the session time zone to UTC before it builds a plan.
"""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; safe to call repeatedly."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A generated method over 8000 bytes is never JIT-compiled by HotSpot and runs in the
    # bytecode interpreter; above this size Spark uses smaller per-operator code instead.
    conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    # Texts may be long: small batches keep what a Python worker holds at once small.
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    set_worker_environment(spark)
    return spark


def set_worker_environment(spark: SparkSession) -> None:
    """Have Python workers find this package, and give back the memory of Arrow batches that they are done with.

    They look for the package where this process found it. A cluster whose nodes have it elsewhere
    names that place in PYTHONPATH, or gets the package with ``--py-files``; both still apply.
    """
    environment = spark.sparkContext.environment
    environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The checkpoint directory already registered with the SparkContext is used next. When
    neither is set and the session runs in local mode (tests, a laptop), a fresh local
    folder is made and registered as the checkpoint directory. On a cluster an unset
    checkpoint directory is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write tables"
        )
    # spark.checkpoint.dir is fixed at start-up; register the folder with the context.
    root = tempfile.mkdtemp(prefix="tarmac-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
