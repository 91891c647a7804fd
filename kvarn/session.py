"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from hashlib import sha256

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "kvarn") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", os.environ.get("KVARN_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh temporary folder, which is
    then registered as its checkpoint folder too.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="kvarn-work-"))
            current = sc.getCheckpointDir()
        # setCheckpointDir adds one random sub-folder below the chosen folder
        root = os.path.dirname(current.rstrip("/"))
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the work root, e.g. ``work_path(spark, "stock", "snapshot")``."""
    return "/".join([work_root(spark), "kvarn", *parts])


def folder_key(folder: str) -> str:
    """A name for the state that belongs to an input folder: equal only for equal full paths."""
    path = folder.rstrip("/")
    return f"{os.path.basename(path) or 'data'}-{sha256(path.encode()).hexdigest()[:16]}"


def run_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work root that no other run uses, so results read from it stay readable."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the checkpoint folder, computing it only once.

    A reliable checkpoint re-runs its input when writing unless the input is
    cached, so the rows are persisted for the duration of the checkpoint job;
    afterwards the result is read from the checkpoint files alone.
    """
    work_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
