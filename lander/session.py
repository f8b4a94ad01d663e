"""Session helpers: a local session for tools and tests, and shared work folders.

Jobs that write intermediate tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; the helpers
below read it from the session and only invent one for local sessions where it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app: str = "lander") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the context's checkpoint dir or ``spark.checkpoint.dir``.  A local session
    without either gets a fresh folder under the system temp dir; a cluster session
    without one is a configuration error, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="lander-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for tables one run writes, inside the checkpoint root."""
    root = checkpoint_root(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" in root and not root.startswith("file:"):
        path = f"{root.rstrip('/')}/{name}"
    else:
        local = root[len("file:"):] if root.startswith("file:") else root
        path = os.path.join(local, name)
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, purpose: str, *metrics) -> tuple[DataFrame, dict]:
    """Write ``df`` once as Parquet in a new work folder and read it back.

    The written table cuts lineage and survives executor loss.  ``metrics`` are
    aggregate columns observed during the same write, so measuring the result
    (for example its row count before deciding to broadcast it) costs no extra job.
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    path = work_dir(spark, purpose)
    observed = {}
    if metrics:
        obs = Observation(purpose)
        df = df.observe(obs, *metrics)
    df.write.mode("overwrite").parquet(path)
    if metrics:
        observed = dict(obs.get)
    return spark.read.parquet(path), observed
