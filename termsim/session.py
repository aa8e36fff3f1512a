"""Session helpers: a configured local session and the shared work folder.

Jobs that must write intermediate tables (sorted results, streaming state,
versioned outputs) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes a written table with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "termsim") -> SparkSession:
    """A local session tuned for small corpora: AQE on, few shuffle partitions, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _checkpoint_dir_of(spark: SparkSession) -> str | None:
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get(CHECKPOINT_CONF, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the configuration when needed.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a
    machine-local folder would vanish with its executor. Only a local-mode
    session with nothing configured gets a fresh temporary folder.
    """
    folder = _checkpoint_dir_of(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster; jobs write tables there"
            )
        folder = tempfile.mkdtemp(prefix="termsim-checkpoint-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    The folder itself is not created; writers create it, and refuse to write
    if it exists.
    """
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/termsim-{purpose}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
