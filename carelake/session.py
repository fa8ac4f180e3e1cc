"""Session settings the lake relies on, and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects. UTC makes month, year and date keys independent of the host.
LAKE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Landed CSV headers are checked against the expected columns on every read, including reads
    # that need no column (a row count); with pruning Spark would skip the check for those.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    # A task that writes few date folders keeps a file open in each instead of sorting its rows by date.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Each value of a list is looked up in the page statistics, not only the list's least and greatest.
    "spark.sql.parquet.pushdown.inFilterThreshold": "1000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the lake's session settings (UTC clock, adaptive execution with skew-join splitting)."""
    for key, value in LAKE_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "carelake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create a session for local runs and tests; on a cluster use the cluster's own session."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**LAKE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage and is read, never replaced. Only a
    local-mode session without the setting gets a fresh folder of its own, as in tests.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    root = tempfile.mkdtemp(prefix="carelake-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/carelake-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing ``df`` into the shared checkpoint folder.

    Used where a derived frame (for example deduplicated encounters) feeds several branches of
    one plan, so the expensive part runs once and a lost executor re-reads the checkpoint instead
    of recomputing from the raw scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
