"""Session helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Applies the setting to the SparkContext when it has not picked it up yet. Raises when no
    folder is configured: jobs never fall back to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one run writes, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# SQL settings the jobs rely on. Constraint propagation is switched off because its cost
# grows exponentially with the number of aliased expressions, and the typed export tables
# carry dozens of them; adaptive execution re-plans joins and splits skewed keys at run time.
JOB_SQL_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Rows of exports are far wider in memory than in Parquet, and tasks sort what they have read.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    # Export folders are many and small: each listing task takes a share of them, not just one.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Texts may be long, and a Python worker holds a batch of them several times over.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def tune_session(spark: SparkSession) -> None:
    """Applies the runtime SQL settings the jobs rely on (idempotent)."""
    for key, value in JOB_SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
