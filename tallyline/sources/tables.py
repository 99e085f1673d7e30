"""Reading the seller's tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import tune_session


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``<tables_dir>/<name>.parquet``."""
    tune_session(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, columns=("source_dir", "source_file", "source_row")) -> DataFrame:
    """Hash-partitions ``df`` on ``columns`` when it has fewer partitions than the cluster's
    default parallelism, so that heavy per-row work after a scan of a few large, unsplittable
    files still runs on every core. A scan that is already spread is returned unchanged, as
    on a large table where it yields thousands of partitions.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *columns)
