"""Writing tables: append-only stored tables and published report datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the cluster's file system has something at ``path``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def append_table(df: DataFrame, path: str) -> None:
    """Appends ``df`` to the Parquet table at ``path``, creating it on first use.

    No upsert, no de-duplication and no index column: each call adds its rows once.
    """
    df.write.mode("append").parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Appends rejected rows (lineage and reason) to the quarantine table at ``path``."""
    df.write.mode("append").parquet(path)


def write_reports(reports: Mapping[str, DataFrame], root: str, fmt: str = "csv") -> dict[str, str]:
    """Publishes each named table as its own dataset under ``root/<name>``.

    CSV output has a header, no index column, and text (URLs included) written as plain
    text. Returns the path of every dataset.
    """
    paths = {}
    for name, df in reports.items():
        path = f"{root.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
                "ignoreTrailingWhiteSpace", False
            ).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
        else:
            writer.format(fmt).save(path)
        paths[name] = path
    return paths


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A published CSV report read back as text."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
