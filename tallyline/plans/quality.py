"""Data-quality summaries of typed tables and raw export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark SQL type name, non-null count and the row count.

    A single aggregation computes every count; the result is unpivoted on the driver-free
    side with ``stack`` over one row.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_n{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(stacked.alias("c"), "_rows").select(
        "c.column_name", "c.data_type", F.col("c.non_null").cast("bigint").alias("non_null"),
        F.col("_rows").cast("bigint").alias("row_count"),
    )
