"""Version resolution and ordering: top-1 per key, sorting and distributed row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import checkpoint_dir


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (write the ranking as descending columns).

    Null keys form one group. Spark plans this as a partial top-1 before the shuffle and a
    final top-1 after it, so every map task sends at most one row per key: a key that holds a
    large share of the rows does not overload one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending multi-key sort with nulls last; text compares by code point."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])


def row_ordinal(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """Numbers the rows 0..n-1 in ``order`` without moving all rows to one task.

    The rows are range-partitioned and sorted, saved as a reliable checkpoint (so both passes
    below see the very same partitions, and lineage is cut), counted per partition, and each
    row gets its partition's offset plus its position inside the partition. Only one number
    per partition reaches the offset table.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition in the upper 31 bits and the position
    # inside the partition in the lower 33.
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna({"_offset": 0})
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + local)
    return numbered.drop("_part", "_pos", "_offset")
