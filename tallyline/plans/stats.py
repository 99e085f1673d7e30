"""Exact order statistics computed without gathering a group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.lookups import bounded_broadcast
from tallyline.operators.versions import row_ordinal


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    count_name: str = "n",
) -> DataFrame:
    """Per group: the row count and, for each probability p, the smallest value with at least
    a share p of the group's values at or below it (nearest rank).

    The values are sorted globally by (group, value) with range partitioning, which also
    splits a very large group over many tasks; a distributed row number then gives each
    value its rank inside its group, and only the wanted ranks are kept.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, value)
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()]
    numbered = row_ordinal(vals, order, "_ord")
    starts = numbered.groupBy(*keys).agg(F.min("_ord").alias("_start"), F.count(F.lit(1)).alias(count_name))
    starts = starts.withColumns(
        {f"_k_{name}": F.greatest(F.lit(1), F.ceil(F.col(count_name) * F.lit(p))).cast("bigint") for name, p in probs.items()}
    )
    right = bounded_broadcast(starts.withColumnsRenamed({k: f"_g_{k}" for k in keys}))
    cond = F.lit(True)
    for k in keys:
        cond = cond & numbered[k].eqNullSafe(right[f"_g_{k}"])
    joined = numbered.join(right, on=cond, how="inner").withColumn("_pos", F.col("_ord") - F.col("_start") + 1)
    wanted = F.lit(False)
    for name in probs:
        wanted = wanted | (F.col("_pos") == F.col(f"_k_{name}"))
    picked = joined.where(wanted)
    return picked.groupBy(*keys).agg(
        F.first(count_name).alias(count_name),
        *[F.max(F.when(F.col("_pos") == F.col(f"_k_{name}"), F.col(value))).alias(name) for name in probs],
    )
