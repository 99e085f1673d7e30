"""Lookup joins: left outer equi-joins on exact text, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The bound is proven with a limited count (it reads at most ``max_rows + 1`` rows), so a
    table that grows with the data falls back to a shuffle join instead of exhausting memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    match_nulls: bool = False,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left outer join of ``left`` with a lookup on exact key equality.

    Null keys never match unless ``match_nulls``. Duplicate lookup keys multiply rows, as a
    plain join does. The lookup is broadcast when its size check passes, otherwise both sides
    are shuffled on the key (and adaptive execution splits skewed keys).
    """
    keys = [on] if isinstance(on, str) else list(on)
    rhs = bounded_broadcast(right, max_broadcast_rows)
    if not match_nulls:
        return left.join(rhs, on=keys, how="left")
    renamed = rhs.withColumnsRenamed({k: f"_rk_{k}" for k in keys})
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_rk_{k}"])
    return left.join(renamed, on=cond, how="left").drop(*[f"_rk_{k}" for k in keys])


def override_from_lookup(
    df: DataFrame,
    aliases: DataFrame,
    key: Column,
    targets: Mapping[str, str] | None = None,
    hit_column: str = "to_province",
    alias_key: str = "alias_key",
) -> DataFrame:
    """One correction pass: where ``key`` matches an alias whose ``hit_column`` is not null,
    every target column is replaced by the alias value (even a null); otherwise all stay.

    A key that matches several alias rows gives one row per match. The alias table is fixed in
    size and broadcast behind the size check.
    """
    targets = dict(targets or {"province": "to_province", "city": "to_city"})
    alias_cols = sorted(set(targets.values()) | {hit_column})
    right = aliases.select(F.col(alias_key).alias("_alias_key"), *[F.col(c).alias(f"_a_{c}") for c in alias_cols])
    joined = df.withColumn("_lookup_key", key).join(
        bounded_broadcast(right), on=F.col("_lookup_key") == F.col("_alias_key"), how="left"
    )
    hit = F.col(f"_a_{hit_column}").isNotNull()
    fixed = joined.withColumns(
        {col: F.when(hit, F.col(f"_a_{src}")).otherwise(F.col(col)) for col, src in targets.items()}
    )
    return fixed.select(*df.columns)


