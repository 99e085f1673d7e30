"""Place-name correction with the alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.cells import composite_key
from tallyline.operators.lookups import bounded_broadcast, override_from_lookup
from tallyline.session import checkpoint_dir


def standardize_places(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Two correction passes: by province + district, then by the resulting province + city.

    District never changes. A key matching several aliases gives one row per match.
    """
    first = override_from_lookup(lines, aliases, composite_key("province", "district"))
    return override_from_lookup(first, aliases, composite_key("province", "city"))


def _chosen_aliases(aliases: DataFrame) -> DataFrame:
    """One applicable alias per key: non-null target province; the greatest target province,
    then target city."""
    w = Window.partitionBy("alias_key").orderBy(
        F.col("to_province").desc_nulls_last(), F.col("to_city").desc_nulls_last()
    )
    return (
        aliases.where(F.col("to_province").isNotNull() & F.col("alias_key").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("alias_key", "to_province", "to_city")
    )


def resolve_alias_chains(lines: DataFrame, aliases: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Pass 1 as in ``standardize_places`` (one alias per key), then follow province + city
    aliases until none applies, the key is null, or a (province, city) pair would repeat.

    Adds ``steps``: corrections made after pass 1. The chains are resolved on the distinct
    places only (a set bounded by geography, not by the number of lines) and joined back to
    the lines once.
    """
    chosen = bounded_broadcast(_chosen_aliases(aliases))
    pass1 = (
        lines.withColumn("_k", composite_key("province", "district"))
        .join(chosen.withColumnRenamed("alias_key", "_k"), on="_k", how="left")
        .withColumns(
            {
                "province": F.when(F.col("to_province").isNotNull(), F.col("to_province")).otherwise(F.col("province")),
                "city": F.when(F.col("to_province").isNotNull(), F.col("to_city")).otherwise(F.col("city")),
            }
        )
        .drop("_k", "to_province", "to_city")
    )

    pair = F.struct(F.col("cur_p").alias("p"), F.col("cur_c").alias("c"))
    state = (
        pass1.select(F.col("province").alias("start_p"), F.col("city").alias("start_c"))
        .distinct()
        .select(
            "start_p", "start_c",
            F.col("start_p").alias("cur_p"), F.col("start_c").alias("cur_c"),
            F.lit(0).cast("bigint").alias("steps"), F.lit(True).alias("active"),
        )
    )
    state = state.withColumn("seen", F.array(pair))
    limit = max_steps if max_steps is not None else chosen.count() + 1
    checkpoint_dir(pass1.sparkSession)
    for i in range(limit):
        nxt = (
            state.withColumn("_k", composite_key("cur_p", "cur_c"))
            .join(chosen.withColumnRenamed("alias_key", "_k"), on="_k", how="left")
            .withColumn("_np", F.struct(F.col("to_province").alias("p"), F.col("to_city").alias("c")))
        )
        go = F.col("active") & F.col("to_province").isNotNull() & ~F.array_contains(F.col("seen"), F.col("_np"))
        state = nxt.select(
            "start_p", "start_c",
            F.when(go, F.col("to_province")).otherwise(F.col("cur_p")).alias("cur_p"),
            F.when(go, F.col("to_city")).otherwise(F.col("cur_c")).alias("cur_c"),
            (F.col("steps") + F.when(go, 1).otherwise(0)).alias("steps"),
            go.alias("active"),
            F.when(go, F.array_append(F.col("seen"), F.col("_np"))).otherwise(F.col("seen")).alias("seen"),
        )
        if i % 4 == 3:
            state = state.checkpoint(eager=True)
        if state.where("active").limit(1).count() == 0:
            break
    resolved = bounded_broadcast(state.select("start_p", "start_c", "cur_p", "cur_c", "steps"))
    joined = pass1.join(
        resolved,
        on=pass1["province"].eqNullSafe(resolved["start_p"]) & pass1["city"].eqNullSafe(resolved["start_c"]),
        how="left",
    )
    return joined.select(
        *[c for c in pass1.columns if c not in ("province", "city")],
        F.col("cur_p").alias("province"),
        F.col("cur_c").alias("city"),
        F.coalesce(F.col("steps"), F.lit(0)).cast("bigint").alias("steps"),
    )
