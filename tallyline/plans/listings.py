"""Items that were listed again under another ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.components import connected_components
from tallyline.schemas import MONEY_TYPE, TOTAL_TYPE

# Bands of title sizes grow by this factor, so that sizes within 90% of each other lie in one band or in neighbours.
BAND = 1.12


def character_pairs(title: str) -> Column:
    """The different sequences of two neighbouring code points of a text, sorted; empty for null and shorter texts."""
    chars = F.split(F.col(title), "")
    pairs = F.transform(chars, lambda char, i: F.concat(char, F.get(chars, i + 1)))
    return F.coalesce(F.array_sort(F.array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))), F.array().cast("array<string>"))


def similar_titles(titles: DataFrame) -> DataFrame:
    """Links (a, b) between titles whose common pairs are at least 90% of all their pairs.

    ``titles`` has a ``node`` and its sorted ``pairs``, each set once. Two such titles differ in at most a
    nineteenth of their summed sizes. The pairs are dealt by hash to one part more than that, so at
    least one part is the same in both; titles that share no part are never compared.
    """
    band = F.floor(F.log(F.size("pairs")) / F.log(F.lit(BAND)))
    banded = titles.select("node", "pairs", F.explode(F.array(band, band + 1)).alias("band"))
    banded = banded.withColumn("n_parts", F.floor(F.pow(F.lit(BAND), F.col("band") + 1) * 2 / 19) + 1)

    def entry(part: Column, digest: Column) -> Column:
        return F.struct(part.cast("bigint").alias("part"), digest.alias("digest"))

    # Every part has an entry, also one without pairs.
    empty = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("n_parts") - 1), lambda part: entry(part, F.lit(0).cast("bigint")))
    dealt = F.transform("pairs", lambda pair: entry(F.pmod(F.xxhash64(pair), "n_parts"), F.xxhash64(pair, F.lit(1))))
    parts = banded.select("node", "band", F.inline(F.concat(empty, dealt)))
    parts = parts.groupBy("node", "band", "part").agg(F.bit_xor("digest").alias("digest"))
    same_part = ["band", "part", "digest"]
    candidates = parts.withColumnRenamed("node", "a").join(parts.withColumnRenamed("node", "b"), same_part)
    found = candidates.where("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        found = found.join(titles.select(F.col("node").alias(side), F.col("pairs").alias(f"pairs_{side}")), side)
    common = F.size(F.array_intersect("pairs_a", "pairs_b"))
    return found.where(common * 19 >= (F.size("pairs_a") + F.size("pairs_b")) * 9).select("a", "b")


def item_titles(lines: DataFrame) -> DataFrame:
    """Each item's newest title, that title's character pairs, and what its paid lines brought."""
    paid = F.when(F.col("paid_at").isNotNull(), F.col("amount_payable"))
    items = lines.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.max(F.struct("ordered_at", "sub_order_id", "item_title"))["item_title"].alias("item_title"),
        F.coalesce(F.sum(paid), F.lit(0).cast(MONEY_TYPE)).alias("paid_amount"),
    )
    return items.withColumn("pairs", character_pairs("item_title"))


def relisted_items(items: DataFrame) -> DataFrame:
    """Groups of items with nearly the same title, linked directly or through others.

    ``items`` are the stored rows of ``item_titles``. Items with the same pairs are one node from the start,
    so only different titles are compared.
    """
    titles = items.where(F.size("pairs") > 0).groupBy("pairs").agg(F.min("item_id").alias("node"))
    groups = connected_components(similar_titles(titles))
    nodes = items.join(titles, "pairs", "left").join(groups, "node", "left")
    grouped = nodes.withColumn("group_id", F.coalesce("component", "node", "item_id"))
    totals = grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_items"), F.sum("paid_amount").cast(TOTAL_TYPE).alias("group_paid_amount")
    )
    return grouped.select("item_id", "item_title", "group_id").join(totals, "group_id").select(
        "item_id", "item_title", "group_id", "group_items", "group_paid_amount"
    )
