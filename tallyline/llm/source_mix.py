"""Mixes document sources to target weights, spread over output shards.

Each source is cut into blocks of documents by a hash, and its target becomes a quota of block
draws: full passes over the source and the first blocks of one more. A splitting tree divides
the quotas among the output shards: at each node the left half of the shards gets a
multivariate hypergeometric share, as if all draws had been shuffled. Every shard then takes
the next draws of each source, and its documents are shuffled within the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tallyline.llm.storage import stored

# A source is used at most so many times.
MOST_PASSES = 3
# Shards double with the documents, from this many on; each source has so many blocks for each.
LEAST_SHARDS = 16
SHARD_DOCUMENTS = 1 << 20
SHARD_BLOCKS = 64


def count_words(text: Column) -> Column:
    """Runs of other characters than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from a table of (source, source_size).

    Sources weigh 1, 2, 3 and so on in turn, in the order of their code points with null last,
    and share the total size by weight. A target stops at MOST_PASSES times the source's size,
    and the others share the excess until none is above. Raising one common level until the
    total is reached gives the same targets: ordered by the level at which a source is full,
    the level is the first one that leaves the next source room.
    """
    whole = Window.partitionBy()
    by_name = whole.orderBy(F.col("source").asc_nulls_last())
    by_room = whole.orderBy("full_at", F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn(
        "full_at", MOST_PASSES * F.col("source_size") / F.col("weight")
    )
    levels = weighted.withColumn(
        "level",
        (
            F.sum("source_size").over(whole)
            - F.coalesce(F.sum(MOST_PASSES * F.col("source_size")).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        )
        / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)),
    )
    reached = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")), F.when(F.col("level") <= F.col("full_at"), F.col("full_at")))
    return levels.withColumn("reached", F.coalesce(reached.over(whole), F.lit(0.0))).select(
        "source",
        "source_size",
        F.least(MOST_PASSES * F.col("source_size"), F.col("weight") * F.col("reached")).cast("double").alias("target"),
    )


def hypergeometric(chance: str, total: str, marked: str, drawn: str) -> str:
    """SQL for the marked ones among ``drawn`` of ``total``, by inversion of a uniform ``chance``.

    Sums the probabilities within ten standard deviations of the mean.
    """
    mean = f"({drawn} * double({marked}) / greatest({total}, 1))"
    spread = f"(10 * sqrt({mean} * (1 - double({marked}) / greatest({total}, 1))) + 10)"
    low = f"greatest(0L, {drawn} - ({total} - {marked}), bigint({mean} - {spread}))"
    high = f"least({marked}, {drawn}, bigint({mean} + {spread}))"
    ratio = f"double({marked} - k) * ({drawn} - k) / (double(k + 1) * ({total} - {marked} - {drawn} + k + 1))"
    start = "named_struct('weight', 1D, 'sum', 0D, 'limit', {limit}, 'value', {low})"
    step = (
        f"named_struct('weight', a.weight * {ratio}, 'sum', a.sum + a.weight, 'limit', a.limit, "
        "'value', if(a.sum <= a.limit, k, a.value))"
    )
    walk = f"aggregate(sequence({low}, {high}), {start}, (a, k) -> {step}, a -> a.{{result}})"
    mass = walk.format(limit="0D", low=low, result="sum")
    return walk.format(limit=f"{chance} * {mass}", low=low, result="value")


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source, bounds): where each shard's draws of a source end, from (source, draws).

    All quotas travel in one row per node of the tree, which has a level for each doubling of
    ``shards``, a power of two. Shards get equal numbers of draws, give or take one.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct(F.coalesce("source", F.lit("")).alias("name"), "source", "draws"))).alias("left"))
    nodes = nodes.select(F.lit(0).alias("node"), F.col("left").alias("own"))
    level = 1
    while level < shards:
        chance = f"(pmod(xxhash64({seed}, {level}, node, size(s.taken)), 1000003) + 0.5) / 1000003"
        drawn = hypergeometric(chance, "s.total", "x.draws", "s.room")
        nodes = nodes.withColumn("total", F.expr("aggregate(own, 0L, (n, x) -> n + x.draws)")).withColumn(
            "taken",
            F.expr(
                "aggregate(own, named_struct('total', total, 'room', total div 2, 'taken', cast(array() as array<bigint>)), "
                f"(s, x) -> transform(array({drawn}), n -> named_struct('total', s.total - x.draws, 'room', s.room - n, "
                "'taken', concat(s.taken, array(n))))[0], s -> s.taken)"
            ),
        )
        part = "zip_with(own, taken, (x, n) -> named_struct('name', x.name, 'source', x.source, 'draws', {}))"
        nodes = nodes.selectExpr(
            f"inline(array(struct(node * 2 as node, {part.format('n')} as own), "
            f"struct(node * 2 + 1 as node, {part.format('x.draws - n')} as own)))"
        )
        level *= 2
    ends = F.sum("draws").over(Window.partitionBy("source").orderBy("node"))
    counts = nodes.selectExpr("node", "inline(own)").select("source", "node", ends.alias("end"))
    return counts.groupBy("source").agg(F.array_sort(F.collect_list("end")).alias("bounds"))


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 1,
    whole_documents: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """(id, source, size, source_size, target, taken, draws) for each row of ``documents``.

    ``taken`` is the number of words the mix takes of a document, repeats counted, and
    ``draws`` lists its copies: shard, position within the shard, and words, counted from the
    beginning. Only one document of each source is cut, so that a source yields its target to
    the word. With ``whole_documents`` that document is taken whole or not at all, whichever
    comes nearer to the target. Equal input and seed give an equal mix. Null texts have no
    words, rows without a source form a source of their own, and each row is drawn by itself,
    even if its id repeats or is missing.

    The columns named in ``carried`` come along in a struct ``document``, so that copies can be
    made of each row without a join.
    """
    shards, count = LEAST_SHARDS, documents.count()
    while shards * SHARD_DOCUMENTS < count:
        shards *= 2
    # The text counts in the hash, so that rows without an id are spread over the blocks too.
    sized = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(source_column).alias("source"),
        count_words(F.col(text_column)).alias("size"),
        F.xxhash64(id_column, text_column, F.lit(seed)).alias("tag"),
        *([F.struct(*carried).alias("document")] if carried else []),
    ).withColumn("block", F.pmod("tag", F.lit(SHARD_BLOCKS * shards)))
    if not carried:  # whole documents are read twice rather than written again
        sized = stored(sized, "sizes")
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = mixing_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    targets = targets.withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).withColumn(
        "rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size")
    )
    order = Window.partitionBy("source").orderBy("block")
    placed = (
        blocks.withColumn("before", F.sum("words").over(order) - F.col("words"))
        .withColumn("place", F.row_number().over(order) - 1)
        .withColumnRenamed("source", "its_source")
        .join(targets, F.col("its_source").eqNullSafe(F.col("source")))
        .drop("its_source")
    )
    placed = stored(placed.withColumn("blocks", F.count("*").over(Window.partitionBy("source"))), "block-places")
    quotas = placed.groupBy("source").agg(
        (F.max(F.col("passes") * F.col("blocks")) + F.count_if(F.col("before") < F.col("rest"))).alias("draws")
    )
    bounds = split_quotas(quotas, shards, seed).withColumnRenamed("source", "of_source")
    plan = stored(
        placed.join(bounds, F.col("source").eqNullSafe(F.col("of_source"))).select(
            F.struct("source", "block").alias("key"),
            "source_size",
            "target",
            "passes",
            "rest",
            "before",
            F.expr("transform(sequence(0L, passes), p -> size(filter(bounds, b -> b <= p * blocks + place)))").alias("shards"),
        ),
        "mixing-plan",
    )
    # Structs are equal where both lack a source. The window needs no other exchange than the join.
    mixed = sized.withColumn("key", F.struct("source", "block")).join(plan, "key")
    within = Window.partitionBy("key").orderBy("tag", "id").rowsBetween(Window.unboundedPreceding, -1)
    mixed = mixed.withColumn("offset", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    room = F.greatest(F.lit(0), F.col("rest") - F.col("offset"))
    last = F.when(2 * room >= F.col("size"), F.col("size")).otherwise(0) if whole_documents else F.least("size", room)
    mixed = mixed.withColumn("last", last)
    draws = F.expr(
        "transform(sequence(0L, if(last > 0, passes, passes - 1), 1L), p -> named_struct("
        "'shard', shards[int(p)], "
        f"'position', xxhash64({seed}, tag, p), 'words', if(p < passes, size, last)))"
    )
    return mixed.select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + F.col("last")).alias("taken"),
        F.when((F.col("last") > 0) | (F.col("passes") > 0), draws).otherwise(F.array()).alias("draws"),
        *(["document"] if carried else []),
    )
