"""Prepares the documents table for training: from raw texts to token ids.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and returns what is
left; all but the last return the columns of the documents table. ``run`` stores the result of
each stage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.exact_duplicates import add_to_index, open_index
from tallyline.llm.jobs import TOXIC_FROM, held_out, piece_model_path
from tallyline.llm.near_duplicates import near_duplicate_groups
from tallyline.llm.pieces import decode_ids, encode_texts
from tallyline.llm.source_mix import mix_sources
from tallyline.llm.storage import stored
from tallyline.llm.toxicity import fit_toxicity, score_toxicity
from tallyline.session import run_dir
from tallyline.sources.tables import read_table


def _free_name(docs: DataFrame, name: str) -> str:
    """A name like ``name`` that no column of ``docs`` has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, as ids may repeat or be missing, and its column."""
    row = _free_name(docs, "row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def _first_of_each(numbered: DataFrame, row: str, groups: DataFrame, *order: Column) -> DataFrame:
    """One row for each group of ``groups`` (row, group): the first by ``order``, then by id."""
    place = F.struct(*order, F.col("doc_id").isNull().alias("unnamed"), "doc_id", row).alias("place")
    first = numbered.select(row, place).join(groups, row).groupBy("group").agg(F.min("place").alias("place"))
    return numbered.join(first.select(f"place.{row}"), row, "left_semi").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the classifier calls toxic."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out())
    score = _free_name(docs, "toxicity")
    return score_toxicity(docs, model, score_column=score).where(F.col(score) < TOXIC_FROM).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group with equal texts: the longest, then the smallest id."""
    index = open_index(spark, run_dir(spark, "digest-index"))
    numbered, row = _numbered(docs)
    groups = add_to_index(numbered, index, id_column=row).select(row, F.col("keep_id").alias("group"))
    return _first_of_each(numbered, row, groups, -F.coalesce(F.char_length("text"), F.lit(0)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies; a text without words has no copies."""
    numbered, row = _numbered(docs)
    groups = near_duplicate_groups(numbered, id_column=row).select(row, F.col("component_id").alias("group"))
    return _first_of_each(numbered, row, groups)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source to its weight: a document comes as often as it was drawn.

    Copies are whole documents. Each output file holds parts of some shards, shuffled within
    the shard; as positions are random, so are the parts.
    """
    mixed = mix_sources(docs, whole_documents=True, carried=docs.columns)
    copies = mixed.select("document", F.explode("draws").alias("draw"))
    part = F.shiftright("draw.position", 60)
    return copies.repartition("draw.shard", part).sortWithinPartitions("draw.shard", "draw.position").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to.

    The ids are stored in between, so that no task needs two Python workers at a time.
    """
    encoded = stored(encode_texts(docs.select("doc_id", "source", "text"), piece_model_path()).drop("text"), "token-ids")
    return decode_ids(encoded, piece_model_path(), text_column="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
