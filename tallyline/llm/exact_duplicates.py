"""Exact duplicates, found with a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch is summed up by digest, compared
with the index in a sort-merge anti-join, and its new digests are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.storage import stored
from tallyline.sinks.tables import path_exists

WHITE_SPACE = " \t\n\v\f\r"


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Name of the table over the digest index in the folder ``path``, new or filled before.

    An index keeps the number of buckets that it was made with, noted in ``<path>-buckets``;
    ``buckets`` only counts for a new one.
    """
    noted = f"{path.rstrip('/')}-buckets"
    if path_exists(spark, noted):
        buckets = spark.read.parquet(noted).first()["buckets"]
    else:
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(noted)
    name = f"digest_index_{uuid.uuid4().hex[:12]}"
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    return name


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def add_to_index(
    documents: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text", batch_name: str | None = None
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for each row; appends new texts to ``index``.

    Texts are equal when they differ in white space only. Of equal texts the one with the most
    code points stays, then the smallest id; a row without an id only stays where no other
    has as many. Texts that an earlier batch brought are dropped in favour of ``keep_id`` from
    then. ``group_size`` counts the equal texts of this batch. Rows that repeat both id and
    text are one document and get one verdict.

    A batch with a ``batch_name`` may be added again, after a job that died, and gets the same
    verdicts: texts that it brought itself still count as new.
    """
    spark = documents.sparkSession
    digests = stored(
        documents.select(
            F.col(id_column).cast("long").alias("id"),
            F.coalesce(F.char_length(text_column), F.lit(0)).alias("length"),
            text_digest(F.col(text_column)).alias("digest"),
        ),
        "digests",
    )
    batch = stored(
        digests.groupBy("digest").agg(
            F.min(F.struct((-F.col("length")).alias("shortness"), F.col("id").isNull().alias("unnamed"), "id")).alias("best"),
            F.count("*").alias("group_size"),
        ),
        "batch-digests",
    ).select("digest", F.col("best.id").alias("keep_id"), "group_size")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    label = batch_name or uuid.uuid4().hex
    held = spark.table(index).hint("merge")
    known = held.where(F.col("batch") != label).drop("batch") if batch_name else held.drop("batch")
    new = stored(batch.join(known, "digest", "left_anti").withColumn("new", F.lit(True)), "new-digests")
    old = stored(batch.drop("keep_id").join(known, "digest").withColumn("new", F.lit(False)), "known-digests")
    missing = new.join(held.where(F.col("batch") == label), "digest", "left_anti") if batch_name else new
    missing.select("digest", "keep_id", F.lit(label)).repartition(buckets, "digest").write.insertInto(index)
    verdicts = new.unionByName(old)
    return digests.join(verdicts, "digest").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("new") & F.col("keep_id").eqNullSafe(F.col("id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
