"""Conforming typed tables to their storage types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType

TEXT_LIMIT = 512


def storage_types(df: DataFrame, text_limit: int = TEXT_LIMIT) -> tuple[DataFrame, DataFrame]:
    """Returns (conformed rows, rejected rows).

    Text stays text of at most ``text_limit`` characters, money stays decimal(19,2), counts
    (bigint) become decimal(19,0), times are unchanged. A row with a longer text is never
    truncated: it goes to the rejects with the names of the offending columns.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    too_long = [F.when(F.char_length(F.col(c)) > text_limit, F.lit(c)) for c in text_cols]
    flagged = df.withColumn("_too_long", F.concat_ws(",", *too_long)) if too_long else df.withColumn("_too_long", F.lit(""))
    casts = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, LongType):
            casts[f.name] = F.col(f.name).cast(DecimalType(19, 0))
        elif isinstance(f.dataType, DecimalType):
            casts[f.name] = F.col(f.name).cast(DecimalType(19, 2))
    good = flagged.where(F.col("_too_long") == "").drop("_too_long").withColumns(casts)
    bad = flagged.where(F.col("_too_long") != "").withColumnRenamed("_too_long", "column_name")
    return good, bad
