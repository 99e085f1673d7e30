"""Jobs exposing single cleaning and typing steps over the raw export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.cells import composite_key as concat_key
from tallyline.functions.cells import strip_tabs as strip_tab_chars
from tallyline.functions.parse import parse_count, parse_money, parse_time
from tallyline.functions.paths import download_time as download_time_of
from tallyline.functions.paths import shop_from_dir
from tallyline.jobs import common as C
from tallyline.operators import cleaning
from tallyline.operators.typing import cell_failures
from tallyline.plans import ingest
from tallyline.schemas import (
    DISPUTE_DATA_COLUMNS,
    FETCH_FAILED_MARKER,
    LINEAGE,
    NULL_TOKENS,
    ORDER_COUNT_COLUMNS,
    ORDER_DATA_COLUMNS,
    ORDER_MONEY_COLUMNS,
    ORDER_TIME_COLUMNS,
    SETTLEMENT_DATA_COLUMNS,
)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = C.raw_orders(spark, tables_dir)
    return ingest._conform(raw, ORDER_DATA_COLUMNS).select(*ORDER_DATA_COLUMNS, *LINEAGE)


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order exports with every null spelling turned into a real null."""
    return cleaning.null_tokens(_orders(spark, tables_dir), ORDER_DATA_COLUMNS)


def _ids_present(df: DataFrame) -> DataFrame:
    return cleaning.null_tokens(df, ORDER_DATA_COLUMNS).where(
        F.col("order_id").isNotNull() & F.col("sub_order_id").isNotNull()
    )


def sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows with both IDs, with null spellings and the fetch-failed marker cleared."""
    df = _orders(spark, tables_dir).where(
        ~F.col("order_id").isin(*NULL_TOKENS) & ~F.col("sub_order_id").isin(*NULL_TOKENS)
    )
    return cleaning.null_tokens(df, ORDER_DATA_COLUMNS, tokens=(*NULL_TOKENS, FETCH_FAILED_MARKER))


def sentinel_forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows with both IDs where each marker cell takes the previous row's value in the
    same column and file."""
    df = _ids_present(_orders(spark, tables_dir))
    return cleaning.sentinel_forward_fill(df, ORDER_DATA_COLUMNS)


def require_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage of the export rows that carry every value their dataset requires."""
    parts = []
    for dataset, table, cols, required in (
        ("orders", C.raw_orders, ORDER_DATA_COLUMNS, ["order_id", "sub_order_id"]),
        ("settlements", C.raw_settlements, SETTLEMENT_DATA_COLUMNS, ["settled_at", "promoter"]),
        ("disputes", C.raw_disputes, DISPUTE_DATA_COLUMNS, ["completed_at"]),
    ):
        df = cleaning.null_tokens(table(spark, tables_dir).select(*required, *LINEAGE), required)
        parts.append(cleaning.require_values(df, required).select(F.lit(dataset).alias("dataset"), *LINEAGE))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage of order rows with at least one data cell that is not a null spelling."""
    df = cleaning.null_tokens(_orders(spark, tables_dir), ORDER_DATA_COLUMNS)
    return cleaning.drop_blank_rows(df, ORDER_DATA_COLUMNS).select(*LINEAGE)


def distinct_within_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage of order rows that are not repeats of an earlier row of the same file."""
    return cleaning.distinct_within_file(_orders(spark, tables_dir), ORDER_DATA_COLUMNS).select(*LINEAGE)


def strip_tabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affiliate order and line IDs with every tab removed."""
    out = None
    for dataset, table in (("settlements", C.raw_settlements), ("disputes", C.raw_disputes)):
        df = table(spark, tables_dir).select(
            F.lit(dataset).alias("dataset"), *LINEAGE,
            strip_tab_chars("order_id").alias("order_id"), strip_tab_chars("sub_order_id").alias("sub_order_id"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenated place, city and product keys of every order row."""
    df = cleaning.null_tokens(
        _orders(spark, tables_dir).select("province", "district", "city", "item_id", "sku_id", *LINEAGE),
        ["province", "district", "city", "item_id", "sku_id"],
    )
    return df.select(
        *LINEAGE,
        concat_key("province", "district").alias("place_key"),
        concat_key("province", "city").alias("city_key"),
        concat_key("item_id", F.coalesce(F.col("sku_id"), F.lit("-"))).alias("product_key"),
    )


def clean_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell of the listed export files, raw and cleaned."""
    files = C.lookup_table(spark, tables_dir, "export_files").where(F.col("header").isNotNull())
    cells = files.select("file_path", F.posexplode("header").alias("position", "raw"))
    return cells.select(
        "file_path", F.col("position").cast("bigint").alias("position"), "raw",
        cleaning.clean_header_name(F.col("raw")).alias("clean"),
    )


def shop_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop of every export folder: the second folder name below the export root."""
    dirs = None
    for table in (C.raw_orders, C.raw_settlements, C.raw_disputes):
        d = table(spark, tables_dir).select("source_dir")
        dirs = d if dirs is None else dirs.unionByName(d)
    return dirs.distinct().select("source_dir", shop_from_dir(F.col("source_dir"), C.EXPORT_ROOT).alias("shop"))


def download_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download time of every order file, read from its name with the year given."""
    files = C.raw_orders(spark, tables_dir).select("source_file").distinct()
    return files.select("source_file", download_time_of(F.col("source_file"), C.DOWNLOAD_YEAR).alias("downloaded_at"))


def _tokens_nulled(spark, tables_dir, columns):
    return cleaning.null_tokens(_orders(spark, tables_dir).select(*columns, *LINEAGE), columns)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six order time columns parsed, with the number of cells that failed."""
    df = _tokens_nulled(spark, tables_dir, ORDER_TIME_COLUMNS)
    typed = {c: parse_time(F.col(c)) for c in ORDER_TIME_COLUMNS}
    invalid = sum(
        (F.when(F.col(c).isNotNull() & typed[c].isNull(), 1).otherwise(0) for c in ORDER_TIME_COLUMNS), F.lit(0)
    )
    return df.select(*LINEAGE, *[typed[c].alias(c) for c in ORDER_TIME_COLUMNS], invalid.cast("bigint").alias("invalid"))


def cast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and instalments as integers, with how many are missing or not integer text."""
    df = _tokens_nulled(spark, tables_dir, ORDER_COUNT_COLUMNS)
    typed = {c: parse_count(F.col(c)) for c in ORDER_COUNT_COLUMNS}
    invalid = sum((F.when(typed[c].isNull(), 1).otherwise(0) for c in ORDER_COUNT_COLUMNS), F.lit(0))
    return df.select(*LINEAGE, *[typed[c].alias(c) for c in ORDER_COUNT_COLUMNS], invalid.cast("bigint").alias("invalid"))


def cast_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 stored money columns as two-place decimals, with the number of invalid cells."""
    df = _tokens_nulled(spark, tables_dir, ORDER_MONEY_COLUMNS)
    typed = {c: parse_money(F.col(c)) for c in ORDER_MONEY_COLUMNS}
    invalid = sum(
        (F.when(F.col(c).isNotNull() & typed[c].isNull(), 1).otherwise(0) for c in ORDER_MONEY_COLUMNS), F.lit(0)
    )
    return df.select(*LINEAGE, *[typed[c].alias(c) for c in ORDER_MONEY_COLUMNS], invalid.cast("bigint").alias("invalid"))


def validate_order_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed order cell that fails its type, kept apart for fixing at the source.

    The failing rows are quarantined (lineage and reason) under the shared folder; the
    returned table lists one row per failing cell.
    """
    from tallyline.session import run_dir
    from tallyline.sinks.tables import write_quarantine

    rows = ingest.derive_file_columns(ingest.clean_order_rows(C.raw_orders(spark, tables_dir)), C.EXPORT_ROOT, C.DOWNLOAD_YEAR)
    failures = cell_failures(rows, ingest.ORDER_TYPES, list(LINEAGE))
    out = run_dir(spark, "order-validation")
    failures.write.mode("overwrite").parquet(f"{out}/failures")
    stored = spark.read.parquet(f"{out}/failures")
    quarantined = stored.groupBy(*LINEAGE).agg(
        F.concat_ws("; ", F.sort_array(F.collect_list(F.concat_ws(": ", "reason", "column_name")))).alias("reject_reason")
    )
    write_quarantine(quarantined, f"{out}/quarantine")
    return stored.select(*LINEAGE, "column_name", "value", "reason")


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type and filled count of every column of the typed order table, with the row
    count: one aggregation pass, then unpivoted."""
    from tallyline.plans.quality import profile_columns as profile

    return profile(C.current_lines(spark, tables_dir))
