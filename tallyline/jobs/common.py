"""Table loading shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyline.plans import affiliate as aff
from tallyline.plans import ingest
from tallyline.schemas import LINEAGE
from tallyline.session import run_dir
from tallyline.sources.tables import read_table, spread

# Folder the exports were downloaded into; the shop is the second folder below it.
EXPORT_ROOT = "/data/seller/raw"
# Order file names carry no year; the exports in these tables were downloaded in 2025.
DOWNLOAD_YEAR = 2025


def _of_files(rows: DataFrame, files: Column | None) -> DataFrame:
    """The rows whose file meets the condition ``files``; all rows without one."""
    return rows if files is None else rows.where(files)


def raw_orders(spark: SparkSession, tables_dir: str, files: Column | None = None) -> DataFrame:
    return spread(_of_files(read_table(spark, tables_dir, "order_exports"), files))


def raw_settlements(spark: SparkSession, tables_dir: str, files: Column | None = None) -> DataFrame:
    return spread(_of_files(read_table(spark, tables_dir, "settlement_exports"), files))


def raw_disputes(spark: SparkSession, tables_dir: str, files: Column | None = None) -> DataFrame:
    return spread(_of_files(read_table(spark, tables_dir, "dispute_exports"), files))


def current_lines(spark: SparkSession, tables_dir: str, files: Column | None = None) -> DataFrame:
    """Current typed order lines (one per line ID)."""
    return ingest.ingest_orders(raw_orders(spark, tables_dir, files), EXPORT_ROOT, DOWNLOAD_YEAR).rows


def typed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept, typed order snapshot before choosing the current one."""
    return ingest.typed_order_rows(raw_orders(spark, tables_dir), EXPORT_ROOT, DOWNLOAD_YEAR).rows


def order_snapshots(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every snapshot that may become current, stored once for several passes.

    The columns that rank snapshots and tell repeats apart come with them.
    """
    rows = ingest.ranked_order_rows(raw_orders(spark, tables_dir), EXPORT_ROOT, DOWNLOAD_YEAR)
    ranking = ["sub_order_id", "order_id", "downloaded_at", *LINEAGE, "_cells_1", "_cells_2"]
    return stored(rows.select(*ranking, *columns), "order-snapshots")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that later passes don't plan it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def settlements(spark: SparkSession, tables_dir: str, files: Column | None = None) -> DataFrame:
    return ingest.ingest_settlements(raw_settlements(spark, tables_dir, files), EXPORT_ROOT).rows


def refunds(spark: SparkSession, tables_dir: str, files: Column | None = None) -> DataFrame:
    return ingest.ingest_refunds(raw_disputes(spark, tables_dir, files), EXPORT_ROOT).rows


def affiliate(spark: SparkSession, tables_dir: str, files: Column | None = None) -> DataFrame:
    return aff.net_affiliate(settlements(spark, tables_dir, files), refunds(spark, tables_dir, files))


def lookup_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
