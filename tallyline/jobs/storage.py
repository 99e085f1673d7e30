"""Jobs that store typed tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs import common as C
from tallyline.operators.storage import storage_types as conform
from tallyline.plans.history import order_line_history as history
from tallyline.session import run_dir
from tallyline.sinks.tables import append_table as append

MART_SOURCE_COLUMNS = (
    "order_id", "sub_order_id", "line_status", "ordered_at", "paid_at", "shipped_at", "closed_at", "province",
    "city", "district", "item_id", "sku_id", "quantity", "list_price", "purchase_price", "amount_payable",
    "shipping_fee", "amount_received", "refund_requested_at", "refund_updated_at", "refund_amount",
    "refund_reason", "discount_detail", "buyer_reviewed", "downloaded_at",
)


def storage_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed order table conformed to its storage types; over-long text rows are
    written to a rejects table with the column name instead of being truncated."""
    good, bad = conform(C.current_lines(spark, tables_dir))
    out = run_dir(spark, "storage-types")
    bad.select("sub_order_id", "column_name").write.mode("overwrite").parquet(f"{out}/rejects")
    return good


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the conformed order table twice to a new stored table and reads it back:
    every row twice, nothing merged."""
    good, _ = conform(C.current_lines(spark, tables_dir))
    target = f"{run_dir(spark, 'append')}/order_info"
    good.write.mode("overwrite").parquet(f"{target}-batch")
    batch = spark.read.parquet(f"{target}-batch")
    append(batch, target)
    append(batch, target)
    return spark.read.parquet(target)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the typed order table, then reads back the 25 columns the mart needs."""
    target = f"{run_dir(spark, 'scan')}/order_info"
    append(C.current_lines(spark, tables_dir), target)
    return spark.read.parquet(target).select(*MART_SOURCE_COLUMNS)


def order_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order line with its validity interval in download time."""
    return history(C.typed_snapshots(spark, tables_dir))
