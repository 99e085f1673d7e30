"""Change history of order lines across downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.versions import latest_per_key

TRACKED = ("order_id", "line_status", "paid_at", "shipped_at", "closed_at", "refund_status", "refund_amount")


def order_line_history(snapshots: DataFrame, tracked=TRACKED) -> DataFrame:
    """One row per version of each line: the tracked columns and the interval
    [valid_from, valid_to) in download time, valid_to null for the current version.

    Per line and download time only the last snapshot counts (greatest order ID, file,
    row); a version starts where the tracked columns differ from the previous snapshot.
    Windows are partitioned by line, so a line's history stays in one task but no line holds
    more than its own downloads.
    """
    per_download = latest_per_key(
        snapshots,
        ["sub_order_id", "downloaded_at"],
        [F.col(c).desc_nulls_last() for c in ("order_id", "source_file", "source_row")],
    )
    by_time = Window.partitionBy("sub_order_id").orderBy("downloaded_at")
    state = F.struct(*[F.col(c) for c in tracked])
    marked = per_download.select("sub_order_id", "downloaded_at", *tracked).withColumn(
        "_changed", ~state.eqNullSafe(F.lag(state).over(by_time))
    )
    versions = marked.where(F.col("_changed"))
    return versions.select(
        "sub_order_id",
        F.col("downloaded_at").alias("valid_from"),
        F.lead("downloaded_at").over(by_time).alias("valid_to"),
        *tracked,
    )
