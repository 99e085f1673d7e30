"""Loading exports period by period into stored tables that keep the rows of every run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.plans.ingest import Ingested
from tallyline.sinks.tables import append_table, write_quarantine

RUN = "load_period"


def file_period() -> Column:
    """The period in a row's file name: up to two characters after the first underscore."""
    return F.expr("CASE WHEN instr(source_file, '_') > 0 THEN substr(source_file, instr(source_file, '_') + 1, 2) ELSE '' END")


class PeriodLoads:
    """Loads of one dataset into a stored table, one run per period.

    The raw rows are split by period once, in ``staging``, so that each run reads its own only.
    The table at ``target`` is created by the first run and appended to by later ones, and
    every row says which run brought it. Rejected rows are kept beside it with their file and
    reason.
    """

    def __init__(self, raw: DataFrame, ingest: Callable[[DataFrame], Ingested], staging: str, target: str):
        self.spark, self.ingest, self.target = raw.sparkSession, ingest, target
        # A letter in front keeps an empty period apart from a missing one, and numbers text.
        raw.withColumn("_period", F.concat(F.lit("p"), file_period())).write.partitionBy("_period").parquet(staging)
        self.raw = self.spark.read.parquet(staging)
        self.files = self.raw.groupBy(F.substring("_period", 2, 2).alias("period")).agg(
            F.count_distinct("source_dir", "source_file").alias("files"), F.count(F.lit(1)).alias("rows_read")
        )
        self.periods = {row.period for row in self.files.select("period").collect()}

    def run(self, period: str) -> None:
        """Applies the ingest rules to the files of one period and appends the results."""
        result = self.ingest(self.raw.where(F.col("_period") == f"p{period}").drop("_period"))
        write_quarantine(result.quarantine.withColumn(RUN, F.lit(period)), f"{self.target}-rejected")
        append_table(result.rows.withColumn(RUN, F.lit(period)), self.target)

    def report(self) -> DataFrame:
        """Per run: files and rows read, rows rejected and appended, and what the table held after it."""
        if not self.periods:
            empty = ("rejected", "appended", "table_rows", "current_lines")
            return self.files.withColumns({name: F.lit(0).cast("bigint") for name in empty})
        table = self.spark.read.parquet(self.target)
        rejected = self.spark.read.parquet(f"{self.target}-rejected")

        def per_run(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy(F.col(RUN).alias("period")).agg(F.count(F.lit(1)).alias(name))

        first_seen = table.groupBy("sub_order_id").agg(F.min(RUN).alias(RUN))
        counts = self.files
        for part in (per_run(rejected, "rejected"), per_run(table, "appended"), per_run(first_seen, "new_lines")):
            counts = counts.join(part, "period", "left")
        so_far = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return counts.fillna(0).select(
            "period", "files", "rows_read", "rejected", "appended",
            F.sum("appended").over(so_far).alias("table_rows"), F.sum("new_lines").over(so_far).alias("current_lines"),
        )
