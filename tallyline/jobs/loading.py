"""Loading the order and affiliate exports run by run into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.jobs import common as C
from tallyline.plans import ingest
from tallyline.plans.periods import PeriodLoads
from tallyline.session import run_dir


def load_exports_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the order, settlement and dispute exports month by month into three stored tables,
    and reports what each run added."""
    out = run_dir(spark, "period-loads")
    datasets = {
        "orders": ("order_exports", lambda raw: ingest.ingest_orders(raw, C.EXPORT_ROOT, C.DOWNLOAD_YEAR)),
        "settlements": ("settlement_exports", lambda raw: ingest.ingest_settlements(raw, C.EXPORT_ROOT)),
        "refunds": ("dispute_exports", lambda raw: ingest.ingest_refunds(raw, C.EXPORT_ROOT)),
    }
    loads = {
        name: PeriodLoads(C.lookup_table(spark, tables_dir, table), rules, f"{out}/staging/{name}", f"{out}/{name}")
        for name, (table, rules) in datasets.items()
    }
    for period in sorted(set().union(*(load.periods for load in loads.values()))):
        for load in loads.values():
            if period in load.periods:
                load.run(period)
    reports = [load.report().withColumn("table_name", F.lit(name)) for name, load in loads.items()]
    columns = ["period", "table_name", "files", "rows_read", "rejected", "appended", "table_rows", "current_lines"]
    return reports[0].unionByName(reports[1]).unionByName(reports[2]).select(columns)
