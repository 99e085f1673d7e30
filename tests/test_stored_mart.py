"""The stored exports and the stored mart against results computed anew from all files."""

from collections import Counter

from pyspark.sql import functions as F

from tallyline.jobs import mart as jobs
from tallyline.plans.ingest import ingest_orders, ingest_refunds, ingest_settlements
from tallyline.plans.periods import file_period
from tallyline.session import run_dir


def rows(df, columns=None):
    return Counter(map(tuple, df.select(columns or df.columns).collect()))


def test_every_row_of_every_file_is_accounted_for(spark, sf0001):
    store, exports = jobs._export_store(spark, sf0001, run_dir(spark, "test-loads"))
    rules = {
        "orders": lambda raw: ingest_orders(raw, store.root, store.year),
        "settlements": lambda raw: ingest_settlements(raw, store.root),
        "refunds": lambda raw: ingest_refunds(raw, store.root),
    }
    store.load({name: table.where(file_period() < "10") for name, table in exports.items()})
    store.load(exports)
    for name, table in exports.items():
        files = store.files().where(F.col("table_name") == name)
        total = files.selectExpr(*[f"sum({c})" for c in ("rows_read", "dropped + rejected + outranked + appended", "appended", "rejected")]).first()
        assert total[0] == total[1] == table.count() and total[2] == store.table(name).count()
        assert files.count() == table.select("source_dir", "source_file").distinct().count()
        for run, part in ((1, file_period() < "10"), (2, file_period() >= "10")):
            alone = rules[name](table.where(part))
            assert rows(store.table(name, run), alone.rows.columns) == rows(alone.rows)
            rejected = files.where(F.col("run") == run).agg(F.coalesce(F.sum("rejected"), F.lit(0))).first()[0]
            assert rejected == alone.quarantine.count()
    before = [store.table(name).count() for name in exports]
    store.load(exports)
    assert [store.table(name).count() for name in exports] == before
    assert store.files().where("run = 3").count() == 0
