"""Operators on small tables built by the tests, including odd rows."""

import decimal

from pyspark.sql import functions as F

from tallyline.functions.cells import composite_key
from tallyline.jobs import mart
from tallyline.operators.cleaning import (
    distinct_within_file,
    drop_blank_rows,
    fill_defaults,
    label_booleans,
    presence_flags,
    sentinel_forward_fill,
)
from tallyline.operators.lookups import lookup, override_from_lookup
from tallyline.operators.versions import latest_per_key, row_ordinal
from tallyline.plans.affiliate import net_amounts
from tallyline.plans.mart import promoter_roster, voucher_once_per_order
from tallyline.plans.places import resolve_alias_chains, standardize_places

MARK = "获取失败"


def test_distinct_within_file_keeps_copies_in_other_files(spark):
    rows = [("d", "f1", 0, "x", None), ("d", "f1", 1, "x", None), ("d", "f2", 0, "x", None), ("d", "f1", 2, "y", "1")]
    df = spark.createDataFrame(rows, "source_dir string, source_file string, source_row bigint, a string, b string")
    got = sorted((r.source_file, r.source_row) for r in distinct_within_file(df, ["a", "b"]).collect())
    assert got == [("f1", 0), ("f1", 2), ("f2", 0)]


def test_distinct_within_file_holds_no_table_of_whole_rows_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", None, "d", "f", 1), ("a", None, "d", "f", 0), ("a", "", "d", "f", 2)], "a string, b string, source_dir string, source_file string, source_row long")
    found = distinct_within_file(df, ["a", "b"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted((r.source_row, r.b) for r in found.collect()) == [(0, None), (2, "")]


def test_drop_blank_rows_ignores_lineage(spark):
    df = spark.createDataFrame([("f", None, None), ("f", "1", None)], "source_file string, a string, b string")
    assert drop_blank_rows(df, ["a", "b"]).count() == 1


def test_forward_fill_within_file_even_null(spark):
    rows = [("d", "f", 0, "x"), ("d", "f", 1, MARK), ("d", "f", 2, None), ("d", "f", 3, MARK), ("d", "g", 0, MARK)]
    df = spark.createDataFrame(rows, "source_dir string, source_file string, source_row bigint, a string")
    for chunk in (100_000, 1):
        got = {(r.source_file, r.source_row): r.a for r in sentinel_forward_fill(df, ["a"], chunk_rows=chunk).collect()}
        assert got == {("f", 0): "x", ("f", 1): "x", ("f", 2): None, ("f", 3): None, ("g", 0): None}


def test_forward_fill_carries_across_chunks(spark):
    rows = [("d", "f", 0, "x"), ("d", "f", 1, MARK), ("d", "f", 2, MARK), ("d", "f", 3, "y"), ("d", "f", 4, MARK)]
    df = spark.createDataFrame(rows, "source_dir string, source_file string, source_row bigint, a string")
    got = [r.a for r in sentinel_forward_fill(df, ["a"], chunk_rows=2).orderBy("source_row").collect()]
    assert got == ["x", "x", "x", "y", "y"]


def test_latest_per_key_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect())
    assert got == [("", 2), ("a", 3)]


def test_row_ordinal_is_gapless_and_ordered(spark):
    import random

    random.seed(3)
    data = [(random.randint(0, 50), f"id{i}") for i in range(500)] + [(None, "z")]
    df = spark.createDataFrame(data, "k int, id string")
    out = row_ordinal(df, [F.col("k").asc_nulls_last(), F.col("id").asc()], "ordinal", num_partitions=7).collect()
    ordered = sorted(out, key=lambda r: r.ordinal)
    assert [r.ordinal for r in ordered] == list(range(len(data)))
    expect = sorted(data, key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1]))
    assert [(r.k, r.id) for r in ordered] == expect


def test_labels_touch_booleans_only(spark):
    df = spark.createDataFrame([(decimal.Decimal("0.00"), 1), (None, 0)], "refund_amount decimal(19,2), quantity bigint")
    flagged = label_booleans(presence_flags(df, [("is_refunded", "refund_amount")]))
    assert [(r.is_refunded, r.quantity) for r in flagged.collect()] == [("是", 1), ("否", 0)]


def test_fill_defaults_ignores_absent_columns(spark):
    df = spark.createDataFrame([(None, None)], "commission decimal(19,2), sku_id string")
    out = fill_defaults(df, {"commission": 0, "sku_id": "-", "absent": 1}).collect()[0]
    assert out.commission == decimal.Decimal("0.00") and out.sku_id == "-"


def test_net_amounts_may_be_negative(spark):
    schema = ", ".join(f"{c} decimal(19,2)" for c in ("deal_amount", "commission", "service_fee", "refunded_deal", "refunded_commission", "refunded_fee"))
    df = spark.createDataFrame([(None, decimal.Decimal(10), None, None, decimal.Decimal(12), None)], schema)
    assert net_amounts(df).collect()[0].net_commission == decimal.Decimal("-2.00")


def test_lookup_null_keys_match_only_when_asked(spark):
    left = spark.createDataFrame([("1", None), ("2", "p")], "id string, promoter string")
    right = spark.createDataFrame([(None, "x"), ("p", "y")], "promoter string, tier string")
    plain = {r.id: r.tier for r in lookup(left, right, "promoter").collect()}
    nulls = {r.id: r.tier for r in lookup(left, right, "promoter", match_nulls=True).collect()}
    assert plain == {"1": None, "2": "y"} and nulls == {"1": "x", "2": "y"}


def _aliases(spark, rows):
    return spark.createDataFrame(rows, "alias_key string, province string, provincial_city string, to_province string, to_city string")


def test_override_replaces_both_even_with_null_city(spark):
    lines = spark.createDataFrame([("a", "P", "C", "D1"), ("b", "P", "C", "D2"), ("c", "P", "C", "D3")],
                                  "sub_order_id string, province string, city string, district string")
    aliases = _aliases(spark, [("PD1", "P", "x", "Q", None), ("PD2", "P", "x", None, "Z"), ("PD3", "P", "x", "R", "S"), ("PD3", "P", "x", "T", "U")])
    got = sorted((r.sub_order_id, r.province, r.city) for r in override_from_lookup(lines, aliases, composite_key("province", "district")).collect())
    assert got == [("a", "Q", None), ("b", "P", "C"), ("c", "R", "S"), ("c", "T", "U")]


def test_two_passes_exactly(spark):
    lines = spark.createDataFrame([("a", "P", "C", "D")], "sub_order_id string, province string, city string, district string")
    aliases = _aliases(spark, [("PD", "P", "x", "P", "C1"), ("PC1", "P", "x", "P", "C2"), ("PC2", "P", "x", "P", "C3")])
    assert [(r.province, r.city) for r in standardize_places(lines, aliases).collect()] == [("P", "C2")]
    chains = resolve_alias_chains(lines, aliases).collect()
    assert [(r.province, r.city, r.steps) for r in chains] == [("P", "C3", 2)]


def test_alias_chain_stops_at_cycle(spark):
    lines = spark.createDataFrame([("a", "P", "A", "D"), ("b", None, "A", "D")], "sub_order_id string, province string, city string, district string")
    aliases = _aliases(spark, [("PA", "P", "x", "P", "B"), ("PB", "P", "x", "P", "A")])
    got = {r.sub_order_id: (r.province, r.city, r.steps) for r in resolve_alias_chains(lines, aliases).collect()}
    assert got == {"a": ("P", "B", 1), "b": (None, "A", 0)}


def test_voucher_on_text_greatest_line(spark):
    rows = [("o", "9", "2025-01-01 00:00:00", "V", "5"), ("o", "10", "2025-01-01 00:00:00", "V", "5")]
    df = spark.createDataFrame(rows, "order_id string, sub_order_id string, ordered_at string, voucher_type string, voucher_amount string")
    df = df.withColumn("voucher_amount", F.col("voucher_amount").cast("decimal(19,2)"))
    got = {r.sub_order_id: (r.voucher_type, r.voucher_amount) for r in voucher_once_per_order(df).collect()}
    assert got == {"9": ("V", decimal.Decimal("5.00")), "10": ("V", None)}


def test_roster_is_greatest_leader_then_its_greatest_deal(spark):
    rows = [("p", "L1", 900), ("p", "L2", 5), ("p", "L2", 7)]
    schema = "promoter string, leader string, net_deal int"
    df = spark.createDataFrame(rows, schema).withColumn("settled_at", F.lit("x"))
    assert [(r.leader, r.net_deal) for r in promoter_roster(df).collect()] == [("L2", 7)]
    df2 = df.unionByName(spark.createDataFrame([("p", None, 1)], schema).withColumn("settled_at", F.lit("x")))
    assert [(r.leader, r.net_deal) for r in promoter_roster(df2).collect()] == [(None, 1)]


def test_alias_chains_read_the_exports_once(spark, sf0001):
    places = mart.resolve_place_alias_chains(spark, sf0001)
    assert places.count() and not any("order_exports" in path for path in places.inputFiles())
