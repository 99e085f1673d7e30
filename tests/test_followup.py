"""Open lines, commissions, products and repeated loads, on rows made up for these tests and
against plain recounts of the tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyline.jobs import common, loading, sales
from tallyline.plans import affiliate, mart, products

SNAPSHOT = (
    "sub_order_id string, order_id string, downloaded_at timestamp_ntz, source_dir string, source_file string, "
    "source_row bigint, _cells_1 bigint, _cells_2 bigint, shop string, item_id string, line_status string, "
    "paid_at timestamp_ntz, shipped_at timestamp_ntz, closed_at timestamp_ntz, amount_payable decimal(19,2)"
)
SETTLEMENT = (
    "sub_order_id string, settled_at timestamp_ntz, promoter string, leader string, plan string, shop string, "
    "deal_amount decimal(19,2), commission decimal(19,2), service_fee decimal(19,2)"
)
PAID = dt.datetime(2025, 1, 1)


def snapshot(line, order, seen, shipped=None, amount="1.00", shop="s"):
    name = f"f{seen}"
    return (line, order, seen, "d", name, 0, hash(name), 1, shop, "i", "x", PAID, shipped, None, amount and D(amount))


def settlement(line, day, commission, fee="0.00", shop="s", month=1):
    return (line, dt.datetime(2025, month, day), "p", "l", "n", shop, D("9.00"), commission and D(commission), fee and D(fee))


def test_backlog_equals_a_recount_per_month(spark, sf0001):
    columns = ["shop", "paid_at", "shipped_at", "closed_at", "amount_payable"]
    rows = [r for r in common.order_snapshots(spark, sf0001, columns).collect() if r.downloaded_at]
    rows.sort(key=lambda r: (r.order_id or "", r.downloaded_at, r.source_file, r.source_row))
    want = Counter()
    months = sorted({(r.downloaded_at.year, r.downloaded_at.month) for r in rows})
    for month in [(y, m) for y in range(2024, 2027) for m in range(1, 13) if months[0] <= (y, m) <= months[-1]]:
        current = {r.sub_order_id: r for r in rows if (r.downloaded_at.year, r.downloaded_at.month) <= month}
        for r in current.values():
            if r.paid_at and not r.shipped_at and not r.closed_at:
                want["%04d-%02d" % month, r.shop] += 1
    assert {(r.month, r.shop): r.open_lines for r in sales.month_end_backlog(spark, sf0001).collect()} == dict(want)


def test_revisions_list_changed_commissions_only(spark):
    rows = [settlement("a", 1, "1.00"), settlement("a", 2, "1.00"), settlement("a", 3, "0.50"), settlement("a", 3, "0.40"),
            settlement("b", 1, None), settlement("b", 2, "0.00"), settlement("b", 3, "0.00", fee="0.10"),
            settlement(None, 1, "1.00"), settlement(None, 2, "2.00")]
    got = affiliate.commission_revisions(spark.createDataFrame(rows, SETTLEMENT)).collect()
    assert {(r.sub_order_id, r.settled_at.day, r.previous_settled_at.day, r.old_commission, r.new_commission) for r in got} == {
        ("a", 3, 2, D("1.00"), D("0.50")), ("b", 3, 2, D("0.00"), D("0.00")),
    }


def test_claw_back_counts_in_the_month_of_its_settlement(spark):
    rows = [settlement("a", 31, "1.00", shop="s"), settlement("a", 31, "1.00", shop="t"), settlement("b", 1, "2.00", month=2, shop=None)]
    refunds = spark.createDataFrame(
        [("a", dt.datetime(2025, 6, 1), D("0.00"), D("1.50"), None)],
        "sub_order_id string, completed_at timestamp_ntz, refunded_deal decimal(19,2), refunded_commission decimal(19,2), refunded_fee decimal(19,2)",
    )
    got = affiliate.shop_monthly_commission(spark.createDataFrame(rows, SETTLEMENT), refunds).collect()
    assert {(r.shop, r.month, r.lines, r.clawed_back, r.net_commission) for r in got} == {
        ("t", "2025-01", 1, D("1.50"), D("-0.50")), (None, "2025-02", 1, D("0.00"), D("2.00")),
    }


def test_margin_uses_the_greatest_readable_cost(spark):
    lines = spark.createDataFrame(
        [("a", "i", None, 2, D("10.00"), D("1.00"), PAID), ("b", "i", "-", 1, D("5.00"), None, PAID),
         ("c", "i", "-", 1, D("5.00"), None, None), ("d", None, "k", 1, None, None, PAID)],
        "sub_order_id string, item_id string, sku_id string, quantity bigint, amount_payable decimal(19,2), refund_amount decimal(19,2), paid_at timestamp_ntz",
    )
    fees = spark.createDataFrame([("a", D("0.50"), D("0.25"))], "sub_order_id string, net_commission decimal(19,2), net_service_fee decimal(19,2)")
    costs = spark.createDataFrame([("i", "-", "1"), ("i", "-", "2.00"), ("i", "-", "9 yuan")], "item_id string, sku_id string, cost_price string")
    got = {r.item_id: (r.lines, r.units, r.revenue, r.cost, r.margin) for r in products.product_margin(lines, fees, costs).collect()}
    assert got == {"i": (2, 3, D("15.00"), D("6.00"), D("7.25")), None: (1, 1, D("0.00"), None, None)}


def test_pairs_of_items_equal_a_recount(spark, sf0001):
    baskets = defaultdict(set)
    for r in common.current_lines(spark, sf0001).select("order_id", "item_id").collect():
        if r.item_id is not None:
            baskets[r.order_id].add(r.item_id)
    single = Counter(item for items in baskets.values() for item in items)
    both = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    got = {(r.item_a, r.item_b): (r.orders_both, r.lift) for r in sales.items_bought_together(spark, sf0001).collect()}
    assert got == {(a, b): (n, pytest.approx(n * len(baskets) / single[a] / single[b])) for (a, b), n in both.items()}


def test_forecast_beats_last_week_on_later_orders(spark, sf001):
    lines = common.stored(common.current_lines(spark, sf001).select("item_id", "sku_id", "ordered_at", "quantity"), "lines")
    cut = dt.date(2025, 9, 1)
    past, later = lines.where(F.col("ordered_at") < F.lit(str(cut))), lines.where(F.col("ordered_at") >= F.lit(str(cut)))

    def units(df):
        totals = Counter()
        for r in df.where("item_id IS NOT NULL").collect():
            totals[r.item_id, r.sku_id or "-"] += r.quantity
        return totals

    sold = units(later.where(F.col("ordered_at") < F.lit(str(cut + dt.timedelta(days=28)))))
    last = units(past.where(F.col("ordered_at") >= F.lit(str(cut - dt.timedelta(days=7)))))
    expected = Counter()
    for r in products.forecast_demand(past).collect():
        expected[r.item_id, r.sku_id] += r.expected_units
    known = list(expected)
    assert sum((expected[k] - sold[k]) ** 2 for k in known) < sum((4 * last[k] - sold[k]) ** 2 for k in known)


def test_changed_lines_compare_with_nulls_and_count_copies_once(spark):
    schema = "sub_order_id string, line_status string, refund_amount decimal(19,2), net_commission decimal(19,2)"
    before = [("same", "x", None, None), ("refunded", "x", None, D("1.00")), (None, "x", None, None)]
    after = [before[0], before[0], ("refunded", "x", D("2.00"), D("1.00")), (None, "y", None, None), ("new", None, None, None)]
    got = mart.changed_lines(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert sorted((str(r.sub_order_id), r.change) for r in got) == [("None", "changed"), ("new", "new"), ("refunded", "changed")]


def test_each_period_is_appended_to_the_stored_tables(spark, sf0001):
    got = loading.load_exports_by_period(spark, sf0001).orderBy("table_name", "period").collect()
    raw = {"orders": "order_exports", "settlements": "settlement_exports", "refunds": "dispute_exports"}
    for table, source in raw.items():
        runs = [r for r in got if r.table_name == table]
        assert sum(r.rows_read for r in runs) == spark.read.parquet(f"{sf0001}/{source}.parquet").count()
        assert [r.table_rows for r in runs] == [sum(x.appended for x in runs[: i + 1]) for i in range(len(runs))]
        assert all(r.current_lines <= r.table_rows for r in runs)
    last = max((r for r in got if r.table_name == "orders"), key=lambda r: r.period)
    assert last.current_lines == common.current_lines(spark, sf0001).count()
