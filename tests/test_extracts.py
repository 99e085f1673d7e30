"""Contexts, coarsened places and alerts on rows made up for these tests."""

import datetime as dt

from tallyline.plans import extracts, reports

SNAPSHOT = (
    "sub_order_id string, order_id string, downloaded_at timestamp_ntz, source_dir string, source_file string, "
    "source_row bigint, _cells_1 bigint, _cells_2 bigint, line_status string, paid_at timestamp_ntz, "
    "shipped_at timestamp_ntz, closed_at timestamp_ntz"
)


def day(number, hour=0):
    return dt.datetime(2025, 1, number, hour)


def snapshot(order, seen, status, paid=None, shipped=None):
    return ("a", order, seen, "d", f"f{status}", 0, hash(status), 0, status, paid, shipped, None)


def test_context_knows_only_what_was_downloaded_by_then(spark):
    rows = [
        snapshot("1", day(2), "paid", paid=day(1, 12)),
        snapshot("2", day(4), "sent", paid=day(1, 12), shipped=day(3)),
        # The smaller order ID never becomes current, though it was downloaded last.
        snapshot("1", day(6), "old", paid=day(1, 12)),
        snapshot("9", None, "undated"),
    ]
    asked = [
        (1, "a", "2025-01-01 00:00:00"), (2, "a", "2025-01-02 00:00:00"), (3, "a", "2025-01-02 00:00:00"),
        (4, "a", "2025-01-07 00:00:00"), (5, "a", "soon"), (6, None, "2025-01-07 00:00:00"), (7, "b", None),
    ]
    contacts = spark.createDataFrame(asked, "contact_id bigint, sub_order_id string, contacted_at string")
    got = extracts.contact_context(contacts, spark.createDataFrame(rows, SNAPSHOT)).collect()
    assert {r.contact_id: (r.line_status, r.hours_waiting, r.earlier_contacts) for r in got} == {
        1: (None, None, 0), 2: ("paid", 12, 1), 3: ("paid", 12, 1), 4: ("sent", None, 3),
        5: (None, None, 0), 6: (None, None, 0), 7: (None, None, 0),
    }


def test_hours_are_rounded_down_before_the_payment_too(spark):
    contacts = spark.createDataFrame([(1, "a", "2025-01-03 11:30:00")], "contact_id bigint, sub_order_id string, contacted_at string")
    rows = spark.createDataFrame([snapshot("1", day(2), "paid", paid=day(3, 12))], SNAPSHOT)
    assert extracts.contact_context(contacts, rows).first().hours_waiting == -1


def test_places_lose_parts_until_enough_orders_share_them(spark):
    places = [("p", "c", "d1")] * 2 + [("p", "c", "d2")] + [("p", "c", None)] + [("p", "x", None)] + [("q", None, "z")]
    rows = [(*place, str(i)) for i, place in enumerate(places)] + [("p", "c", "d2", "2")]
    orders = spark.createDataFrame(rows, "province string, city string, district string, order_id string")
    orders = orders.selectExpr("struct(province, city, district) AS place", "order_id")
    got = {tuple(r.place): tuple(r.shown) for r in extracts.shown_places(orders.distinct(), 2).collect()}
    assert got == {
        ("p", "c", "d1"): ("p", "c", "d1"),
        # Together with the line that never had a district.
        ("p", "c", "d2"): ("p", "c", None),
        ("p", "c", None): ("p", "c", None),
        ("p", "x", None): (None, None, None),
        ("q", None, "z"): (None, None, None),
    }


def test_alert_needs_more_than_twice_the_earlier_share(spark):
    weeks = [(6, 10, 1), (13, 10, 2), (20, 8, 3), (27, 4, 2)]
    rows = [("i", day(d), "0.00" if n < refunds else None) for d, lines, refunds in weeks for n in range(lines)]
    lines = spark.createDataFrame(rows, "item_id string, paid_at timestamp_ntz, refund_amount string")
    got = reports.refund_alerts(lines).orderBy("week").collect()
    assert [(r.week.day, r.earlier_lines, r.earlier_refunded, r.alert) for r in got] == [
        (6, 0, 0, False), (13, 10, 1, False), (20, 20, 3, True), (27, 28, 6, False),
    ]
