"""Items listed twice, against a comparison of all titles. Titles are made up for these tests."""

import random
from decimal import Decimal

from tallyline.plans import listings


def pairs_of(title):
    return {title[i : i + 2] for i in range(len(title or "") - 1)}


def brute_force_groups(titles):
    group = {item: item for item in titles}

    def root(item):
        return item if group[item] == item else root(group[item])

    for a in titles:
        for b in titles:
            x, y = pairs_of(titles[a]), pairs_of(titles[b])
            if x and y and 10 * len(x & y) >= 9 * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {item: root(item) for item in titles}


def test_groups_equal_a_comparison_of_all_titles(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnop茶杯𝒳é "
    titles = {"none": None, "empty": "", "short": "x", "same a": "茶𝒳", "same b": "茶𝒳"}
    for size in (3, 9, 10, 11, 19, 20, 21, 40, 80, 200):
        for _ in range(4):
            title = "".join(rng.choices(letters, k=size))
            for copy in range(5):
                titles[f"i{len(titles)}"] = title
                at = rng.randrange(size)
                title = title[:at] + rng.choice(letters) + title[at + copy % 2 :]
    rows = [(item, title, i, f"s{i}", None if i % 3 else 1, Decimal(i)) for i, (item, title) in enumerate(titles.items())]
    schema = "item_id string, item_title string, ordered_at int, sub_order_id string, paid_at int, amount_payable decimal(19,2)"
    items = listings.item_titles(spark.createDataFrame(rows, schema)).cache()
    assert {r.item_id: set(r.pairs) for r in items.collect()} == {item: pairs_of(title) for item, title in titles.items()}
    got = listings.relisted_items(items).collect()
    want = brute_force_groups(titles)
    assert {r.item_id: r.group_id for r in got} == want
    assert len(set(want.values())) < len(titles) - 40
    paid = {item: 0 if i % 3 else i for i, item in enumerate(titles)}
    for r in got:
        members = [item for item in titles if want[item] == r.group_id]
        assert (r.group_items, r.group_paid_amount) == (len(members), sum(paid[item] for item in members))


def test_newest_title_counts_and_no_rows_give_no_items(spark):
    schema = "item_id string, item_title string, ordered_at int, sub_order_id string, paid_at int, amount_payable decimal(19,2)"
    rows = [("a", "old", 1, "9", None, None), ("a", "new", 2, "1", None, None), ("a", "undated", None, "99", None, None)]
    lines = spark.createDataFrame([*rows, (None, "x", 1, "1", None, None)], schema)
    assert [(r.item_id, r.item_title) for r in listings.item_titles(lines).collect()] == [("a", "new")]
    assert listings.relisted_items(listings.item_titles(lines.limit(0))).collect() == []
