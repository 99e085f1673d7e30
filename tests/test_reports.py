"""Reports and estimates checked against brute-force versions on the tables or small rows."""

import datetime
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyline.jobs import affiliate, common, sales, storage
from tallyline.plans.stats import nearest_rank_percentiles


def test_nearest_rank_percentiles_match_brute_force(spark):
    import random

    random.seed(5)
    data = [("a" if i % 3 else None, float(random.randint(0, 1000))) for i in range(700)] + [("b", 4.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in {d[0] for d in data}:
        vals = sorted(v for k, v in data if k == g)
        pick = lambda p: vals[max(1, math.ceil(p * len(vals))) - 1]
        assert got[g] == (len(vals), pick(0.5), pick(0.9))


def test_approximate_reports_within_bounds(spark, sf001):
    lines = common.current_lines(spark, sf001).toPandas()
    est = {r.shop: r.items_estimate for r in sales.approx_distinct_items_per_shop(spark, sf001).collect()}
    for shop, g in lines.groupby(lines["shop"].fillna("\0")):
        exact = g["item_id"].dropna().nunique()
        key = None if shop == "\0" else shop
        assert abs(est[key] - exact) <= 0.05 * exact
    paid = lines[lines["paid_at"].notna() & lines["amount_payable"].notna()]
    q = {r.shop: r for r in sales.approx_amount_quantiles(spark, sf001).collect()}
    for shop, g in paid.groupby("shop"):
        vals = sorted(float(v) for v in g["amount_payable"])
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = vals[max(1, math.ceil(p * len(vals))) - 1]
            assert abs(getattr(q[shop], name) - exact) <= 0.05 * abs(exact) + 1e-9
    top = sales.approx_top_items(spark, sf001).collect()
    counts = Counter(lines["item_id"].dropna())
    assert len(top) == 20 and top[0].item_id == counts.most_common(1)[0][0]
    for r in top:
        assert abs(r.lines_estimate - counts[r.item_id]) <= 0.01 * counts[r.item_id]


def test_order_line_history_matches_pandas(spark, sf0001):
    snaps = common.typed_snapshots(spark, sf0001).toPandas()
    got = {(r.sub_order_id, r.valid_from): r for r in storage.order_line_history(spark, sf0001).collect()}
    tracked = ["order_id", "line_status", "paid_at", "shipped_at", "closed_at", "refund_status", "refund_amount"]
    snaps = snaps.sort_values(["sub_order_id", "downloaded_at", "order_id", "source_file", "source_row"])
    last = snaps.groupby(["sub_order_id", "downloaded_at"], dropna=False).tail(1)
    want = {}
    for sub, g in last.groupby("sub_order_id", dropna=False):
        prev, versions = None, []
        for _, row in g.iterrows():
            state = tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in row[tracked])
            if state != prev:
                versions.append(row)
            prev = state
        for i, row in enumerate(versions):
            want[(row["sub_order_id"], row["downloaded_at"].to_pydatetime())] = (
                versions[i + 1]["downloaded_at"].to_pydatetime() if i + 1 < len(versions) else None
            )
    assert {k: v.valid_to for k, v in got.items()} == want


def test_settlement_lag_percentiles_exact(spark, sf001):
    got = {r.shop: r for r in affiliate.settlement_lag_stats(spark, sf001).collect()}
    from tallyline.plans.affiliate import latest_settlements

    kept = latest_settlements(common.settlements(spark, sf001)).where("received_at is not null").toPandas()
    for shop, g in kept.groupby("shop"):
        lags = sorted((g["settled_at"] - g["received_at"]).dt.total_seconds() / 86400.0)
        pick = lambda p: lags[max(1, math.ceil(p * len(lags))) - 1]
        assert got[shop].lines == len(lags)
        assert got[shop].median_lag == pytest.approx(pick(0.5)) and got[shop].p90_lag == pytest.approx(pick(0.9))


def test_profile_counts(spark, sf0001):
    prof = {r.column_name: r for r in storage_profile(spark, sf0001)}
    lines = common.current_lines(spark, sf0001)
    assert prof["sub_order_id"].row_count == lines.count()
    assert prof["paid_at"].non_null == lines.where("paid_at is not null").count()
    assert prof["quantity"].data_type == "bigint" and prof["price"].data_type == "decimal(19,2)"


def storage_profile(spark, tables):
    from tallyline.jobs.cleaning import profile_columns

    return profile_columns(spark, tables).collect()
