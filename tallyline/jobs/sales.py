"""Sales analytics over current order lines: totals, funnels, rates and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.jobs import common as C
from tallyline.plans import extracts, followup, listings, places, reports
from tallyline.plans import mart as mart_plan
from tallyline.plans import products as product_plan
from tallyline.schemas import TOTAL_TYPE


def _sum_money(expr) -> F.Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast(TOTAL_TYPE)


def shop_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and order date: orders, lines, paid lines, paid and refunded amounts."""
    lines = C.current_lines(spark, tables_dir)
    paid = F.col("paid_at").isNotNull()
    return lines.groupBy("shop", F.to_date("ordered_at").alias("order_date")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(paid, 1)).alias("paid_lines"),
        _sum_money(F.when(paid, F.col("amount_payable"))).alias("paid_amount"),
        _sum_money(F.col("refund_amount")).alias("refunded_amount"),
    )


def province_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corrected province and month: lines, paid and refunded amounts."""
    lines = C.current_lines(spark, tables_dir)
    placed = places.standardize_places(lines, C.lookup_table(spark, tables_dir, "place_aliases"))
    return placed.groupBy("province", F.date_format("ordered_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_money(F.when(F.col("paid_at").isNotNull(), F.col("amount_payable"))).alias("paid_amount"),
        _sum_money(F.col("refund_amount")).alias("refunded_amount"),
    )


def refund_rate_by_product_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines refunded per product group; unmapped lines form the null group."""
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "item_id", "sku_id", "refund_amount")
    joined = mart_plan.join_products(lines, C.lookup_table(spark, tables_dir, "product_lookup"))
    refunded = F.count(F.when(F.col("refund_amount").isNotNull(), 1))
    return joined.groupBy("product_group").agg(
        F.count(F.lit(1)).alias("lines"),
        refunded.alias("refunded_lines"),
        (refunded / F.count(F.lit(1))).cast("double").alias("refund_rate"),
    )


def _vouchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = C.current_lines(spark, tables_dir).select("order_id", "sub_order_id", "ordered_at")
    joined = mart_plan.join_coupons(lines, C.lookup_table(spark, tables_dir, "coupon_lookup"))
    return mart_plan.voucher_once_per_order(joined)


def voucher_spend_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher spend per voucher type, each order's voucher counted once."""
    v = _vouchers(spark, tables_dir).where(F.col("voucher_amount").isNotNull())
    return v.groupBy("voucher_type").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("voucher_amount").cast(TOTAL_TYPE).alias("voucher_total")
    )


def coupon_group_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders and paid amount per coupon group and type."""
    lines = C.current_lines(spark, tables_dir).select("order_id", "sub_order_id", "paid_at", "amount_payable")
    joined = mart_plan.join_coupons(lines, C.lookup_table(spark, tables_dir, "coupon_lookup"))
    return joined.groupBy("coupon_group", "coupon_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        _sum_money(F.when(F.col("paid_at").isNotNull(), F.col("amount_payable"))).alias("paid_amount"),
    )


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and month: lines paid, shipped, closed and refunded."""
    lines = C.current_lines(spark, tables_dir)
    return lines.groupBy("shop", F.date_format("ordered_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("paid_at").alias("paid"),
        F.count("shipped_at").alias("shipped"),
        F.count("closed_at").alias("closed"),
        F.count("refund_amount").alias("refunded"),
    )


def approx_distinct_items_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct items sold per shop (HyperLogLog++, about 1% relative error):
    a fixed-size sketch per shop, merged map-side."""
    lines = C.current_lines(spark, tables_dir)
    return lines.groupBy("shop").agg(F.approx_count_distinct("item_id", rsd=0.01).cast("double").alias("items_estimate"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: paid lines and estimated 50th, 90th and 99th percentile of the paid amount,
    from a bounded-size quantile sketch per shop."""
    lines = C.current_lines(spark, tables_dir).where(
        F.col("paid_at").isNotNull() & F.col("amount_payable").isNotNull()
    )
    q = F.percentile_approx(F.col("amount_payable").cast("double"), [0.5, 0.9, 0.99], 20000)
    return lines.groupBy("shop").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "shop", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 items with the most current lines, heavy hitters first.

    Per-item counts are combined map-side (a hot item costs one partial count per task) and
    the top 20 are taken per partition before the final merge, so the estimate is in fact
    exact.
    """
    lines = C.current_lines(spark, tables_dir).where(F.col("item_id").isNotNull())
    counts = lines.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("lines_estimate"))
    return counts.orderBy(F.col("lines_estimate").desc(), F.col("item_id").asc()).limit(20)


def stale_open_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines paid but neither shipped nor closed that no download has shown for 30 days."""
    columns = ["shop", "item_id", "line_status", "paid_at", "shipped_at", "closed_at", "amount_payable"]
    return followup.stale_open_lines(C.order_snapshots(spark, tables_dir, columns))


def month_end_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid lines still unshipped at each month end, per shop."""
    columns = ["shop", "paid_at", "shipped_at", "closed_at", "amount_payable"]
    return followup.month_end_backlog(C.order_snapshots(spark, tables_dir, columns))


def product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each product earns after refunds, affiliate commission and purchase cost."""
    products = C.lookup_table(spark, tables_dir, "product_lookup")
    return product_plan.product_margin(C.current_lines(spark, tables_dir), C.affiliate(spark, tables_dir), products)


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that buyers order together, for bundles and cross-selling."""
    baskets = C.stored(product_plan.order_baskets(C.current_lines(spark, tables_dir)), "baskets")
    return product_plan.items_bought_together(baskets)


def forecast_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each item and SKU expected in the next four weeks, with the product's group."""
    lines = C.current_lines(spark, tables_dir).select("item_id", "sku_id", "ordered_at", "quantity")
    expected = product_plan.forecast_demand(C.stored(lines, "ordered-units"))
    products = C.lookup_table(spark, tables_dir, "product_lookup")
    groups = products.groupBy("item_id", "sku_id").agg(F.max("product_group").alias("product_group"))
    return expected.join(groups, ["item_id", "sku_id"], "left")


def monthly_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, refunds and affiliate costs per shop and month, with a running balance."""
    lines = C.current_lines(spark, tables_dir)
    return reports.monthly_cash_flow(lines, C.settlements(spark, tables_dir), C.refunds(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totals at every level of month, shop, province and product group, for dashboards."""
    aliases, products = (C.lookup_table(spark, tables_dir, name) for name in ("place_aliases", "product_lookup"))
    cells = reports.cube_cells(C.current_lines(spark, tables_dir), aliases, products)
    return reports.sales_cube(C.stored(cells, "cube-cells"))


def refund_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose refunds rise well above their usual share, week by week."""
    return reports.refund_alerts(C.current_lines(spark, tables_dir))


def contact_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about the order line when a buyer asked, without hindsight."""
    columns = ["line_status", "paid_at", "shipped_at", "closed_at"]
    snapshots = C.order_snapshots(spark, tables_dir, columns)
    return extracts.contact_context(C.lookup_table(spark, tables_dir, "service_contacts"), snapshots)


def anonymous_order_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines for outside analysts, with rare places coarsened."""
    columns = [*extracts.PLACE, "order_id", "ordered_at", "item_id", "quantity", "amount_payable", "refund_amount"]
    lines = C.current_lines(spark, tables_dir).select(*columns)
    return extracts.anonymous_order_extract(C.stored(lines, "placed-lines"))


def relisted_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items listed under several IDs with nearly the same title, and what each group brought."""
    columns = ["item_id", "item_title", "ordered_at", "sub_order_id", "paid_at", "amount_payable"]
    items = listings.item_titles(C.current_lines(spark, tables_dir).select(*columns))
    return listings.relisted_items(C.stored(items, "item-titles"))
