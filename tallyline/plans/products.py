"""What products earn, which items sell together, and how much will be ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.cells import composite_key
from tallyline.functions.parse import parse_money
from tallyline.plans.mart import NO_SKU
from tallyline.schemas import TOTAL_TYPE


def _total(column: str, dtype: str = TOTAL_TYPE):
    return F.coalesce(F.sum(column), F.lit(0)).cast(dtype)


def product_margin(lines: DataFrame, affiliate: DataFrame, products: DataFrame) -> DataFrame:
    """Per item and SKU: revenue of paid lines less refunds, affiliate commission and cost.

    ``lines`` are current order lines, ``affiliate`` the net affiliate table. A product listed
    several times costs its greatest price; one without a readable price has no margin.
    """
    paid = lines.where(F.col("paid_at").isNotNull()).select(
        "sub_order_id",
        "item_id",
        F.coalesce("sku_id", F.lit(NO_SKU)).alias("sku_id"),
        F.col("quantity").cast("decimal(19,0)").alias("quantity"),
        "amount_payable",
        "refund_amount",
    )
    fees = affiliate.select("sub_order_id", (F.col("net_commission") + F.col("net_service_fee")).alias("fees"))
    sums = paid.join(fees, "sub_order_id", "left").groupBy("item_id", "sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _total("quantity", "decimal(29,0)").alias("units"),
        _total("amount_payable").alias("revenue"),
        _total("refund_amount").alias("refunded"),
        _total("fees").alias("commission"),
    )
    prices = products.select(
        composite_key("item_id", "sku_id").alias("_product"), parse_money("cost_price").alias("_price")
    )
    costs = prices.groupBy("_product").agg(F.max("_price").alias("unit_cost"))
    priced = sums.withColumn("_product", composite_key("item_id", "sku_id")).join(costs, "_product", "left")
    priced = priced.withColumn("cost", (F.col("units") * F.col("unit_cost")).cast("decimal(38,2)"))
    margin = F.col("revenue") - F.col("refunded") - F.col("commission") - F.col("cost")
    return priced.select(*sums.columns, "unit_cost", "cost", margin.cast("decimal(38,2)").alias("margin"))


def order_baskets(lines: DataFrame) -> DataFrame:
    """The different items of each order."""
    return lines.where(F.col("item_id").isNotNull()).select("order_id", "item_id").distinct()


def items_bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of items that share an order, and how much more often than by chance.

    ``baskets`` are the stored rows of ``order_baskets``; they are read several times. Orders
    of one item only count towards the totals.
    """
    n_baskets = baskets.select("order_id").distinct().count()
    totals = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    a = baskets.select(F.col("order_id").alias("_order_a"), F.col("item_id").alias("item_a"))
    b = baskets.select(F.col("order_id").alias("_order_b"), F.col("item_id").alias("item_b"))
    same_order = F.col("_order_a").eqNullSafe(F.col("_order_b")) & (F.col("item_a") < F.col("item_b"))
    pairs = a.join(b, same_order).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both"))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("item_id").alias(f"item_{side}"), F.col("n").alias(f"orders_{side}")), f"item_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_both").cast("double") * n_baskets / by_chance
    return pairs.select("item_a", "item_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def forecast_demand(lines: DataFrame, weeks: int = 4, half_life: float = 4.0, prior_weeks: float = 2.0) -> DataFrame:
    """Units of each item and SKU expected in each of the coming ``weeks`` weeks.

    The level is a mean of the product's past weeks, in which a week counts half as much as one
    ``half_life`` weeks later. Weeks without orders since the product's first one count as 0.
    A young product is drawn to the mean of all products, which weighs as much as
    ``prior_weeks`` new weeks. The last week is the one up to the newest order, so no week is cut short.
    """
    sold = lines.where(F.col("ordered_at").isNotNull() & F.col("item_id").isNotNull()).select(
        "item_id",
        F.coalesce("sku_id", F.lit(NO_SKU)).alias("sku_id"),
        F.to_date("ordered_at").alias("day"),
        F.col("quantity").cast("double").alias("units"),
    )
    newest = F.lit(sold.agg(F.max("day")).first()[0]).cast("date")
    decay = 0.5 ** (1 / half_life)
    age = F.floor(F.datediff(newest, "day") / 7)
    products = sold.withColumn("_age", age).groupBy("item_id", "sku_id").agg(
        F.sum(F.col("units") * F.pow(F.lit(decay), F.col("_age"))).alias("_units"), F.max("_age").alias("_oldest")
    )
    # The weights of all weeks from the first order to the newest, a geometric series.
    products = products.withColumn("_weeks", (1 - F.pow(F.lit(decay), F.col("_oldest") + 1)) / (1 - decay))
    mean = products.agg(F.sum("_units") / F.sum("_weeks")).first()[0]
    level = (F.col("_units") + F.lit(mean) * prior_weeks) / (F.col("_weeks") + prior_weeks)
    return products.select(
        "item_id", "sku_id", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"), level.alias("expected_units")
    ).select("item_id", "sku_id", F.date_add(newest, F.col("week") * 7 - 6).alias("week_start"), "expected_units")
