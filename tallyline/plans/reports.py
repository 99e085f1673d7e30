"""Reports for the books, for dashboards and for early warnings."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.months import month_name
from tallyline.operators.versions import latest_per_key
from tallyline.plans.affiliate import join_refunds
from tallyline.plans.ingest import settlement_rank
from tallyline.plans.mart import join_products
from tallyline.plans.places import standardize_places
from tallyline.schemas import MONEY_TYPE, TOTAL_TYPE

MOVEMENTS = ("received", "refunded", "affiliate_cost", "clawed_back")
CUBE = ("month", "shop", "province", "product_group")
CUBE_TOTALS = {"lines": "bigint", "units": "decimal(29,0)", "paid_amount": TOTAL_TYPE, "refunded_amount": TOTAL_TYPE}


def _or_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0).cast(MONEY_TYPE))


def _movements(df: DataFrame, moved: dict[str, tuple[str, Column]]) -> DataFrame:
    """Sums per shop and month of each movement, given as its date and its amount."""
    entries = [F.struct(month_name(date).alias("month"), F.lit(name).alias("kind"), amount.alias("amount"))
               for name, (date, amount) in moved.items()]
    dated = df.select("shop", F.inline(F.array(*entries))).where(F.col("month").isNotNull())
    sums = {name: F.sum(F.when(F.col("kind") == name, F.col("amount"))) for name in moved}
    return dated.groupBy("shop", "month").agg(*[total.alias(name) for name, total in sums.items()])


def monthly_cash_flow(lines: DataFrame, settlements: DataFrame, refunds: DataFrame) -> DataFrame:
    """What buyers paid, what they got back and what affiliates cost, per shop and month.

    Every movement counts in the month of its own date, and one without a date isn't counted yet.
    ``balance`` adds up the shop's months so far. Affiliate fees belong to the settlement's shop.
    """
    rank = [*settlement_rank(), F.col("shop").desc_nulls_last()]
    settled = join_refunds(latest_per_key(settlements, ["sub_order_id"], rank), refunds)
    sales = _movements(
        lines, {"received": ("paid_at", _or_zero("amount_payable")), "refunded": ("refund_updated_at", _or_zero("refund_amount"))}
    )
    fees = _movements(
        settled,
        {
            "affiliate_cost": ("settled_at", _or_zero("commission") + _or_zero("service_fee")),
            "clawed_back": ("completed_at", _or_zero("refunded_commission") + _or_zero("refunded_fee")),
        },
    )
    both = sales.unionByName(fees, allowMissingColumns=True).groupBy("shop", "month")
    months = both.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL_TYPE).alias(name) for name in MOVEMENTS])
    net = F.col("received") - F.col("refunded") - F.col("affiliate_cost") + F.col("clawed_back")
    so_far = Window.partitionBy("shop").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    booked = months.withColumn("net", net.cast("decimal(38,2)"))
    return booked.withColumn("balance", F.sum("net").over(so_far).cast("decimal(38,2)"))


def cube_cells(lines: DataFrame, aliases: DataFrame, products: DataFrame) -> DataFrame:
    """Totals of paid lines per order, month, shop, province and product group.

    A line that matches several aliases or products counts once, with the greatest of each.
    """
    paid = lines.where(F.col("paid_at").isNotNull())
    matched = join_products(standardize_places(paid, aliases), products.select("item_id", "sku_id", "product_group", "bundle_units"))
    # The lines are still distributed by their ID, so this moves no rows unless a lookup was too large to broadcast.
    once = matched.groupBy("sub_order_id").agg(
        F.max("province").alias("province"),
        F.max("product_group").alias("product_group"),
        *[F.max(c).alias(c) for c in ("order_id", "shop", "ordered_at", "quantity", "amount_payable", "refund_amount")],
    )
    return once.groupBy("order_id", month_name("ordered_at").alias("month"), "shop", "province", "product_group").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("decimal(19,0)")).alias("units"),
        F.sum("amount_payable").alias("paid_amount"),
        F.sum("refund_amount").alias("refunded_amount"),
    )


def _at_every_level(df: DataFrame, *kept: str) -> DataFrame:
    """Each row once per subset of the cube's columns, the columns outside it null."""
    subsets = [subset for size in range(len(CUBE) + 1) for subset in combinations(CUBE, size)]
    levels = [
        F.struct(
            F.lit("+".join(subset)).alias("level"),
            *[(F.col(c) if c in subset else F.lit(None).cast("string")).alias(c) for c in CUBE],
        )
        for subset in subsets
    ]
    return df.select(*kept, F.inline(F.array(*levels)))


def sales_cube(cells: DataFrame) -> DataFrame:
    """Sales totals for every subset of month, shop, province and product group.

    ``cells`` are the stored rows of ``cube_cells``. Sums are taken from the cells' own totals.
    Orders can't be added up, so they are counted from the different cells of each order: those
    sit in one task, which finds an order's repeats at each level without another shuffle.
    """
    totals = [F.sum(name).alias(name) for name in CUBE_TOTALS]
    sums = _at_every_level(cells.groupBy(*CUBE).agg(*totals), *CUBE_TOTALS).groupBy("level", *CUBE).agg(*totals)
    orders = cells.where(F.col("order_id").isNotNull()).select("order_id", *CUBE).repartition("order_id")
    counts = _at_every_level(orders, "order_id").distinct().groupBy("level", *CUBE).agg(F.count(F.lit(1)).alias("orders"))
    both = sums.unionByName(counts, allowMissingColumns=True).groupBy("level", *CUBE)
    return both.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast(dtype).alias(name) for name, dtype in CUBE_TOTALS.items()],
    )


def refund_alerts(lines: DataFrame, min_refunds: int = 3, factor: int = 2) -> DataFrame:
    """Items and weeks, with an alert where the refunded share is more than ``factor`` times that of
    all earlier weeks.

    Weeks start on Monday and go by the date of payment. An item's first week never alerts, nor
    does one with fewer than ``min_refunds`` refunds.
    """
    paid = lines.where(F.col("paid_at").isNotNull() & F.col("item_id").isNotNull())
    day = F.to_date("paid_at")
    weeks = paid.groupBy("item_id", F.date_sub(day, F.weekday(day)).alias("week")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("refund_amount").alias("refunded")
    )
    before = Window.partitionBy("item_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    known = weeks.withColumns({f"earlier_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("lines", "refunded")})
    # Shares are compared crosswise, as whole numbers.
    exact = {c: F.col(c).cast("decimal(18,0)") for c in known.columns if c not in ("item_id", "week")}
    above = exact["refunded"] * exact["earlier_lines"] > exact["earlier_refunded"] * exact["lines"] * factor
    return known.withColumn("alert", (F.col("earlier_lines") > 0) & (F.col("refunded") >= min_refunds) & above)
