"""The analysis-ready order mart and its four exception reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.cells import composite_key
from tallyline.functions.parse import parse_double, parse_money
from tallyline.operators.cleaning import label_booleans, presence_flags
from tallyline.operators.lookups import bounded_broadcast, lookup
from tallyline.plans.places import standardize_places
from tallyline.schemas import MART_COLUMNS, PRESENCE_FLAGS

COUPON_COLUMNS = ("coupon_info", "coupon_type", "coupon_group", "voucher_type", "voucher_amount")
NO_SKU = "-"


def coupon_table(coupons: DataFrame) -> DataFrame:
    """Coupon lookup columns the mart uses, with the voucher amount as money."""
    return coupons.select("order_id", *COUPON_COLUMNS).withColumn(
        "voucher_amount", parse_money(F.col("voucher_amount"))
    )


def city_table(cities: DataFrame) -> DataFrame:
    """City lookup keyed by province || city, coordinates as doubles."""
    return cities.select(
        composite_key("province", "city").alias("_city_key"),
        "province_abbr",
        parse_double(F.col("latitude")).alias("latitude"),
        parse_double(F.col("longitude")).alias("longitude"),
    )


def product_table(products: DataFrame) -> DataFrame:
    """Product lookup keyed by item_id || sku_id, bundle size as a double.

    Pass-through columns other than the key parts and the SKU label are kept.
    """
    extra = [c for c in products.columns if c not in ("item_id", "sku_id", "item_sku", "product_group", "bundle_units")]
    return products.select(
        composite_key("item_id", "sku_id").alias("_product_key"),
        "product_group",
        parse_double(F.col("bundle_units")).alias("bundle_units"),
        *extra,
    )


def join_affiliate(lines: DataFrame, affiliate: DataFrame) -> DataFrame:
    """Current lines with net affiliate figures; unsettled lines keep nulls, not 0."""
    return lines.join(affiliate, on="sub_order_id", how="left")


def join_coupons(lines: DataFrame, coupons: DataFrame) -> DataFrame:
    """Order-level coupon data copied onto every line of the order.

    The coupon table grows with the orders, so it is broadcast only while its size check
    passes; beyond that both sides are shuffled on order_id.
    """
    return lookup(lines, coupon_table(coupons), "order_id")


def join_promoters(lines: DataFrame, promoters: DataFrame) -> DataFrame:
    """All roster attributes by exact nickname; a null nickname never matches."""
    return lookup(lines, promoters, "promoter")


def join_cities(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Province abbreviation and coordinates by corrected province || city."""
    keyed = lines.withColumn("_city_key", composite_key("province", "city"))
    return lookup(keyed, city_table(cities), "_city_key").drop("_city_key")


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Product group and bundle size by item_id || sku_id, a missing SKU spelled '-'."""
    keyed = lines.withColumn("sku_id", F.coalesce(F.col("sku_id"), F.lit(NO_SKU))).withColumn(
        "_product_key", composite_key("item_id", "sku_id")
    )
    return lookup(keyed, product_table(products), "_product_key").drop("_product_key")


def voucher_once_per_order(lines: DataFrame, extra_order=()) -> DataFrame:
    """Leaves voucher_amount on one row per order and nulls it on the others.

    The row kept is the line with the greatest ordered_at, then sub_order_id as text, and
    among its copies the greatest voucher amount. The voucher type stays on every row.
    """
    w = Window.partitionBy("order_id").orderBy(
        F.col("ordered_at").desc_nulls_last(),
        F.col("sub_order_id").desc_nulls_last(),
        F.col("voucher_amount").desc_nulls_last(),
        *extra_order,
    )
    return lines.withColumn(
        "voucher_amount", F.when(F.row_number().over(w) == 1, F.col("voucher_amount"))
    )


def promoter_roster(enriched: DataFrame) -> DataFrame:
    """Roster sheet: per promoter among settled lines, the greatest leader (null highest),
    then that leader's greatest net deal (null highest). Neither a total nor a maximum."""
    w = Window.partitionBy("promoter").orderBy(
        F.col("leader").desc_nulls_first(), F.col("net_deal").desc_nulls_first()
    )
    return (
        enriched.where(F.col("settled_at").isNotNull())
        .select("promoter", "leader", "net_deal")
        .withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .drop("_r")
    )


@dataclass
class MartResult:
    mart: DataFrame
    promoter_roster: DataFrame
    unmapped_coupons: DataFrame
    unmapped_places: DataFrame
    unmapped_products: DataFrame

    def reports(self) -> dict[str, DataFrame]:
        return {
            "promoter_roster": self.promoter_roster,
            "unmapped_coupons": self.unmapped_coupons,
            "unmapped_places": self.unmapped_places,
            "unmapped_products": self.unmapped_products,
        }


def enrich_lines(lines: DataFrame, affiliate: DataFrame, coupons: DataFrame, promoters: DataFrame) -> DataFrame:
    """Lines with affiliate, coupon and promoter data and the six presence flags (booleans)."""
    df = join_affiliate(lines, affiliate)
    df = join_coupons(df, coupons)
    df = join_promoters(df, promoters)
    return presence_flags(df, PRESENCE_FLAGS)


def finish_mart(
    enriched: DataFrame,
    cities: DataFrame,
    aliases: DataFrame,
    products: DataFrame,
    promoter_columns,
) -> MartResult:
    """The mart and its reports from labelled, enriched lines (``enrich_lines`` then
    ``label_booleans``): places corrected, cities and products attached, voucher once per
    order."""
    unmapped_coupons = enriched.where(F.col("coupon_group").isNull()).select("order_id", "ordered_at", "discount_detail")
    roster = promoter_roster(enriched)

    placed = join_cities(standardize_places(enriched, aliases), cities)
    full = join_products(placed, products)
    unmapped_places = full.where(F.col("province_abbr").isNull()).select("province", "city", "district", "order_id")
    unmapped_products = full.where(F.col("product_group").isNull()).select("item_id", "sku_id", "order_id")

    passthrough = [c for c in promoter_columns if c != "promoter"] + [
        c for c in products.columns if c not in ("item_id", "sku_id", "item_sku", "product_group", "bundle_units")
    ]
    columns = list(MART_COLUMNS) + [c for c in passthrough if c not in MART_COLUMNS]
    tie_break = [F.col(c).asc_nulls_last() for c in columns if c not in ("voucher_amount",)]
    mart = voucher_once_per_order(full, extra_order=tie_break).select(*columns)
    return MartResult(mart, roster, unmapped_coupons, unmapped_places, unmapped_products)


def order_mart(
    lines: DataFrame,
    affiliate: DataFrame,
    coupons: DataFrame,
    promoters: DataFrame,
    cities: DataFrame,
    aliases: DataFrame,
    products: DataFrame,
) -> MartResult:
    """The enriched order table, one row per current line per lookup match, and its reports.

    ``lines`` are current typed order lines, ``affiliate`` the net affiliate table, the rest
    lookup tables as read.
    """
    enriched = label_booleans(enrich_lines(lines, affiliate, coupons, promoters))
    return finish_mart(enriched, cities, aliases, products, promoters.columns)


def changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines of the mart ``after`` that ``before`` lacks or shows with another status, refund or
    commission. Copies of a line, which repeated lookup keys make, count once."""
    watched = ("line_status", "refund_amount", "net_commission")

    def lines(mart: DataFrame, prefix: str) -> DataFrame:
        return mart.groupBy(F.col("sub_order_id").alias(f"{prefix}_line")).agg(
            F.lit(True).alias(f"{prefix}_found"), *[F.max(c).alias(f"{prefix}_{c}") for c in watched]
        )

    both = lines(after, "new").join(lines(before, "old"), F.col("new_line").eqNullSafe(F.col("old_line")), "left")
    same = F.lit(True)
    for c in watched:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("old_found").isNull(), "new").when(~same, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        F.col("new_line").alias("sub_order_id"), "change", *[f"{side}_{c}" for c in watched for side in ("old", "new")]
    )
