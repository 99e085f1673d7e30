"""Affiliate netting: latest settlement per line against its latest commission claw-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.months import month_name
from tallyline.operators.versions import latest_per_key
from tallyline.plans.ingest import settlement_rank
from tallyline.schemas import TOTAL_TYPE

REFUND_AMOUNTS = ("refunded_deal", "refunded_commission", "refunded_fee")
NET_COLUMNS = (
    "sub_order_id", "promoter", "leader", "plan", "settled_at", "net_deal", "net_commission", "net_service_fee",
)


def latest_settlements(settlements: DataFrame) -> DataFrame:
    """One settlement per line: the greatest settlement time, ties broken by the figures."""
    return latest_per_key(settlements, ["sub_order_id"], settlement_rank())


def join_refunds(latest: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each latest settlement with its line's latest claw-back (left join on the line ID).

    Both sides come out of a ranking partitioned by the line ID, so the join reuses that
    partitioning instead of shuffling again. Claw-backs without a settlement disappear.
    """
    right = refunds.select("sub_order_id", "completed_at", *REFUND_AMOUNTS)
    return latest.join(right, on="sub_order_id", how="left")


def net_amounts(df: DataFrame) -> DataFrame:
    """Net deal, commission and service fee after claw-backs, nulls counted as 0.

    Exact decimal subtraction; results may be negative.
    """
    def diff(a: str, b: str):
        zero = F.lit(0).cast("decimal(19,2)")
        return (F.coalesce(F.col(a), zero) - F.coalesce(F.col(b), zero)).cast("decimal(19,2)")

    return df.withColumns(
        {
            "net_deal": diff("deal_amount", "refunded_deal"),
            "net_commission": diff("commission", "refunded_commission"),
            "net_service_fee": diff("service_fee", "refunded_fee"),
        }
    )


def net_affiliate(settlements: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per settled line: promoter, leader, plan, settlement time and the three net amounts.

    ``settlements`` are typed settlement rows (all versions); ``refunds`` one latest claw-back
    per line.
    """
    return net_amounts(join_refunds(latest_settlements(settlements), refunds)).select(*NET_COLUMNS)


def commission_revisions(settlements: DataFrame) -> DataFrame:
    """Settlements whose commission or service fee differs from the line's previous one.

    Of several settlements of a line at one time, the one that the netting would keep counts.
    """
    known = settlements.where(F.col("sub_order_id").isNotNull())
    zero = F.lit(0).cast("decimal(19,2)")
    kept = latest_per_key(known, ["sub_order_id", "settled_at"], settlement_rank()).select(
        "sub_order_id",
        "settled_at",
        "promoter",
        F.coalesce("commission", zero).alias("new_commission"),
        F.coalesce("service_fee", zero).alias("new_service_fee"),
    )
    line = Window.partitionBy("sub_order_id").orderBy("settled_at")
    compared = kept.withColumns(
        {
            "previous_settled_at": F.lag("settled_at").over(line),
            "old_commission": F.lag("new_commission").over(line),
            "old_service_fee": F.lag("new_service_fee").over(line),
        }
    )
    # The comparison with a line's first settlement is null, which leaves it out.
    changed = (F.col("old_commission") != F.col("new_commission")) | (F.col("old_service_fee") != F.col("new_service_fee"))
    return compared.where(changed).select(
        "sub_order_id", "settled_at", "previous_settled_at", "promoter", "old_commission", "new_commission",
        "old_service_fee", "new_service_fee",
    )


def shop_monthly_commission(settlements: DataFrame, refunds: DataFrame) -> DataFrame:
    """Commission per shop and month of settlement, before and after claw-backs.

    A claw-back counts in the month of the settlement that it reduces.
    """
    rank = [*settlement_rank(), F.col("shop").desc_nulls_last()]
    lines = net_amounts(join_refunds(latest_per_key(settlements, ["sub_order_id"], rank), refunds))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL_TYPE)

    return lines.groupBy("shop", month_name("settled_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        total("commission").alias("commission"),
        total("refunded_commission").alias("clawed_back"),
        total("net_commission").alias("net_commission"),
        total("net_service_fee").alias("net_service_fee"),
    )
