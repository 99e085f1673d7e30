"""Affiliate jobs: netting commissions against claw-backs, and their reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.jobs import common as C
from tallyline.operators.cleaning import fill_defaults as fill_defaults_op
from tallyline.operators.cleaning import presence_flags
from tallyline.plans import affiliate as plan
from tallyline.schemas import TOTAL_TYPE


def net_affiliate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per settled line: latest settlement netted against its latest claw-back."""
    return C.affiliate(spark, tables_dir)


def _joined_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.join_refunds(plan.latest_settlements(C.settlements(spark, tables_dir)), C.refunds(spark, tables_dir))


def join_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest settlement with its line's latest claw-back, if any."""
    return _joined_refunds(spark, tables_dir).select(
        "sub_order_id", "promoter", "settled_at", "deal_amount", "commission", "service_fee",
        "completed_at", "refunded_deal", "refunded_commission", "refunded_fee",
    )


def net_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net deal, commission and service fee of every settled line."""
    return plan.net_amounts(_joined_refunds(spark, tables_dir)).select(
        "sub_order_id", "net_deal", "net_commission", "net_service_fee"
    )


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with affiliate amounts defaulted to 0 and a missing SKU to '-'."""
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "sku_id")
    joined = lines.join(_joined_refunds(spark, tables_dir), on="sub_order_id", how="left")
    amounts = ("deal_amount", "commission", "service_fee", "refunded_deal", "refunded_commission", "refunded_fee")
    filled = fill_defaults_op(joined, {**{c: 0 for c in amounts}, "sku_id": "-"})
    return filled.select("sub_order_id", "sku_id", *amounts)


def commission_after_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What commission is owed on each current line after refunds, with paid and affiliate
    flags. Lines without a settlement keep null amounts, not 0."""
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "order_id", "paid_at")
    joined = lines.join(C.affiliate(spark, tables_dir), on="sub_order_id", how="left")
    flagged = presence_flags(joined, [("is_paid", "paid_at"), ("is_affiliate", "settled_at")])
    return flagged.select(
        "sub_order_id", "order_id", "promoter", "settled_at", "net_deal", "net_commission", "net_service_fee",
        "is_paid", "is_affiliate",
    )


def unmatched_disputes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed claw-backs whose line never settled, which the netting drops."""
    settled = C.settlements(spark, tables_dir).select("sub_order_id").where(F.col("sub_order_id").isNotNull())
    return C.refunds(spark, tables_dir).join(settled, on="sub_order_id", how="left_anti").select(
        "sub_order_id", "order_id", "completed_at", "refunded_deal", "refunded_commission"
    )


def promoter_dispute_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promoter: settled lines, how many were disputed, the rate and commission clawed back."""
    df = _joined_refunds(spark, tables_dir)
    disputed = F.col("completed_at").isNotNull() | F.col("refunded_deal").isNotNull()
    return df.groupBy("promoter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(disputed, 1)).alias("disputed"),
        (F.count(F.when(disputed, 1)) / F.count(F.lit(1))).cast("double").alias("rate"),
        F.coalesce(F.sum("refunded_commission"), F.lit(0)).cast(TOTAL_TYPE).alias("clawed_back"),
    )


def promoter_leader_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net deal, commission and service fee per promoter and team leader."""
    return C.affiliate(spark, tables_dir).groupBy("promoter", "leader").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_deal").cast(TOTAL_TYPE).alias("net_deal"),
        F.sum("net_commission").cast(TOTAL_TYPE).alias("net_commission"),
        F.sum("net_service_fee").cast(TOTAL_TYPE).alias("net_service_fee"),
    )


def settlement_order_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled lines with no current order line, or settled for another amount than paid."""
    kept = plan.latest_settlements(C.settlements(spark, tables_dir)).select("sub_order_id", "deal_amount")
    lines = C.current_lines(spark, tables_dir).select("sub_order_id", "amount_payable")
    # A missing line is told apart from a line with a null amount by a marker column.
    marked = kept.where(F.col("sub_order_id").isNotNull()).join(
        lines.withColumn("_line", F.lit(True)), on="sub_order_id", how="left"
    )
    reason = F.when(F.col("_line").isNull(), "no order line").when(
        ~F.col("deal_amount").eqNullSafe(F.col("amount_payable")), "amount differs"
    )
    return (
        marked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("sub_order_id", "reason", "deal_amount", "amount_payable")
    )


def commission_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled commissions that differ by more than 0.01 from deal amount x stated rate."""
    from tallyline.plans import ingest

    raw = C.raw_settlements(spark, tables_dir)
    typed = ingest.typed_settlement_rows(raw, C.EXPORT_ROOT)
    rate_text = F.col("commission_rate")
    number = F.regexp_extract(rate_text, r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*%\s*$", 1)
    rate = F.when(number != "", number.try_cast("decimal(12,6)"))
    hundredfold = F.col("deal_amount") * F.col("_rate")
    df = typed.withColumn("_rate", rate).withColumn("expected", (hundredfold / F.lit(100)).cast("decimal(19,4)"))
    # Compared a hundredfold, so that no division rounds the expected amount.
    bad = F.col("_rate").isNull() | (F.abs(F.col("commission") * 100 - hundredfold) > 1)
    return df.where(bad).select(
        "source_dir", "source_file", "source_row", "sub_order_id", "deal_amount", "commission_rate",
        "commission", "expected",
    )


def settlement_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: settled lines and the median and 90th-percentile days from receipt to
    settlement (nearest rank)."""
    kept = plan.latest_settlements(C.settlements(spark, tables_dir)).where(F.col("received_at").isNotNull())

    def second_of_day(c: str):
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    # Both times have no zone, so the session's zone and its clock changes play no part.
    seconds = F.datediff("settled_at", "received_at") * 86_400 + second_of_day("settled_at") - second_of_day("received_at")
    df = kept.withColumn("lag", seconds / F.lit(86_400.0))
    from tallyline.plans.stats import nearest_rank_percentiles

    return nearest_rank_percentiles(df, ["shop"], "lag", {"median_lag": 0.5, "p90_lag": 0.9}, count_name="lines")


def commission_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlements that changed the commission of a line settled before."""
    return plan.commission_revisions(C.settlements(spark, tables_dir))


def shop_monthly_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net commission owed per shop and month, to compare with the platform's invoices."""
    return plan.shop_monthly_commission(C.settlements(spark, tables_dir), C.refunds(spark, tables_dir))
