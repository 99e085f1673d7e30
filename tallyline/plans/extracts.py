"""Order lines for other readers: support staff, and analysts who must not recognise a buyer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.months import month_name
from tallyline.functions.parse import parse_time
from tallyline.operators.lookups import bounded_broadcast
from tallyline.plans.ingest import latest_without_repeats, order_rank
from tallyline.session import checkpoint_dir

PLACE = ("province", "city", "district")


def _seconds_of_day(time: str) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def _hours_between(start: str, end: str) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down, whatever the session's time zone."""
    seconds = F.datediff(end, start).cast("bigint") * 86400 + _seconds_of_day(end) - _seconds_of_day(start)
    return F.floor(seconds / 3600)


def contact_context(contacts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each buyer question with what the downloads made by then told about its order line.

    ``snapshots`` are the typed order rows that compete for being current. Times and downloads of a
    line are put in one order, in which the best row so far is carried along, so questions and
    downloads are never paired. Questions of one line and time are looked up once. A question
    without a line or a readable time has no context and no earlier questions.
    """
    asked = contacts.select("contact_id", "sub_order_id", parse_time("contacted_at").alias("contacted_at"))
    moments = asked.where(F.col("sub_order_id").isNotNull() & F.col("contacted_at").isNotNull())
    moments = moments.groupBy("sub_order_id", F.col("contacted_at").alias("_at")).agg(F.count(F.lit(1)).alias("_asked"))
    # A download of the same second is known when the question comes.
    downloads = latest_without_repeats(
        snapshots.where(F.col("downloaded_at").isNotNull()), order_rank()[:-1], keys=("sub_order_id", "downloaded_at")
    ).select(
        "sub_order_id",
        F.col("downloaded_at").alias("_at"),
        # Structs compare field by field with nulls lowest, as the ranking does.
        F.struct("order_id", "downloaded_at", "line_status", "paid_at", "shipped_at", "closed_at").alias("_row"),
    )
    line = Window.partitionBy("sub_order_id").orderBy("_at", F.col("_asked").asc_nulls_first())
    both = downloads.unionByName(moments, allowMissingColumns=True)
    known = both.select(
        "sub_order_id",
        "_at",
        "_asked",
        F.max("_row").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_row"),
        F.sum("_asked").over(line.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
    ).where(F.col("_asked").isNotNull())
    context = known.select("sub_order_id", F.col("_at").alias("contacted_at"), "_row.*", "_earlier")
    waits = F.col("shipped_at").isNull() & F.col("closed_at").isNull()
    return asked.join(context, ["sub_order_id", "contacted_at"], "left").select(
        "contact_id",
        "sub_order_id",
        "contacted_at",
        F.col("downloaded_at").alias("known_at"),
        "line_status",
        "paid_at",
        "shipped_at",
        F.when(waits, _hours_between("paid_at", "contacted_at")).alias("hours_waiting"),
        F.coalesce("_earlier", F.lit(0)).alias("earlier_contacts"),
    )


def shown_places(orders: DataFrame, min_orders: int) -> DataFrame:
    """For each place of ``orders`` (columns ``place`` and ``order_id``), what may be shown of it.

    Where fewer than ``min_orders`` orders share what is shown, the district goes first, then the
    city, then the province. Places that look alike after one round are counted together in the next.
    """
    checkpoint_dir(orders.sparkSession)
    places = orders.select("place").distinct().withColumn("shown", F.col("place"))
    for kept in (PLACE[:2], PLACE[:1], ()):
        # An order without an ID counts as one.
        counts = orders.join(bounded_broadcast(places), "place").groupBy("shown").agg(F.count_distinct(F.struct("order_id")).alias("_n"))
        rare = counts.where(F.col("_n") < min_orders).select("shown", F.lit(True).alias("_rare"))
        coarser = F.struct(*[(F.col(f"shown.{c}") if c in kept else F.lit(None).cast("string")).alias(c) for c in PLACE])
        places = places.join(rare, "shown", "left").select("place", F.when(F.col("_rare"), coarser).otherwise(F.col("shown")).alias("shown"))
        places = places.checkpoint()
    return places


def anonymous_order_extract(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Order lines without any ID or message, and without places that fewer than ``min_orders`` orders share.

    ``lines`` are read several times and should be stored.
    """
    placed = lines.withColumn("place", F.struct(*PLACE))
    shown = shown_places(placed.select("place", "order_id").distinct(), min_orders)
    return placed.join(bounded_broadcast(shown), "place").select(
        month_name("ordered_at").alias("month"), "shown.*", "item_id", "quantity", "amount_payable",
        F.col("refund_amount").isNotNull().alias("refunded"),
    )
