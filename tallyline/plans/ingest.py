"""Ingest pipelines: raw export rows (all text, with lineage) to typed, versioned tables.

Every step is a DataFrame transformation; the only shuffles are the within-file duplicate
removal (where its result is visible) and the top-1-per-key ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.cells import is_null_cell
from tallyline.functions.cells import strip_tabs as strip_tab_chars
from tallyline.functions.parse import parse_time
from tallyline.functions.sqltext import ident
from tallyline.functions.paths import download_time, shop_from_dir
from tallyline.operators.cleaning import (
    distinct_within_file,
    drop_blank_rows,
    null_tokens,
    require_values,
    strip_tabs,
)
from tallyline.operators.typing import REJECT_COLUMN, TypeSpec, rejected_raw, type_and_mark, type_and_split
from tallyline.operators.versions import latest_per_key
from tallyline.schemas import (
    DISPUTE_DATA_COLUMNS,
    FETCH_FAILED_MARKER,
    NULL_TOKENS,
    DISPUTE_MONEY_COLUMNS,
    DISPUTE_STORED_COLUMNS,
    DISPUTE_TIME_COLUMNS,
    EXPORT_DOUBLE_COLUMNS,
    EXPORT_EXTRA_MONEY_COLUMNS,
    EXPORT_EXTRA_TIME_COLUMNS,
    LINEAGE,
    ORDER_COUNT_COLUMNS,
    ORDER_DATA_COLUMNS,
    ORDER_MONEY_COLUMNS,
    ORDER_STORED_COLUMNS,
    ORDER_TIME_COLUMNS,
    SETTLEMENT_COUNT_COLUMNS,
    SETTLEMENT_DATA_COLUMNS,
    SETTLEMENT_MONEY_COLUMNS,
    SETTLEMENT_STORED_COLUMNS,
    SETTLEMENT_TIME_COLUMNS,
)

ORDER_TYPES = TypeSpec(times=ORDER_TIME_COLUMNS, counts=ORDER_COUNT_COLUMNS, money=ORDER_MONEY_COLUMNS)
EXPORT_TYPES = TypeSpec(
    times=ORDER_TIME_COLUMNS + EXPORT_EXTRA_TIME_COLUMNS,
    counts=ORDER_COUNT_COLUMNS,
    money=ORDER_MONEY_COLUMNS + EXPORT_EXTRA_MONEY_COLUMNS,
    doubles=EXPORT_DOUBLE_COLUMNS,
)
SETTLEMENT_TYPES = TypeSpec(
    times=SETTLEMENT_TIME_COLUMNS, counts=SETTLEMENT_COUNT_COLUMNS, money=SETTLEMENT_MONEY_COLUMNS
)
DISPUTE_TYPES = TypeSpec(times=DISPUTE_TIME_COLUMNS, money=DISPUTE_MONEY_COLUMNS)

QUARANTINE_COLUMNS = ("source_dir", "source_file", "source_row", REJECT_COLUMN)


def order_rank() -> list[Column]:
    """Current snapshot of a line: greatest parent order ID (as text), then download time,
    then file name and row, so every tie is broken."""
    return [
        F.col("order_id").desc_nulls_last(),
        F.col("downloaded_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("source_row").desc_nulls_last(),
    ]


def settlement_rank() -> list[Column]:
    """Latest settlement of a line: greatest settlement time, ties by the amounts and names."""
    return [
        F.col(c).desc_nulls_last()
        for c in ("settled_at", "deal_amount", "commission", "service_fee", "promoter", "leader", "plan")
    ]


def refund_rank() -> list[Column]:
    """Latest claw-back of a line: greatest order ID (as text), completion time, file, row."""
    return [
        F.col("order_id").desc_nulls_last(),
        F.col("completed_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("source_row").desc_nulls_last(),
    ]


def _conform(raw: DataFrame, columns) -> DataFrame:
    missing = [c for c in columns if c not in raw.columns]
    return raw.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else raw


class Ingested:
    """Typed rows and the rows set aside, each as a lazy DataFrame.

    The quarantine may be given as a function, so its plan is only built when it is used.
    """

    def __init__(self, rows: DataFrame, quarantine):
        self.rows = rows
        self._quarantine = quarantine

    @property
    def quarantine(self) -> DataFrame:
        if callable(self._quarantine):
            self._quarantine = self._quarantine()
        return self._quarantine


def clean_order_rows(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Order snapshots as text after the row rules: null spellings to null, rows without
    both IDs dropped, the fetch-failed marker cleared, blank rows and (with ``dedup``)
    in-file repeats dropped."""
    df = _conform(raw, ORDER_DATA_COLUMNS).select(*ORDER_DATA_COLUMNS, *LINEAGE)
    # The ID test sees the marker as a value; the cleaning below then clears null spellings
    # and the marker in one expression per cell.
    df = df.where(~is_null_cell("order_id") & ~is_null_cell("sub_order_id"))
    df = null_tokens(df, ORDER_DATA_COLUMNS, tokens=(*NULL_TOKENS, FETCH_FAILED_MARKER))
    df = drop_blank_rows(df, ORDER_DATA_COLUMNS)
    if dedup:
        df = distinct_within_file(df, ORDER_DATA_COLUMNS)
    return df


def derive_file_columns(df: DataFrame, root: str, year: int) -> DataFrame:
    """Adds shop (second folder below ``root``) and download time (from the file name)."""
    return df.withColumns(
        {"shop": shop_from_dir(F.col("source_dir"), root), "downloaded_at": download_time(F.col("source_file"), year)}
    )


def typed_order_rows(raw: DataFrame, root: str, year: int, dedup: bool = True) -> Ingested:
    """Every kept snapshot, typed; rows with bad cells go to quarantine instead."""
    df = derive_file_columns(clean_order_rows(raw, dedup=dedup), root, year)
    good, bad = type_and_split(df, ORDER_TYPES)
    return Ingested(good, bad.select(*QUARANTINE_COLUMNS))


def _cell_digests() -> dict[str, Column]:
    """Two hashes of all data cells of a row, nulls told apart from text."""
    cells = ", ".join(f"coalesce({ident(c)}, '\\u0000')" for c in ORDER_DATA_COLUMNS)
    return {f"_cells_{seed}": F.expr(f"xxhash64({seed}, {cells})") for seed in (1, 2)}


def latest_without_repeats(
    df: DataFrame, rank: list[Column], keys: Sequence[str] = ("sub_order_id",), keep_digests: bool = False
) -> DataFrame:
    """The first row per key (by default the line) by ``rank``, then the greatest row of a file, where a row equal in
    all data cells to an earlier one of its file doesn't count.

    Only rows that tie for the first place are compared with each other, after a partial
    ranking before the shuffle, so the whole table is never shuffled for its repeats.
    """
    line = Window.partitionBy(*keys)
    tied = df.withColumn("_place", F.rank().over(line.orderBy(*rank))).where(F.col("_place") == 1)
    same = Window.partitionBy(*keys, "source_dir", "source_file", "_cells_1", "_cells_2").orderBy("source_row")
    first = tied.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") == 1)
    last = line.orderBy(F.col("source_row").desc_nulls_last(), F.col("source_dir").desc_nulls_last())
    chosen = first.withColumn("_place", F.row_number().over(last)).where(F.col("_place") == 1)
    return chosen.drop("_place", "_copy", *(() if keep_digests else ("_cells_1", "_cells_2")))


def ranked_order_rows(raw: DataFrame, root: str, year: int) -> DataFrame:
    """The typed snapshots among which ``ingest_orders`` chooses, for ``latest_without_repeats``."""
    df = derive_file_columns(clean_order_rows(raw, dedup=False), root, year).withColumns(_cell_digests())
    return type_and_split(df, ORDER_TYPES)[0]


def ingest_orders(raw: DataFrame, root: str, year: int) -> Ingested:
    """Latest typed snapshot per order line, plus the quarantined rows.

    Rows that repeat an earlier row of their file don't count; see ``latest_without_repeats``.
    """
    df = derive_file_columns(clean_order_rows(raw, dedup=False), root, year).withColumns(_cell_digests())
    good, bad = type_and_split(df, ORDER_TYPES)
    current = latest_without_repeats(good, order_rank()[:-1]).select(*ORDER_STORED_COLUMNS)

    def quarantine() -> DataFrame:
        rejected = distinct_within_file(
            rejected_raw(df, ORDER_TYPES).select(*ORDER_DATA_COLUMNS, REJECT_COLUMN, *LINEAGE),
            [*ORDER_DATA_COLUMNS, REJECT_COLUMN],
        )
        return rejected.select(*QUARANTINE_COLUMNS)

    return Ingested(current, quarantine)


def marked_rows(dataset: str, raw: DataFrame, root: str, year: int) -> DataFrame:
    """The rows of ``dataset`` (orders, settlements or refunds) after the row rules, typed once.

    ``reject_reason`` tells rows that can't be typed. Rows that repeat an earlier one of their
    file agree with it in ``_cells_1`` and ``_cells_2``.
    """
    if dataset == "orders":
        df = derive_file_columns(clean_order_rows(raw, dedup=False), root, year).withColumns(_cell_digests())
        return type_and_mark(df, ORDER_TYPES)
    if dataset == "settlements":
        df, spec = clean_affiliate_rows(raw, SETTLEMENT_DATA_COLUMNS, ["settled_at", "promoter"]), SETTLEMENT_TYPES
    else:
        df, spec = clean_affiliate_rows(raw, DISPUTE_DATA_COLUMNS, ["completed_at"]), DISPUTE_TYPES
    # Repeats are gone, so each row stands for itself.
    itself = {"shop": shop_from_dir(F.col("source_dir"), root), "_cells_1": F.col("source_row"), "_cells_2": F.lit(0)}
    return type_and_mark(df.withColumns(itself), spec)


def rejected_once(marked: DataFrame) -> DataFrame:
    """The rows of ``marked_rows`` that can't be typed; of repeats in a file, the first."""
    rejected = marked.where(F.col(REJECT_COLUMN).isNotNull())
    first = rejected.groupBy("source_dir", "source_file", "_cells_1", "_cells_2", REJECT_COLUMN).agg(F.min("source_row").alias("source_row"))
    return first.select(*QUARANTINE_COLUMNS)


def export_orders(raw: DataFrame, root: str, year: int) -> Ingested:
    """Latest snapshot per line with all 56 source columns typed, for hand-off.

    Ranking: greatest order ID, download time, then image URL with a null URL above any text,
    then file name and row.
    """
    df = derive_file_columns(clean_order_rows(raw, dedup=False), root, year).withColumns(_cell_digests())
    good, bad = type_and_split(df, EXPORT_TYPES)
    rank = [
        F.col("order_id").desc_nulls_last(),
        F.col("downloaded_at").desc_nulls_last(),
        F.col("image_url").desc_nulls_first(),
        F.col("source_file").desc_nulls_last(),
    ]
    current = latest_without_repeats(good, rank).select(*ORDER_DATA_COLUMNS)
    return Ingested(current, bad.select(*QUARANTINE_COLUMNS))


def clean_affiliate_rows(raw: DataFrame, data_columns, required) -> DataFrame:
    """Affiliate rows after the row rules: null spellings, in-file repeats and blank rows
    dropped, required values present, tabs removed from the IDs."""
    df = _conform(raw, data_columns).select(*data_columns, *LINEAGE)
    df = null_tokens(df, data_columns)
    df = drop_blank_rows(df, data_columns)
    df = require_values(df, required)
    df = distinct_within_file(df, data_columns)
    return strip_tabs(df, ["order_id", "sub_order_id"])


def ingest_settlements(raw: DataFrame, root: str) -> Ingested:
    """Every settlement version, typed; no de-duplication by key."""
    df = clean_affiliate_rows(raw, SETTLEMENT_DATA_COLUMNS, ["settled_at", "promoter"])
    df = df.withColumn("shop", shop_from_dir(F.col("source_dir"), root))
    good, bad = type_and_split(df, SETTLEMENT_TYPES)
    return Ingested(good.select(*SETTLEMENT_STORED_COLUMNS), bad.select(*QUARANTINE_COLUMNS))


def typed_settlement_rows(raw: DataFrame, root: str) -> DataFrame:
    """Typed settlement rows with their lineage (for reconciliation reports)."""
    df = clean_affiliate_rows(raw, SETTLEMENT_DATA_COLUMNS, ["settled_at", "promoter"])
    df = df.withColumn("shop", shop_from_dir(F.col("source_dir"), root))
    good, _ = type_and_split(df, SETTLEMENT_TYPES)
    return good


def typed_refund_rows(raw: DataFrame, root: str) -> Ingested:
    """Every completed dispute row, typed, before choosing the latest."""
    df = clean_affiliate_rows(raw, DISPUTE_DATA_COLUMNS, ["completed_at"])
    df = df.withColumn("shop", shop_from_dir(F.col("source_dir"), root))
    good, bad = type_and_split(df, DISPUTE_TYPES)
    return Ingested(good, bad.select(*QUARANTINE_COLUMNS))


def ingest_refunds(raw: DataFrame, root: str) -> Ingested:
    """Latest completed claw-back per line; earlier claims are discarded, not summed, and
    the dispute status is not filtered on."""
    typed = typed_refund_rows(raw, root)
    current = latest_per_key(typed.rows, ["sub_order_id"], refund_rank()).select(*DISPUTE_STORED_COLUMNS)
    return Ingested(current, typed.quarantine)
