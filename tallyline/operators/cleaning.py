"""Row and cell cleaning of raw export tables: DataFrame in, DataFrame out."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.cells import clear_marker, null_cell, strip_tabs as strip_tab_chars
from tallyline.operators.lookups import bounded_broadcast
from tallyline.schemas import FETCH_FAILED_MARKER, NULL_TOKENS, NO_LABEL, YES_LABEL


def _present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in columns if c in have]


def null_tokens(df: DataFrame, columns: Iterable[str], tokens=NULL_TOKENS) -> DataFrame:
    """Turns every null spelling in the given text columns into a real null."""
    return df.withColumns({c: null_cell(c, tokens) for c in _present(df, columns)})


def sentinel_to_null(df: DataFrame, columns: Iterable[str], marker: str = FETCH_FAILED_MARKER) -> DataFrame:
    """Clears cells equal to the fetch-failed marker; cells that merely contain it stay."""
    return df.withColumns({c: clear_marker(c, marker) for c in _present(df, columns)})


def require_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keeps rows with a value in every listed column."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_blank_rows(df: DataFrame, data_columns: Iterable[str]) -> DataFrame:
    """Drops rows whose data cells are all null; lineage columns do not count."""
    cols = _present(df, data_columns)
    return df.where(F.coalesce(*[F.col(c) for c in cols]).isNotNull())


def distinct_within_file(
    df: DataFrame,
    data_columns: Iterable[str],
    file_columns: tuple[str, ...] = ("source_dir", "source_file"),
    row_column: str = "source_row",
) -> DataFrame:
    """Removes rows equal in every data cell to an earlier row of the same file.

    The first copy (lowest row number) survives; copies in other files stay. Repeats are rare, so
    rows are dealt out by a digest before they are compared: a task then sorts one small part of
    the table, whatever the size of the files that it was read from.
    """
    cols = _present(df, data_columns)
    keep = [c for c in df.columns if c not in cols and c not in file_columns and c != row_column]
    if keep:
        raise ValueError(f"columns that are neither data nor lineage: {keep}")
    # The digest leads the sort, so cells are compared only where it agrees.
    dealt = df.withColumn("_digest", F.xxhash64(*file_columns, *cols)).repartition("_digest")
    same = Window.partitionBy("_digest", *file_columns, *cols).orderBy(F.col(row_column).asc_nulls_last())
    return dealt.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") == 1).select(*df.columns)


def strip_tabs(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Removes every tab character from the given ID columns."""
    return df.withColumns({c: strip_tab_chars(F.col(c)) for c in _present(df, columns)})


def sentinel_forward_fill(
    df: DataFrame,
    columns: Iterable[str],
    file_columns: tuple[str, ...] = ("source_dir", "source_file"),
    row_column: str = "source_row",
    marker: str = FETCH_FAILED_MARKER,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Replaces each marker cell with the nearest earlier non-marker value of its column in
    the same file (even a null); with no such row it becomes null.

    Runs as a parallel prefix scan so that one very large file does not become one task: rows
    are cut into chunks of ``chunk_rows`` consecutive row numbers, each chunk is filled on its
    own, and the last non-marker value of every earlier chunk is carried in from a small
    per-chunk table.
    """
    cols = _present(df, columns)
    chunk = F.floor(F.col(row_column) / F.lit(chunk_rows)).cast("bigint")
    base = df.withColumn("_chunk", chunk)
    keys = [*file_columns, "_chunk"]

    def carrier(c: str) -> Column:
        # Non-null exactly where the cell is a real value (null included), wrapped in a struct.
        return F.when(~F.col(c).eqNullSafe(F.lit(marker)), F.struct(F.col(c).alias("v")))

    # Last non-marker value per chunk, then the value carried into each chunk from before it.
    per_chunk = base.groupBy(*keys).agg(
        *[F.max_by(carrier(c), F.when(carrier(c).isNotNull(), F.col(row_column))).alias(f"_last_{c}") for c in cols]
    )
    before = Window.partitionBy(*file_columns).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        *keys, *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols]
    )
    joined = base.join(bounded_broadcast(carry), on=keys, how="left")

    within = Window.partitionBy(*keys).orderBy(row_column).rowsBetween(Window.unboundedPreceding, 0)
    filled = {}
    for c in cols:
        prior = F.coalesce(F.last(carrier(c), ignorenulls=True).over(within), F.col(f"_carry_{c}"))
        filled[c] = F.when(F.col(c).eqNullSafe(F.lit(marker)), prior.getField("v")).otherwise(F.col(c))
    return joined.withColumns(filled).select(*df.columns)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fills nulls with defaults, ignoring columns the frame does not have."""
    out = {}
    for c, v in defaults.items():
        if c in df.columns:
            out[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(out)


def presence_flags(df: DataFrame, flags: Iterable[tuple[str, str]]) -> DataFrame:
    """Adds boolean flags recording whether a column holds a value."""
    return df.withColumns({name: F.col(src).isNotNull() for name, src in flags})


def label_booleans(df: DataFrame, yes: str = YES_LABEL, no: str = NO_LABEL) -> DataFrame:
    """Turns boolean columns (and only those) into display labels; null stays null."""
    from pyspark.sql.types import BooleanType

    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, BooleanType)]
    return df.withColumns({c: F.when(F.col(c), yes).when(~F.col(c), no) for c in cols})


def clean_header_name(name: Column | str) -> Column:
    """A header cell with every ', " and ASCII space removed; other characters stay."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(c, "['\" ]", "")
