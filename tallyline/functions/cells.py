"""Cell-level cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.sqltext import ident, in_list, string_lit
from tallyline.schemas import FETCH_FAILED_MARKER, NULL_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_cell_sql(name: str, tokens=NULL_TOKENS) -> str:
    """SQL text of ``null_cell`` for a named column."""
    c = ident(name)
    return f"CASE WHEN {c} IN ({in_list(tokens)}) THEN NULL ELSE {c} END"


def is_null_cell(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """True where a cell is null or one of the exporters' null spellings."""
    if isinstance(c, str):
        return F.expr(f"({ident(c)} IS NULL OR {ident(c)} IN ({in_list(tokens)}))")
    return c.isNull() | c.isin(*tokens)


def null_cell(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """The cell, or null where it is a null spelling. Other text is kept exactly."""
    if isinstance(c, str):
        return F.expr(null_cell_sql(c, tokens))
    return F.when(~c.isin(*tokens), c)


def clear_marker(c: Column | str, marker: str = FETCH_FAILED_MARKER) -> Column:
    """The cell, or null where it equals the fetch-failed marker exactly."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {ident(c)} = {string_lit(marker)} THEN NULL ELSE {ident(c)} END")
    c = _col(c)
    return F.when(c != F.lit(marker), c)


def strip_tabs(c: Column | str) -> Column:
    """Removes every tab character, wherever it stands."""
    return F.translate(_col(c), "\t", "")


def composite_key(*parts: Column | str) -> Column:
    """Concatenates text with no separator; null when any part is null."""
    return F.concat(*[_col(p) for p in parts])
