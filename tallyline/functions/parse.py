"""Strict text-to-type parsing of export cells.

Each parser returns null for a null cell and for text that does not have the expected form;
the matching ``valid_*`` predicate tells the two apart, so callers can reject or report bad
cells instead of silently losing them. Parsing uses regular expressions and the ``try_*``
built-ins, so it never raises and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.sqltext import ident, string_lit
from tallyline.schemas import MONEY_TYPE

# Plain decimal text with an optional sign: no thousands separators, currency signs or exponents.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Whole numbers only: "2.0" is not a count.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# The accepted time layouts: 'yyyy-MM-dd HH:mm:ss', 'yyyy/M/d H:mm' and 'yyyy/M/d'.
TIME_FULL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIME_SLASH_MINUTES = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}\z"
TIME_SLASH_DATE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Text in one of the accepted layouts as a timestamp without time zone, else null.

    Each layout is recognised by its pattern and rewritten to the ISO form before a
    non-failing cast, so calendar-invalid text such as '0000-00-00 00:00:00' or February 30
    gives null.
    """
    if isinstance(c, str):
        return F.expr(parse_time_sql(c))
    c = _col(c)
    dashed = F.translate(c, "/", "-")
    return F.coalesce(
        F.when(c.rlike(TIME_FULL), c.try_cast("timestamp_ntz")),
        F.when(c.rlike(TIME_SLASH_MINUTES), F.concat(dashed, F.lit(":00")).try_cast("timestamp_ntz")),
        F.when(c.rlike(TIME_SLASH_DATE), dashed.try_cast("timestamp_ntz")),
    )


def parse_time_sql(name: str) -> str:
    """SQL text of ``parse_time`` for a named column."""
    c = ident(name)
    dashed = f"translate({c}, '/', '-')"
    return (
        f"coalesce(CASE WHEN {c} RLIKE {string_lit(TIME_FULL)} THEN try_cast({c} AS timestamp_ntz) END, "
        f"CASE WHEN {c} RLIKE {string_lit(TIME_SLASH_MINUTES)} THEN try_cast(concat({dashed}, ':00') AS timestamp_ntz) END, "
        f"CASE WHEN {c} RLIKE {string_lit(TIME_SLASH_DATE)} THEN try_cast({dashed} AS timestamp_ntz) END)"
    )


def valid_time(c: Column | str) -> Column:
    """True for null cells and for text that parses as a time."""
    c = _col(c)
    return c.isNull() | parse_time(c).isNotNull()


def parse_money(c: Column | str, dtype: str = MONEY_TYPE) -> Column:
    """Plain decimal text as an exact decimal, rounded half up; other text gives null."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {ident(c)} RLIKE {string_lit(DECIMAL_PATTERN)} THEN try_cast({ident(c)} AS {dtype}) END")
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(dtype))


def valid_money(c: Column | str, dtype: str = MONEY_TYPE) -> Column:
    c = _col(c)
    return c.isNull() | parse_money(c, dtype).isNotNull()


def parse_count(c: Column | str) -> Column:
    """Whole-number text as a bigint; '2.0', '1e3' and other text give null."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {ident(c)} RLIKE {string_lit(INTEGER_PATTERN)} THEN try_cast({ident(c)} AS bigint) END")
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def valid_count(c: Column | str) -> Column:
    """True only for integer text: a null count is not valid."""
    return parse_count(c).isNotNull()


def parse_double(c: Column | str) -> Column:
    """Plain decimal text as a double; other text gives null."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {ident(c)} RLIKE {string_lit(DECIMAL_PATTERN)} THEN try_cast({ident(c)} AS double) END")
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def valid_number(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | parse_double(c).isNotNull()
