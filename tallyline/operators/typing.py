"""Typing of text columns with rejection of rows that hold bad cells."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.parse import parse_count, parse_double, parse_money, parse_time
from tallyline.functions.sqltext import ident
from tallyline.schemas import MONEY_TYPE

REJECT_COLUMN = "reject_reason"


@dataclass(frozen=True)
class TypeSpec:
    """Which text columns become which type."""

    times: Sequence[str] = ()
    counts: Sequence[str] = ()
    money: Sequence[str] = ()
    doubles: Sequence[str] = ()
    money_type: str = MONEY_TYPE
    extra: dict = field(default_factory=dict)

    def casts(self) -> dict[str, Column]:
        out = {c: parse_time(c) for c in self.times}
        out.update({c: parse_count(c) for c in self.counts})
        out.update({c: parse_money(c, self.money_type) for c in self.money})
        out.update({c: parse_double(c) for c in self.doubles})
        return out


def _raw_null(c: str) -> str:
    return f"_null_{c}"


def _typed_once(df: DataFrame, spec: TypeSpec) -> DataFrame:
    """Replaces each typed column by its parsed value and adds ``_null_<c>`` (the raw cell
    was null), parsing every cell exactly once.

    The parsed values come out of a one-element ``inline`` generator. Catalyst cannot push a
    filter on generated columns below the generator, so tests on the parsed values (reject
    reasons, the keep-row filter) read finished columns instead of parsing again.
    """
    casts = spec.casts()
    fields = [expr.alias(c) for c, expr in casts.items()] + [
        F.col(c).isNull().alias(_raw_null(c)) for c in casts
    ]
    others = [F.col(c) for c in df.columns if c not in casts]
    gen = df.select(*others, F.inline(F.array(F.struct(*fields))))
    return gen.select(*df.columns, *[_raw_null(c) for c in casts])


def _failures_sql(spec: TypeSpec) -> list[tuple[str, str, str]]:
    """(column, failure test as SQL text, reason) against parsed values and raw-null flags."""
    out = []

    def bad(c: str) -> str:
        return f"(NOT {ident(_raw_null(c))} AND {ident(c)} IS NULL)"

    for c in spec.times:
        out.append((c, bad(c), "invalid time"))
    for c in spec.counts:
        out.append((c, ident(_raw_null(c)), "missing count"))
        out.append((c, bad(c), "invalid count"))
    for c in spec.money:
        out.append((c, bad(c), "invalid money"))
    for c in spec.doubles:
        out.append((c, bad(c), "invalid number"))
    return out


def _failures(spec: TypeSpec) -> list[tuple[str, Column, str]]:
    return [(c, F.expr(test), reason) for c, test, reason in _failures_sql(spec)]


def _reason(spec: TypeSpec) -> Column:
    parts = [f"CASE WHEN {test} THEN '{reason}: {col}' END" for col, test, reason in _failures_sql(spec)]
    if not parts:
        return F.lit(None).cast("string")
    return F.expr(f"nullif(concat_ws('; ', {', '.join(parts)}), '')")


def _ok(spec: TypeSpec) -> Column:
    tests = [test for _, test, _ in _failures_sql(spec)]
    return F.expr(" AND ".join(f"NOT {t}" for t in tests)) if tests else F.lit(True)


def rejected_raw(df: DataFrame, spec: TypeSpec) -> DataFrame:
    """The rows that cannot be typed, with their raw text and a ``reject_reason``."""
    casts = spec.casts()
    raw_copy = df.select(*df.columns, *[F.col(c).alias(f"_raw_{c}") for c in casts])
    typed = _typed_once(raw_copy, spec).withColumn(REJECT_COLUMN, _reason(spec)).where(F.col(REJECT_COLUMN).isNotNull())
    return typed.select(*[F.col(f"_raw_{c}").alias(c) if c in casts else F.col(c) for c in df.columns], REJECT_COLUMN)


def type_and_split(df: DataFrame, spec: TypeSpec) -> tuple[DataFrame, DataFrame]:
    """Returns (typed rows, rejected rows: lineage columns and the reason).

    Each cell is parsed once; rejected rows carry a reason such as
    'invalid money: price; missing count: quantity'.
    """
    typed = _typed_once(df, spec)
    flags = [_raw_null(c) for c in spec.casts()]
    good = typed.where(_ok(spec)).drop(*flags)
    bad = typed.withColumn(REJECT_COLUMN, _reason(spec)).where(F.col(REJECT_COLUMN).isNotNull()).drop(*flags)
    return good, bad


def type_and_mark(df: DataFrame, spec: TypeSpec) -> DataFrame:
    """All rows typed, each cell parsed once; ``reject_reason`` is null where every cell fits."""
    marked = _typed_once(df, spec).withColumn(REJECT_COLUMN, _reason(spec))
    return marked.drop(*[_raw_null(c) for c in spec.casts()])


def cell_failures(df: DataFrame, spec: TypeSpec, id_columns: Sequence[str]) -> DataFrame:
    """One row per failing cell: the id columns, column_name, value (raw text) and reason."""
    typed = _typed_once(df.select(*id_columns, *[F.col(c).alias(f"_raw_{c}") for c in spec.casts()], *spec.casts()), spec)
    entries = [
        F.when(
            test,
            F.struct(F.lit(col).alias("column_name"), F.col(f"_raw_{col}").alias("value"), F.lit(reason).alias("reason")),
        )
        for col, test, reason in _failures(spec)
    ]
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (
        typed.select(*id_columns, arr.alias("_fails"))
        .where(F.size("_fails") > 0)
        .select(*id_columns, F.inline("_fails"))
    )
