"""Helpers that write column expressions as Spark SQL text.

Building a wide projection from SQL text costs one call into the JVM per column instead of
one per literal and operator, which keeps plan construction fast for 50-column tables.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def string_lit(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    out = value.replace("\\", "\\\\").replace("'", "\\'").replace("\t", "\\t").replace("\n", "\\n")
    return "'" + out + "'"


def in_list(values) -> str:
    return ", ".join(string_lit(v) for v in values)
