"""Exact URL rules without joins: a cascade of Bloom filters over all keys of the corpus.

The first level holds the listed keys. The next holds the corpus keys that wrongly pass it,
the third the listed keys that wrongly pass the second, and so on until a level errs on none.
A key that occurs in the corpus is listed exactly if the first level that lacks it has an even
number.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.storage import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bits of one bitmap as bitmap_construct_agg makes them.
BITMAP_BITS = 32768
# The filters travel with the query, so a longer list than this needs a join instead.
LARGEST_LIST = 2_000_000


class Rule(NamedTuple):
    """Fits a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class _Level(NamedTuple):
    number: int
    hashes: int
    bits: int
    data: bytes

    def positions(self, key: Column) -> list[Column]:
        first, second = F.xxhash64(key, F.lit(self.number)), F.hash(key, F.lit(self.number)).cast("long")
        return [F.pmod(first + second * i, F.lit(self.bits)) for i in range(self.hashes)]

    def has(self, key: Column) -> Column:
        found = F.lit(True)
        for at in self.positions(key):
            byte = F.conv(F.hex(F.substring(F.lit(self.data), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            found = found & (F.getbit(byte, (at % 8).cast("int")) == 1)
        return found


def _fill(keys: DataFrame, count: int, errors: float, number: int) -> _Level:
    """A Bloom filter of ``keys`` that lets about the share ``errors`` of others pass."""
    hashes = max(1, round(-math.log2(errors)))
    bits = -(-int(count * hashes / math.log(2) + 1) // BITMAP_BITS) * BITMAP_BITS
    empty = _Level(number, hashes, bits, b"")
    at = keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("at"))
    maps = at.groupBy((F.col("at") / BITMAP_BITS).cast("int").alias("part")).agg(
        F.bitmap_construct_agg((F.col("at") % BITMAP_BITS).cast("long")).alias("bitmap")
    )
    data = bytearray(bits // 8)
    for row in maps.collect():  # as large as the filter, which LARGEST_LIST bounds
        data[row.part * BITMAP_BITS // 8 : (row.part + 1) * BITMAP_BITS // 8] = row.bitmap
    return empty._replace(data=bytes(data))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[_Level]:
    """Filters that tell the ``listed`` keys from all others of ``universe``; both have a column key."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    n_inside, n_outside = inside.count(), outside.count()
    if n_inside > LARGEST_LIST:
        raise ValueError(f"{n_inside} listed keys are too many for a filter that travels with the query")
    levels: list[_Level] = []
    while n_inside:
        errors = min(0.5, max(1e-9, n_inside / max(n_outside, 1))) if not levels else 0.5
        level = _fill(inside, n_inside, errors, len(levels) + 1)
        levels.append(level)
        passing = stored(outside.where(level.has(F.col("key"))), "passing-keys")
        inside, outside, n_inside, n_outside = passing, inside, passing.count(), n_inside
    return levels


def is_listed(levels: list[_Level], key: Column) -> Column:
    """Whether a key of the universe is listed."""
    found = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        found = F.when(level.has(key), found).otherwise(F.lit(level.number % 2 == 0))
    return found


def url_host(url: Column) -> Column:
    """After the first :// up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """After the host up to a question mark or hash; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict; columns of these names are replaced.

    Of the rules that fit, the longest decides (host and path together, then the longer host).
    Where none fits, as for null urls and those without ://, rule is null and the verdict is
    ``default``.
    """
    spark = pages.sparkSession
    lengths = sorted({len(rule.path) for rule in rules}, reverse=True) or [0]
    keys = F.expr(
        "array_sort(flatten(transform(sequence(1, size(split(host, '[.]'))), i -> transform("
        f"filter(array({', '.join(map(str, lengths))}), n -> n <= char_length(path)), "
        "n -> concat(array_join(slice(split(host, '[.]'), i, size(split(host, '[.]'))), '.'), left(path, n))))), "
        "(a, b) -> case when char_length(a) <> char_length(b) then char_length(b) - char_length(a) "
        "else instr(b, '/') - instr(a, '/') end)"
    )
    judged = pages.drop("host", "path", "rule", "verdict")
    judged = judged.withColumn("host", url_host(F.col(url_column))).withColumn("path", url_path(F.col(url_column)))
    universe = stored(judged.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct(), "url-keys")
    cascades = {}
    for verdict in ("allow", "block"):
        listed = F.array(*[F.lit(rule.host + rule.path) for rule in rules if rule.verdict == verdict]).cast("array<string>")
        cascades[verdict] = build_cascade(spark.range(1).select(F.explode(listed).alias("key")).distinct(), universe)
    fits = F.filter(keys, lambda key: is_listed(cascades["allow"], key) | is_listed(cascades["block"], key))
    judged = judged.withColumn("rule", F.get(fits, F.lit(0)))
    blocked = F.when(is_listed(cascades["block"], F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("verdict", F.when(F.col("rule").isNull(), default).otherwise(blocked))
