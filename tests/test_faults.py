"""Cases that once gave wrong results. All rows are made up for these tests."""

import pytest

from tallyline.functions.parse import parse_count, parse_money, parse_time
from tallyline.plans import ingest


def test_text_with_a_final_line_break_is_invalid(spark):
    df = spark.createDataFrame([("12.50\n", "3\n", "2025-01-02 03:04:05\n")], "m string, c string, t string")
    assert tuple(df.select(parse_money("m"), parse_count("c"), parse_time("t")).first()) == (None, None, None)
