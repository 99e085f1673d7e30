"""Cell-level rules: null spellings, parsing, keys, paths."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from tallyline.functions import (
    composite_key,
    download_time,
    null_cell,
    parse_count,
    parse_double,
    parse_money,
    parse_time,
    shop_from_dir,
    strip_tabs,
)


def one_col(spark, values, name="c"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_null_spellings_only_whole_cells(spark):
    df = one_col(spark, ["--", "\t", "NA", "-", "12\t", "None", " ", "0", "nan", ""])
    got = [r[0] for r in df.select(null_cell("c")).collect()]
    assert got == [None, None, None, "-", "12\t", "None", " ", "0", None, None]


def test_parse_time_layouts(spark):
    df = one_col(spark, ["2025-01-05 09:07:03", "2025/1/5 9:07", "2025/1/5", "0000-00-00 00:00:00",
                         "2025-02-30 00:00:00", "2025-1-5 09:07:03", None])
    got = [r[0] for r in df.select(parse_time("c")).collect()]
    assert got == [
        datetime.datetime(2025, 1, 5, 9, 7, 3), datetime.datetime(2025, 1, 5, 9, 7), datetime.datetime(2025, 1, 5),
        None, None, None, None,
    ]
    assert dict(df.select(parse_time("c").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_parse_money_half_up_and_strict(spark):
    df = one_col(spark, ["1.005", "-0.125", "1,299.00", "¥5.00", "12", "1e3", " 3"])
    got = [r[0] for r in df.select(parse_money("c")).collect()]
    assert got == [decimal.Decimal("1.01"), decimal.Decimal("-0.13"), None, None, decimal.Decimal("12.00"), None, None]


def test_parse_count_rejects_decimals(spark):
    df = one_col(spark, ["2", "2.0", "1e3", "-3", None])
    assert [r[0] for r in df.select(parse_count("c")).collect()] == [2, None, None, -3, None]


def test_parse_double(spark):
    df = one_col(spark, ["1.0", "2", "x"])
    assert [r[0] for r in df.select(parse_double("c")).collect()] == [1.0, 2.0, None]


def test_composite_key_has_no_separator_and_propagates_null(spark):
    df = spark.createDataFrame([("12", "3"), ("1", "23"), ("1", None)], "a string, b string")
    assert [r[0] for r in df.select(composite_key("a", "b")).collect()] == ["123", "123", None]


def test_strip_tabs_everywhere(spark):
    df = one_col(spark, ["\t7", "7\t", "7 \t8", "\t"])
    assert [r[0] for r in df.select(strip_tabs("c")).collect()] == ["7", "7", "7 8", ""]


def test_shop_is_second_folder_below_root(spark):
    df = one_col(spark, ["/data/seller/raw/orders/店 A+B/batch001", "/data/seller/raw/orders", "/elsewhere/x/y/z"])
    got = [r[0] for r in df.select(shop_from_dir(F.col("c"), "/data/seller/raw")).collect()]
    assert got == ["店 A+B", None, None]


def test_download_time_uses_given_year(spark):
    df = one_col(spark, ["OrderExport_02291200.xlsx.csv", "OrderExport_02291200 (1).xlsx.csv"])
    got = [r[0] for r in df.select(download_time(F.col("c"), 2020)).collect()]
    assert got == [datetime.datetime(2020, 2, 29, 12, 0)] * 2
    with pytest.raises(Exception):
        df.select(download_time(F.col("c"), 2019)).collect()
    assert [r[0] for r in df.select(download_time(F.col("c"), 2019, strict=False)).collect()] == [None, None]
