"""Expression helpers: value parsing, rounding, bands and CSV field splitting."""

from pyspark.sql import functions as F

from gridmart.functions.bands import band
from gridmart.functions.values import null_if_token, parse_number, parse_whole_number, round_half_away


def test_parse_number_accepts_only_plain_numbers(spark):
    rows = [(" 12 ",), ("1,234.5",), ("2019.0",), ("n/a",), ("1e5",), ("-3.5",), ("NaN",), ("nan",), ("",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [12.0, None, 2019.0, None, 100000.0, -3.5, None, None, None, None]


def test_whole_number_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("2019.0",), ("2020.5",), ("-2.5",), ("abc",), ("99999999999",)], "v string")
    got = [r[0] for r in df.select(parse_whole_number(F.col("v"))).collect()]
    assert got == [2019, 2021, -3, None, None]


def test_null_tokens_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("NaN",), ("",), ("x",)], "v string")
    got = [r[0] for r in df.select(null_if_token(F.col("v"))).collect()]
    assert got == [None, " NA", "na", None, None, "x"]


def test_round_half_away_matches_float_arithmetic(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-0.125,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got == [1.0, 0.13, -0.13, 2.68]


def test_band_edges_close_on_the_requested_side(spark):
    df = spark.createDataFrame([(1_000_000.0,), (1_000_001.0,), (0.0,), (None,), (5_000.0,)], "v double")
    right = band(F.col("v"), [1_000_000.0], ["low", "high"], closed="right")
    left = band(F.col("v"), [5_000.0], ["low", "high"], closed="left")
    got = [(r[0], r[1]) for r in df.select(right, left).collect()]
    assert got == [("low", "high"), ("high", "high"), ("Unknown", "Unknown"), ("Unknown", "Unknown"),
                   ("low", "high")]
