from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reviewlake.functions import expressions as X


def _one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


@pytest.mark.parametrize("ratings, one, two", [
    ([5, 5, 4], "4.6", "4.66"),
    ([5, 5, 5, 4, 4], "4.6", "4.60"),
    ([5] * 29_999 + [4], "4.9", "4.99"),
    ([2, 3], "2.5", "2.50"),
])
def test_truncated_mean_cuts_never_rounds(spark, ratings, one, two):
    df = spark.createDataFrame([(r,) for r in ratings], "rating int")
    row = df.agg(*X.rating_sums()).select(
        X.truncated_ratio("rating_sum", "rated", 1).alias("one"),
        X.truncated_ratio("rating_sum", "rated", 2).alias("two")).first()
    assert row.one == Decimal(one) and row.two == Decimal(two)


def test_truncated_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "rating int")
    row = df.agg(*X.rating_sums()).select(
        X.truncated_ratio("rating_sum", "rated", 1).alias("one")).first()
    assert row.one is None


def test_truncation_goes_toward_zero_for_negative_means(spark):
    df = spark.createDataFrame([(-1,), (-1,), (0,)], "rating int")
    row = df.agg(*X.rating_sums()).select(
        X.truncated_ratio("rating_sum", "rated", 1).alias("one")).first()
    assert row.one == Decimal("-0.6")


ACCEPTED = ["a@example.com", "a.b-c@mail.example.org", "A_1@example.co"]
REJECTED = ["a+b@example.com", "a@example.info", "a..b@example.com", "a@example",
            "é@example.com", "a@example.com\n", " a@example.com", "a" * 200 + "!", None, ""]


def test_email_rule(spark):
    values = ACCEPTED + REJECTED
    got = _one(spark, X.is_valid_email("e"), [(v,) for v in values], "e string")
    assert got == [True] * len(ACCEPTED) + [False] * len(REJECTED)


def test_email_rule_is_prompt_on_long_junk(spark):
    junk = ["a" * 200 + "!", "a." * 120 + "@", "a-" * 127 + "a@b.cc"]
    got = _one(spark, X.is_valid_email("e"), [(v,) for v in junk], "e string")
    assert got == [False, False, False]


@pytest.mark.parametrize("text, want", [
    ("5", 5), (" 3 ", 3), ("+4", 4), ("-2", -2), ("4.5", None), ("12.0", None), ("x", None),
    ("", None), (None, None), ("３", None), ("5\n", None), ("99999999999999999999", None),
])
def test_parse_long(spark, text, want):
    assert _one(spark, X.parse_long("t"), [(text,)], "t string") == [want]


def test_parse_rating_keeps_one_to_five(spark):
    got = _one(spark, X.parse_rating("t"), [(v,) for v in ["0", "1", "5", "6", "10", " 3 "]],
               "t string")
    assert got == [None, 1, 5, None, None, 3]


def test_parse_uuid(spark):
    values = ["00000000-0000-4000-8000-00000000000A", "00000000000040008000000000000001",
              " 00000000-0000-4000-8000-000000000001", "", None]
    got = _one(spark, X.parse_uuid("u"), [(v,) for v in values], "u string")
    assert got == ["00000000-0000-4000-8000-00000000000a", None, None, None, None]


def test_derived_uuid_is_version_4_shaped_and_distinct(spark):
    df = spark.range(1, 2001).select(X.derived_uuid("ns", F.col("id")).alias("u"))
    rows = [r.u for r in df.collect()]
    assert len(set(rows)) == len(rows)
    assert all(len(u) == 36 and u[14] == "4" and u[19] in "89ab" for u in rows)
    again = [r.u for r in df.collect()]
    assert rows == again


def test_blank_distinct_and_text(spark):
    data = [(None, None), ("", None), (" ", ""), ("x", "x")]
    df = spark.createDataFrame(data, "a string, b string")
    got = df.select(X.is_blank("a"), X.is_distinct("a", "b"), X.has_text("a")).collect()
    assert [tuple(r) for r in got] == [(True, False, False), (True, True, False),
                                        (False, True, True), (False, False, True)]


def test_too_long_ignores_trailing_spaces(spark):
    got = _one(spark, X.too_long("v", 5), [("abcde   ",), ("abcdef",), (None,)], "v string")
    assert got == [False, True, False]


def test_utc_day(spark):
    df = spark.sql("SELECT TIMESTAMP '2024-01-01 23:59:59' AS t")
    assert df.select(X.utc_day("t")).first()[0].isoformat() == "2024-01-01"
