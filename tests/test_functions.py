"""Scalar column functions on small hand-built rows, including odd values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiffin.functions import (
     is_active_link, is_closed_link, is_shallow_link, rate_out_of_5, review_ratings,
    strip_non_ascii, topic_name,
)

CITY_PATTERN = "http[s]://www.example.com/harbourton/"


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def apply(spark, fn, values, kind="string"):
    return [r[0] for r in one_column(spark, values, kind).select(fn(F.col("x"))).collect()]


def test_strip_non_ascii(spark):
    # Made-up values, including deliberately broken escape text.
    values = ["Café", "a\\x83b", "a\\xc3b", "a\\xé83b", "tab\there", None, "\\x83\\xc3", "日本 Bar 🍜", "\\x\\x1234"]
    assert apply(spark, strip_non_ascii, values) == [
        "Caf", "ab", "a\\xc3b", "ab", "tab\there", None, "\\xc3", " Bar ", "\\x34"]


def test_rate_out_of_5(spark):
    values = ["4.1/5", "3.9 /5", "NEW", "-", "4.1", "", None, "x/5", " 4.5 / 5"]
    assert apply(spark, rate_out_of_5, values) == [4.1, 3.9, 0.0, 0.0, 0.0, 0.0, 0.0, None, 4.5]


def test_review_ratings(spark):
    values = [
        "'Rated 3.0'# 'ok')# ('Rated 5.0'# 'top'",
        "'Rated 2.0'# 'a friend Rated 5.0'",
        "None# 'no score'",
        "'Rated 4x5'# 'x'",
        None,
        "'Rated 1.0'# 'RATED|  fine')# ('Rated 1.0'# 'again')# ('Rated 4.5'# 'café ✓'",
    ]
    assert apply(spark, review_ratings, values) == [[5.0, 3.0], [2.0], [], [], None, [4.5, 1.0, 1.0]]


def test_topic_name(spark):
    assert apply(spark, topic_name, ["St. Marks Road", "A B", "AB", "###", None, "Mill_Road-2"]) == [
        "St.MarksRoad", "AB", "AB", "", None, "Mill_Road-2"]


@pytest.mark.parametrize("url,active,shallow", [
    ("https://www.example.com/harbourton/a?x=1/2", True, False),
    ("https://www.example.com/a?x=1/2", False, True),
    ("https://www.example.com/a/", False, True),
    ("https://www.example.com/othercity/a", False, False),
    ("http://www.example.com/harbourton/a", False, False),
    ("https://www.example.com/harbourton/", True, True),
    ("HTTPS://WWW.EXAMPLE.COM/HARBOURTON/a", False, False),
    ("https://wwwXexample.com/harbourton/a", True, False),
    ("https://", False, False),
])
def test_link_tests(spark, url, active, shallow):
    row = one_column(spark, [url]).select(
        is_active_link(F.col("x"), CITY_PATTERN), is_closed_link(F.col("x"), CITY_PATTERN),
        F.coalesce(is_shallow_link(F.col("x")), F.lit(False))).first()
    assert (row[0], row[1], row[2]) == (active, not active, shallow)


def test_null_link_is_neither(spark):
    row = one_column(spark, [None]).select(
        is_active_link(F.col("x"), CITY_PATTERN), is_closed_link(F.col("x"), CITY_PATTERN),
        is_shallow_link(F.col("x"))).first()
    assert tuple(row) == (None, None, None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_cleaned_text_is_ascii(spark, texts):
    for value in apply(spark, strip_non_ascii, texts):
        assert all(ord(ch) < 128 for ch in value)
