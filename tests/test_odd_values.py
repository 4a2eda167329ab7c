"""Values that casts, patterns and CSV writers easily get wrong. All inputs are made up for the tests."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tiffin.functions.access_log import access_log_field, is_access_log_line
from tiffin.functions.ratings import rate_out_of_5
from tiffin.operators.listings import approx_distinct_by_location
from tiffin.plans import ingest
from tiffin.sources import export
from tiffin.sources.csv_files import read_headed_csv, write_headed_csv


def test_only_decimal_numbers_are_ratings(spark):
    texts = ["4.1/5", "3.9 /5", "NaN/5", "4.1f/5", "Infinity/5", "1e1/5", "NEW"]
    rows = spark.createDataFrame([(t,) for t in texts], "rate string").select(rate_out_of_5(F.col("rate"))).collect()
    assert [r[0] for r in rows] == [4.1, 3.9, None, None, None, None, 0.0]


def test_csv_keeps_outer_white_space(spark, tmp_path):
    rows = [(" lead", "trail "), ("\ttab", "a,b ")]
    write_headed_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "t"))
    assert sorted(map(tuple, read_headed_csv(spark, str(tmp_path / "t")).collect())) == sorted(rows)


def test_access_log_line_may_hold_line_separators(spark):
    line = '1.2.3.4 - - [01/Jan/2026:10:00:00 +0000] "GET /a b\r HTTP/1.1" 200 5 "-" "x\u0085y"'
    row = spark.createDataFrame([(line,)], "v string").select(
        is_access_log_line(F.col("v")), access_log_field(F.col("v"), "request"), access_log_field(F.col("v"), "agent")).first()
    assert tuple(row) == (True, "GET /a b\r HTTP/1.1", "x\u0085y")


def test_small_areas_are_counted_within_five_percent(spark):
    rows = spark.range(24_000).select((F.col("id") % 2000).cast("string").alias("location"), F.concat(F.lit("u"), "id").alias("url"))
    counts = approx_distinct_by_location(rows)
    assert counts.where(F.abs(F.col("approx_restaurants") - 12) > 0.6).count() == 0


def test_padded_csv_headers_are_trimmed(spark, tmp_path):
    (tmp_path / "t.csv").write_text(" url ,name\t, votes\nu, n ,3\n")
    assert read_headed_csv(spark, str(tmp_path), infer_schema=True).columns == ["url", "name", "votes"]


def test_csv_round_trip_returns_both_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    back = ingest.csv_roundtrip(spark, data_dir)
    parsed = ingest.parsed_export(spark, data_dir)
    want = ((r.url, r.review) for r in export.review_rows(parsed).collect())
    got = back.where("source_table = 'reviews'").select("url", "review").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert back.where("source_table = 'listings'").count() == export.listing_rows(parsed).count()
