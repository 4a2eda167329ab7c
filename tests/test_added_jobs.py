"""Jobs beyond the core restaurant pipeline agree with their DuckDB reference SQL."""

import os

import pytest

from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck
from tiffin.plans import access_logs, posts, railways, restaurants
from tiffin.streaming import posts as post_streams

CASES = {
    "cuisine_popularity": (restaurants.cuisine_popularity, restaurants.CUISINE_POPULARITY_SQL),
    "price_band_mix": (restaurants.price_band_mix, restaurants.PRICE_BAND_MIX_SQL),
    "area_specialities": (restaurants.area_specialities, restaurants.AREA_SPECIALITIES_SQL),
    "review_stats_by_location": (restaurants.review_stats_by_location, restaurants.REVIEW_STATS_BY_LOCATION_SQL),
    "crawler_share": (access_logs.crawler_share, access_logs.CRAWLER_SHARE_SQL),
    "train_zone_summary": (railways.train_zone_summary, railways.TRAIN_ZONE_SUMMARY_SQL),
    "access_log_hourly": (access_logs.access_log_hourly, access_logs.ACCESS_LOG_HOURLY_SQL),
    "post_volume_by_author": (posts.post_volume_by_author, posts.POST_VOLUME_BY_AUTHOR_SQL),
    "post_text_stream": (post_streams.post_text_stream, post_streams.POST_TEXT_STREAM_SQL),
    "post_text_dedup_stream": (post_streams.post_text_dedup_stream, post_streams.POST_TEXT_DEDUP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("name", ["access_log_hourly", "post_volume_by_author"])
def test_results_do_not_depend_on_session_time_zone(spark, name):
    data_dir = os.path.join(data_root(), "sf0.01")
    job, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
