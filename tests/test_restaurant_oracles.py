"""Restaurant jobs agree with their DuckDB reference SQL on the sf0.01 and odd tables."""

import pytest

from tests.helpers import assert_same_rows, duck
from tiffin.plans import restaurants as r

CASES = {
    "ascii_clean": (r.ascii_clean, r.ASCII_CLEAN_SQL),
    "distinct_listings": (r.distinct_listings, r.DISTINCT_LISTINGS_SQL),
    "rated_listings": (r.rated_listings, r.RATED_LISTINGS_SQL),
    "active_listings": (r.active_listings, r.ACTIVE_LISTINGS_SQL),
    "closed_listings": (r.closed_listings, r.CLOSED_LISTINGS_SQL),
    "closed_by_url_depth": (r.closed_by_url_depth, r.CLOSED_BY_URL_DEPTH_SQL),
    "link_test_compare": (r.link_test_compare, r.LINK_TEST_COMPARE_SQL),
    "closures_by_area": (r.closures_by_area, r.CLOSURES_BY_AREA_SQL),
    "area_closure_share": (r.area_closure_share, r.AREA_CLOSURE_SHARE_SQL),
    "listing_attribute_lists": (r.listing_attribute_lists, r.LISTING_ATTRIBUTE_LISTS_SQL),
    "cuisine_type_pairs": (r.cuisine_type_pairs, r.CUISINE_TYPE_PAIRS_SQL),
    "top_by_cuisine": (r.top_by_cuisine, r.TOP_BY_CUISINE_SQL),
    "top_by_cuisine_trimmed": (r.top_by_cuisine_trimmed, r.TOP_BY_CUISINE_TRIMMED_SQL),
    "cuisine_locality_leaders": (r.cuisine_locality_leaders, r.CUISINE_LOCALITY_LEADERS_SQL),
    "cost_buckets": (r.cost_buckets, r.COST_BUCKETS_SQL),
    "top5_by_bucket": (r.top5_by_bucket, r.TOP5_BY_BUCKET_SQL),
    "top5_by_location_bucket": (r.top5_by_location_bucket, r.TOP5_BY_LOCATION_BUCKET_SQL),
    "top5_exact": (r.top5_exact, r.TOP5_EXACT_SQL),
    "review_rating_lists": (r.review_rating_lists, r.REVIEW_RATING_LISTS_SQL),
    "review_ratings": (r.review_ratings, r.REVIEW_RATINGS_SQL),
    "review_stats": (r.review_stats, r.REVIEW_STATS_SQL),
    "review_stats_all": (r.review_stats_all, r.REVIEW_STATS_ALL_SQL),
    "star_distribution": (r.star_distribution, r.STAR_DISTRIBUTION_SQL),
    "route_raw": (r.route_raw, r.ROUTE_RAW_SQL),
    "publish_active_by_location": (r.publish_active_by_location, r.PUBLISH_ACTIVE_BY_LOCATION_SQL),
    "route_fixed_topic": (r.route_fixed_topic, r.ROUTE_FIXED_TOPIC_SQL),
    "route_keyed": (r.route_keyed, r.ROUTE_KEYED_SQL),
    "topic_manifest": (r.topic_manifest, r.TOPIC_MANIFEST_SQL),
    "topic_rejects": (r.topic_rejects, r.TOPIC_REJECTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    import os
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
