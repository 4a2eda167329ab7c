"""Plan shapes and laws: native execution, pruning, bounded top-k, partition independence."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import rows_of_spark
from tiffin.operators import cleaning, listings as ops
from tiffin.plans import access_logs, ingest, railways, restaurants
from tiffin.sources.tables import LISTING_COLUMNS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    getattr(restaurants, name) for name in (
        "ascii_clean", "distinct_listings", "rated_listings", "active_listings", "closed_listings",
        "closed_by_url_depth", "link_test_compare", "closures_by_area", "most_closed_area", "area_closure_share",
        "listing_attribute_lists", "cuisine_type_pairs", "top_by_cuisine", "top_by_cuisine_trimmed",
        "cuisine_locality_leaders", "cost_buckets", "top5_by_bucket", "top5_by_location_bucket", "top5_exact",
        "approx_distinct_restaurants_by_location", "review_rating_lists", "review_ratings", "review_stats",
        "review_stats_all", "star_distribution", "route_raw", "publish_active_by_location", "route_json",
        "route_fixed_topic", "route_keyed", "topic_manifest", "topic_rejects")
] + [ingest.export_records, ingest.parsed_export, railways.flat_trains, railways.feature_types,
     access_logs.access_log_parse, access_logs.access_log_rejects]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_run_without_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_of(restaurants.closures_by_area(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "IsNotNull(rate)" in scan and "IsNotNull(url)" in scan
    assert "ReadSchema: struct<url:string,rate:string,location:string>" in scan


def test_bounded_top_k_prunes_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(restaurants.top5_exact(spark, sf001))


def test_band_thresholds_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(restaurants.top5_by_bucket(spark, sf001))


def exchange_inputs(df):
    """Input column lists of every shuffle in the formatted plan."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    inputs = []
    for block in text.split("\n\n"):
        lines = block.strip().splitlines()
        if lines and lines[0].startswith("(") and " Exchange" in lines[0]:
            inputs += [line for line in lines if line.startswith("Input")]
    return inputs


def test_review_text_is_not_shuffled(spark, sf001):
    for job in (restaurants.review_stats, restaurants.star_distribution):
        inputs = exchange_inputs(job(spark, sf001))
        assert inputs and not any("review#" in line for line in inputs), inputs


def made_up_listing_rows():
    """Strategy for invented listing rows with odd urls, rates and locations."""
    site = st.sampled_from(["https://www.example.com/harbourton/", "http://www.example.com/harbourton/",
                            "https://www.example.com/", "HTTPS://WWW.EXAMPLE.COM/HARBOURTON/", ""])
    url = st.one_of(st.none(), st.builds(lambda s, t: s + t, site, st.text("ab/é?", max_size=6)))
    rate = st.sampled_from([None, "4.1/5", "3.9 /5", "NEW", "-", "", "x/5", "4.5é/5"])
    location = st.sampled_from([None, "Mill Road", "mill road", "Mill Road ", "Café Street", "Bāzār", "##"])
    return st.lists(st.tuples(url, rate, location), min_size=0, max_size=40)


def frame(spark, rows, partitions):
    schema = ", ".join(f"{c} string" for c in LISTING_COLUMNS)
    full = [(u, None, None, None, None, r, None, None, loc, None, None, None, None, None, "Delivery", "City")
            for u, r, loc in rows]
    return spark.createDataFrame(full, schema).repartition(partitions)


@settings(max_examples=15, deadline=None)
@given(made_up_listing_rows(), st.integers(min_value=1, max_value=6))
def test_split_law_and_partition_independence(spark, rows, partitions):
    rated = cleaning.rated(cleaning.ascii_clean(frame(spark, rows, partitions)))
    active = cleaning.active(rated).count()
    closed = cleaning.closed(rated).count()
    null_urls = rated.filter(F.col("url").isNull()).count()
    assert active + closed + null_urls == rated.count()
    single = cleaning.rated(cleaning.ascii_clean(frame(spark, rows, 1)))
    assert rows_of_spark(ops.closures_by_area(cleaning.closed(rated))) == rows_of_spark(
        ops.closures_by_area(cleaning.closed(single)))
