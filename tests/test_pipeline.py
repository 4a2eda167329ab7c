"""The whole restaurant job writes the same tables as the individual jobs."""

from tests.helpers import rows_of_spark
from tiffin.plans import restaurants


def test_restaurant_analysis_outputs(spark, sf001, tmp_path):
    out = str(tmp_path / "analysis")
    counts = {r.output: r.rows for r in restaurants.restaurant_analysis(spark, sf001, out).collect()}
    singles = {
        "active": restaurants.active_listings(spark, sf001),
        "closed": restaurants.closed_listings(spark, sf001),
        "closures_by_area": restaurants.closures_by_area(spark, sf001),
        "top_by_cuisine": restaurants.top_by_cuisine(spark, sf001),
        "review_stats": restaurants.review_stats(spark, sf001),
        "top5_by_location_bucket": restaurants.top5_by_location_bucket(spark, sf001),
        "topic_manifest": restaurants.topic_manifest(spark, sf001),
        "topic_rejects": restaurants.topic_rejects(spark, sf001),
        "messages": restaurants.publish_active_by_location(spark, sf001),
    }
    assert counts == {name: df.count() for name, df in singles.items()}
    staged = spark.read.parquet(f"{out}/top_by_cuisine")
    assert rows_of_spark(staged) == rows_of_spark(singles["top_by_cuisine"])
    messages = spark.read.schema("value string, topic string").parquet(f"{out}/messages").select("topic", "value")
    assert rows_of_spark(messages) == rows_of_spark(singles["messages"])


def test_saved_top5_replaces_earlier_output(spark, sf001, tmp_path):
    out = str(tmp_path / "top5")
    first = restaurants.stage_top5_by_location_bucket(spark, sf001, out).count()
    second = restaurants.stage_top5_by_location_bucket(spark, sf001, out).count()
    assert first == second == restaurants.top5_by_location_bucket(spark, sf001).count()
