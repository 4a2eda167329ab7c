"""Output folders, Kafka settings and topic creation taken from the session."""

import os

import pytest

from tests.conftest import data_root
from tests.helpers import rows_of_spark
from tiffin.operators import routing
from tiffin.plans import access_logs, posts, restaurants
from tiffin.session import OUTPUT_ROOT_KEY, job_folder, kafka_settings
from tiffin.streaming import posts as post_streams


@pytest.fixture
def output_root(spark, tmp_path):
    spark.conf.set(OUTPUT_ROOT_KEY, str(tmp_path))
    yield tmp_path
    spark.conf.unset(OUTPUT_ROOT_KEY)


def test_jobs_replace_or_resume_below_the_output_root(spark, output_root):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert job_folder(spark, "x") == job_folder(spark, "x") == f"{output_root}/x"
    for job in (restaurants.stage_top5_by_location_bucket, post_streams.post_text_stream):
        first = rows_of_spark(job(spark, data_dir))
        assert first and rows_of_spark(job(spark, data_dir)) == first


def test_kafka_settings_of_the_session(spark):
    assert kafka_settings(spark) == {}
    spark.conf.set("spark.tiffin.kafka.bootstrap.servers", "broker.example.com:9092")
    try:
        assert kafka_settings(spark) == {"kafka.bootstrap.servers": "broker.example.com:9092"}
    finally:
        spark.conf.unset("spark.tiffin.kafka.bootstrap.servers")


def test_only_missing_topics_are_created(spark):
    class Broker:  # stands in for a broker's admin client
        created = []

        def names(self):
            return {"here"}

        def create(self, *topic):
            self.created.append(topic)

    manifest = spark.createDataFrame([("here", 1, 1), ("new", 2, 3)], "topic string, partitions int, replication int")
    routing.create_missing_topics(manifest, Broker())
    assert Broker.created == [("new", 2, 3)]


def test_the_manifest_job_creates_missing_topics(spark, monkeypatch):
    class Broker:  # stands in for a broker's admin client
        made = set()

        def __init__(self, spark, options):
            assert options == {"kafka.bootstrap.servers": "broker.example.com:9092"}

        def __enter__(self):
            return self

        def __exit__(self, *error):
            pass

        def names(self):
            return set(self.made)

        def create(self, topic, partitions, replication):
            assert topic not in self.made
            self.made.add(topic)

    monkeypatch.setattr(routing, "KafkaTopics", Broker)
    data_dir = os.path.join(data_root(), "sf0.001")
    for _ in range(2):
        manifest = restaurants.topic_manifest(spark, data_dir, {"kafka.bootstrap.servers": "broker.example.com:9092"})
        assert Broker.made == {r.topic for r in manifest.collect()} != set()


def test_plans_read_and_parse_only_what_they_need(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = posts.post_volume_by_author(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "text#" not in plan.split("Project")[-1].split("Relation")[0]
    plan = access_logs.access_log_hourly(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Generate"):]
    assert "Filter" not in below
