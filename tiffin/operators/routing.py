"""Messages that publish active listings by location.

Building a message frame (``topic, key, value``) is separate from sending it,
so every frame can be inspected, tested and written to any sink. ``publish``
sends a frame with Spark's Kafka sink (at-least-once delivery, pooled
producers, one writer per partition) and can also keep a Parquet copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.topics import is_valid_topic, row_json, topic_name
from tiffin.sources.tables import LISTING_COLUMNS

DEFAULT_FIXED_TOPIC = "open_restaurants"


def messages_by_raw_location(rows: DataFrame) -> DataFrame:
    """Topic is the location text unchanged, value the url; rows without a location are skipped."""
    return rows.filter(F.col("location").isNotNull()).select(
        F.col("location").alias("topic"), F.col("url").alias("value"))


def _with_topic(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_topic", topic_name(F.col("location")))


def messages_by_location(rows: DataFrame) -> DataFrame:
    """Topic is the sanitised location, value the url; invalid topics are skipped."""
    return (_with_topic(rows).filter(is_valid_topic(F.col("_topic")))
            .select(F.col("_topic").alias("topic"), F.col("url").alias("value")))


def json_messages_by_location(rows: DataFrame, columns=LISTING_COLUMNS) -> DataFrame:
    """Value is the whole row as a JSON object (NULL members left out)."""
    return (_with_topic(rows).filter(is_valid_topic(F.col("_topic")))
            .select(F.col("_topic").alias("topic"), row_json(*columns).alias("value")))


def messages_on_fixed_topic(rows: DataFrame, topic: str = DEFAULT_FIXED_TOPIC) -> DataFrame:
    """One topic for all; the location is the key, so one area stays in one partition."""
    return rows.select(F.lit(topic).alias("topic"), F.col("location").alias("key"),
                       F.col("url").alias("value"))


def keyed_messages_by_location(rows: DataFrame) -> DataFrame:
    """Sanitised location as both topic and key, url as value."""
    return (_with_topic(rows).filter(is_valid_topic(F.col("_topic")))
            .select(F.col("_topic").alias("topic"), F.col("_topic").alias("key"),
                    F.col("url").alias("value")))


def topic_rejects(rows: DataFrame) -> DataFrame:
    """Rows whose location gives no valid topic name (NULL or empty after sanitising)."""
    return _with_topic(rows).filter(~is_valid_topic(F.col("_topic"))).drop("_topic")


def topic_manifest(rows: DataFrame, partitions: int = 1, replication: int = 1) -> DataFrame:
    """One row per distinct valid topic, with the partition and replica counts to create."""
    topics = _with_topic(rows).filter(is_valid_topic(F.col("_topic"))).select(F.col("_topic").alias("topic"))
    return (topics.distinct()
                  .withColumn("partitions", F.lit(partitions).cast("int"))
                  .withColumn("replication", F.lit(replication).cast("int")))


class KafkaTopics:
    """Topics of a broker, through the admin client that comes with Spark's Kafka connector."""

    def __init__(self, spark: SparkSession, kafka_options: dict[str, str]):
        self._jvm = spark._jvm
        settings = self._jvm.java.util.Properties()
        for key, value in kafka_options.items():
            if key.startswith("kafka."):
                settings.put(key.removeprefix("kafka."), value)
        self._client = self._jvm.org.apache.kafka.clients.admin.AdminClient.create(settings)

    def __enter__(self) -> KafkaTopics:
        return self

    def __exit__(self, *error: object) -> None:
        self._client.close()

    def names(self) -> set[str]:
        return set(self._client.listTopics().names().get())

    def create(self, topic: str, partitions: int, replication: int) -> None:
        new = self._jvm.org.apache.kafka.clients.admin.NewTopic(topic, partitions, replication)
        self._client.createTopics(self._jvm.java.util.Collections.singletonList(new)).all().get()


def create_missing_topics(manifest: DataFrame, topics: KafkaTopics) -> None:
    """Create the topics of ``manifest`` (see ``topic_manifest``) that the broker does not have yet."""
    present = topics.names()
    for row in manifest.toLocalIterator():
        if row["topic"] not in present:
            topics.create(row["topic"], row["partitions"], row["replication"])


def ensure_topics(spark: SparkSession, manifest: DataFrame, kafka_options: dict[str, str] | None) -> None:
    """Create the missing topics of ``manifest`` on the broker that ``kafka_options`` name, if any."""
    if kafka_options:
        with KafkaTopics(spark, kafka_options) as topics:
            create_missing_topics(manifest, topics)


def publish(messages: DataFrame, kafka_options: dict[str, str] | None = None,
            copy_path: str | None = None) -> None:
    """Send a message frame to Kafka and/or keep a Parquet copy.

    ``kafka_options`` are passed to the Kafka sink (at least
    ``kafka.bootstrap.servers``); the frame's ``topic`` column addresses each
    message. ``copy_path`` is replaced by this frame, sorted by topic inside
    each file: Parquet statistics then let a reader of one topic skip the
    rest, while the file count stays that of the tasks (folders per topic
    would multiply files by topics, and one task per topic would put a hot
    area's messages on a single writer).
    """
    if kafka_options:
        cols = [c for c in ("topic", "key", "value") if c in messages.columns]
        messages.select(*cols).write.format("kafka").options(**kafka_options).save()
    if copy_path:
        messages.sortWithinPartitions("topic").write.mode("overwrite").parquet(copy_path)


def read_copy(spark, copy_path: str, like: DataFrame) -> DataFrame:
    """Read a Parquet copy written by ``publish`` with the columns of frame ``like``."""
    return spark.read.schema(like.schema).parquet(copy_path).select(*like.columns)
