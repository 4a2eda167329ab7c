"""Listing streams: live closure counts per area and continuous publishing by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.links import ACTIVE_LINK_PATTERN
from tiffin.operators import cleaning, routing
from tiffin.session import job_folder, kafka_settings
from tiffin.sources.tables import stream_table
from tiffin.streaming.common import read_output, run_to_end, start, write_batch

COUNTS_SCHEMA = "location string, count bigint"
MESSAGES_SCHEMA = "topic string, value string"


def _rated_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return cleaning.ascii_clean(cleaning.rated(stream_table(spark, data_dir, "listings", max_files_per_trigger)))


# ---------------------------------------------------------------- closures per area

def start_closures_by_area_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                                  pattern: str = ACTIVE_LINK_PATTERN,
                                  available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep running closed-row counts per area in the checkpoint's state store.

    Every batch writes the full count table (one row per area) to a folder of its
    own below ``out_dir``, and ``latest_counts`` reads the newest complete one.
    """
    counts = cleaning.closed(_rated_stream(spark, data_dir, max_files_per_trigger), pattern).groupBy("location").count()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return start(counts, on_batch, checkpoint, output_mode="complete", available_now=available_now,
                 name="closures_by_area_stream")


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count table that the newest batch of the closure stream wrote."""
    counts = read_output(spark, out_dir, COUNTS_SCHEMA + ", batch_id bigint")
    newest = counts.agg(F.max("batch_id")).first()[0]
    return counts.where(F.col("batch_id") == newest).drop("batch_id")


def closures_by_area_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = job_folder(spark, "closures_by_area_stream")
    run_to_end(start_closures_by_area_stream(spark, data_dir, f"{run}/counts", f"{run}/checkpoint",
                                             available_now=True))
    return latest_counts(spark, f"{run}/counts").orderBy(F.desc("count"))


# ---------------------------------------------------------------- publishing

def start_publish_active_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                                kafka_options: dict[str, str] | None = None,
                                pattern: str = ACTIVE_LINK_PATTERN,
                                available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish active listings by location as rows arrive.

    Each batch sends its messages to Kafka when ``kafka_options`` or the session name a broker (at
    least once: a replayed batch is sent again) and replaces its own batch
    folder in ``out_dir/messages`` and ``out_dir/rejects``, so those tables
    count every listing row once.
    """
    active = cleaning.active(_rated_stream(spark, data_dir, max_files_per_trigger), pattern)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        messages = routing.messages_by_location(batch)
        routing.publish(messages, kafka_options or kafka_settings(spark))
        write_batch(messages, f"{out_dir}/messages", batch_id)
        write_batch(routing.topic_rejects(batch), f"{out_dir}/rejects", batch_id)
        batch.unpersist()

    return start(active, on_batch, checkpoint, available_now=available_now, name="publish_active_stream")


def publish_active_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = job_folder(spark, "publish_active_stream")
    run_to_end(start_publish_active_stream(spark, data_dir, run, f"{run}/checkpoint", available_now=True))
    return read_output(spark, f"{run}/messages", MESSAGES_SCHEMA + ", batch_id bigint").select("topic", "value")
