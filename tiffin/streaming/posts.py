"""Post streams: emit post texts in one-second batches, preview each batch, de-duplicate redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.session import job_folder
from tiffin.sources.tables import stream_table
from tiffin.streaming.common import read_output, run_to_end, start, write_batch

PREVIEW_ROWS = 10

TEXT_SCHEMA = "post_id bigint, text string"
PREVIEW_SCHEMA = "batch_id bigint, position int, post_id bigint, text string"
DEDUP_SCHEMA = "post_id bigint, created_at timestamp, author string, text string"


# ---------------------------------------------------------------- text stream

def start_post_text_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                           available_now: bool = False, max_files_per_trigger: int | None = None,
                           preview: bool = True) -> StreamingQuery:
    """Emit (post_id, text) of every delivered post, printing the first ten texts of each batch.

    A stateless map: redeliveries are separate rows. Output goes to
    ``out_dir`` batch by batch; progress is kept in ``checkpoint``.
    """
    texts = stream_table(spark, data_dir, "posts", max_files_per_trigger).select("post_id", "text", "received_at")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if preview:
            batch.orderBy("received_at").select("text").show(PREVIEW_ROWS, truncate=False)
        write_batch(batch.select("post_id", "text"), out_dir, batch_id)

    return start(texts, on_batch, checkpoint, available_now=available_now, name="post_text_stream")


def post_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post text stream over everything present (printing each batch's first ten texts); return its output."""
    run = job_folder(spark, "post_text_stream")
    run_to_end(start_post_text_stream(spark, data_dir, f"{run}/out", f"{run}/checkpoint", available_now=True))
    return read_output(spark, f"{run}/out").select("post_id", "text")


# ---------------------------------------------------------------- batch preview

def start_post_batch_preview(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                             available_now: bool = False, max_files_per_trigger: int | None = None,
                             show: bool = True) -> StreamingQuery:
    """Print - and record - the first ten post texts (by arrival) of each micro-batch."""
    posts = stream_table(spark, data_dir, "posts", max_files_per_trigger).select("post_id", "text", "received_at")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        order = ["received_at", "post_id"]
        first = (batch.orderBy(*order).limit(PREVIEW_ROWS)
                      .withColumn("position", F.row_number().over(Window.orderBy(*order)))
                      .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "position", "post_id", "text"))
        if show:
            first.select("text").show(PREVIEW_ROWS, truncate=False)
        write_batch(first, out_dir, batch_id)

    return start(posts, on_batch, checkpoint, available_now=available_now, name="post_batch_preview")


def post_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preview over everything present; return what each batch showed."""
    run = job_folder(spark, "post_batch_preview")
    run_to_end(start_post_batch_preview(spark, data_dir, f"{run}/out", f"{run}/checkpoint", available_now=True))
    return read_output(spark, f"{run}/out").select("batch_id", "position", "post_id", "text")


# ---------------------------------------------------------------- de-duplication

def earliest_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post_id: the columns of its earliest-received delivery.

    Deliveries received at the same instant are ordered by their columns
    (NULL first), so the choice is deterministic.
    """
    first = F.min(F.struct("received_at", "created_at", "author", "text")).alias("p")
    return (posts.groupBy("post_id").agg(first)
                 .select("post_id", "p.created_at", "p.author", "p.text", "p.received_at"))


def start_post_text_dedup_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                                 available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit each post once, from its earliest delivery, however late the stream delivers it again.

    The stream's state holds the first and last batch of every post ever delivered, by key and on
    disk, so a batch only touches the posts it delivers. A post is new if both are this batch. Batches
    are told apart by their start time, which a replay takes over from the checkpoint. The deliveries
    themselves pass by the state: those of new posts are reduced to the earliest and written.
    """
    posts = stream_table(spark, data_dir, "posts", max_files_per_trigger).select(
        "post_id", "created_at", "author", "text", "received_at")
    started = posts.select("post_id", F.current_timestamp().alias("batch"))
    known = started.groupBy("post_id").agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = batch.where("first_batch = last_batch").select("post_id")
        deliveries = batch.where("first_batch IS NULL").join(new, "post_id", "left_semi")
        write_batch(earliest_deliveries(deliveries).drop("received_at"), out_dir, batch_id)
        batch.unpersist()

    return start(posts.unionByName(known, allowMissingColumns=True), on_batch, checkpoint, available_now=available_now,
                 output_mode="update", name="post_text_dedup_stream", state_on_disk=True)


def post_text_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the de-duplicating stream over everything present and return its output."""
    run = job_folder(spark, "post_text_dedup_stream")
    run_to_end(start_post_text_dedup_stream(spark, data_dir, f"{run}/out", f"{run}/checkpoint",
                                            available_now=True))
    return read_output(spark, f"{run}/out", DEDUP_SCHEMA + ", batch_id bigint").select(
        "post_id", "created_at", "author", "text")


# Reference SQL (DuckDB) for the final output of the streams over a whole table.
POST_TEXT_STREAM_SQL = "SELECT post_id, text FROM posts"
POST_TEXT_DEDUP_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, created_at NULLS FIRST,
                                             author NULLS FIRST, text NULLS FIRST) AS rn FROM posts)
SELECT post_id, created_at, author, text FROM ranked WHERE rn = 1"""
