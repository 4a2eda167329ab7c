"""Incremental repair of export files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.session import job_folder
from tiffin.sources import export
from tiffin.sources.tables import read_table, stream_table
from tiffin.streaming.common import read_output, run_to_end, start, write_batch

LISTINGS_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in export.LISTING_FIELDS)
REVIEWS_SCHEMA = "file_name string, line_no bigint, url string, review string"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string"
FILES_SCHEMA = "file_name string, batch_id bigint"


def start_restaurant_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                                   available_now: bool = False,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Repair each micro-batch of export files and append the results to ``out_dir``.

    An export file may arrive in parts. When a batch continues a file of an
    earlier one, all lines of that file that have landed are repaired anew, and
    ``current_rows`` reads each file's rows from the newest batch that holds it.
    The file source's checkpoint records which parts were read: after a restart
    none is read twice or skipped.
    """
    lines = stream_table(spark, data_dir, "export_lines", max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_name").distinct().persist()
        earlier = read_output(spark, f"{out_dir}/files", FILES_SCHEMA).where(F.col("batch_id") < batch_id)
        continued = files.join(earlier, "file_name", "left_semi")
        if not continued.isEmpty():
            landed = read_table(spark, data_dir, "export_lines").join(continued, "file_name", "left_semi")
            batch = batch.join(continued, "file_name", "left_anti").unionByName(landed)
        # Parsed once per batch, reused by the three writes.
        parsed = export.parse_records(export.record_parts(batch)).persist()
        write_batch(export.listing_rows(parsed), f"{out_dir}/listings", batch_id)
        write_batch(export.review_rows(parsed), f"{out_dir}/reviews", batch_id)
        write_batch(export.quarantine_rows(parsed), f"{out_dir}/quarantine", batch_id)
        write_batch(export.quarantine_lines(parsed), f"{out_dir}/quarantine_lines", batch_id)
        write_batch(files, f"{out_dir}/files", batch_id)
        parsed.unpersist()
        files.unpersist()

    return start(lines, on_batch, checkpoint, available_now=available_now, name="restaurant_ingest_stream")


def current_rows(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """Rows of an output table of the stream, each export file's from the newest batch that repaired it."""
    newest = read_output(spark, f"{out_dir}/files", FILES_SCHEMA).groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    rows = read_output(spark, f"{out_dir}/{table}", schema + ", batch_id bigint")
    return rows.join(newest, ["file_name", "batch_id"], "left_semi").drop("batch_id")


def restaurant_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    run = job_folder(spark, "restaurant_ingest_incremental")
    run_to_end(start_restaurant_ingest_stream(spark, data_dir, run, f"{run}/checkpoint", available_now=True))
    return current_rows(spark, run, "listings", LISTINGS_SCHEMA).select(
        "file_name", "line_no", *export.LISTING_FIELDS)
