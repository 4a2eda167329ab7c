"""Continuous access-log parsing with a rejects output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators import logs
from tiffin.session import job_folder
from tiffin.sources.tables import stream_table
from tiffin.streaming.common import read_output, run_to_end, start, write_batch

PARSED_SCHEMA = ("log_id bigint, ip string, client string, user string, date_time string, request string, "
                 "status string, bytes string, referer string, agent string, ts timestamp, is_valid boolean")


def start_access_log_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                            available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse lines as they are collected (late lines included: parsing keeps no state).

    Each batch appends its parsed rows to ``out_dir/parsed`` and its invalid
    lines to ``out_dir/rejects``.
    """
    lines = stream_table(spark, data_dir, "access_log", max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(logs.parse_access_log(batch), f"{out_dir}/parsed", batch_id)
        write_batch(logs.access_log_rejects(batch).select("log_id", "received_at", "value"),
                    f"{out_dir}/rejects", batch_id)
        batch.unpersist()

    return start(lines, on_batch, checkpoint, available_now=available_now, name="access_log_stream")


def access_log_stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    run = job_folder(spark, "access_log_stream_parse")
    run_to_end(start_access_log_stream(spark, data_dir, run, f"{run}/checkpoint", available_now=True))
    return read_output(spark, f"{run}/parsed", PARSED_SCHEMA + ", batch_id bigint").select(
        *[c.split()[0] for c in PARSED_SCHEMA.split(", ")])
