"""Streams equal their batch jobs, also when stopped and restarted from the checkpoint."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.helpers import rows_of_spark
from tiffin.plans import access_logs, ingest, restaurants
from tiffin.sources import export
from tiffin.streaming import access_log as access_log_stream
from tiffin.streaming import ingest as ingest_stream
from tiffin.streaming import listings as listing_streams
from tiffin.streaming import posts as post_streams
from tiffin.streaming.common import read_output, run_to_end


def land(table_dir, name, table, parts, first_part):
    """Write rows of ``table`` as files ``first_part``.. of folder ``<name>.parquet`` (files that 'arrive')."""
    folder = os.path.join(table_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        chunk = table.slice(i * size, size)
        if chunk.num_rows:
            pq.write_table(chunk, os.path.join(folder, f"part-{first_part + i:04d}.parquet"))


def two_landings(tmp_path, name):
    """Split the sf0.01 table in halves: the first lands before the stream starts, the second after a stop."""
    table = pq.read_table(os.path.join(data_root(), "sf0.01", f"{name}.parquet"))
    half = table.num_rows // 2
    src = tmp_path / "landing"
    land(src, name, table.slice(0, half), 2, 0)
    return src, lambda: land(src, name, table.slice(half), 2, 10)


def run_twice(start, src, second_landing, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    run_to_end(start(str(src), out, checkpoint))
    second_landing()
    run_to_end(start(str(src), out, checkpoint))
    return out


def test_post_text_stream_restart(spark, tmp_path):
    src, later = two_landings(tmp_path, "posts")
    out = run_twice(lambda s, o, c: post_streams.start_post_text_stream(spark, s, o, c, available_now=True,
                                                                        preview=False), src, later, tmp_path)
    got = rows_of_spark(read_output(spark, out).select("post_id", "text"))
    posts = spark.read.parquet(os.path.join(data_root(), "sf0.01", "posts.parquet"))
    assert got == rows_of_spark(posts.select("post_id", "text"))


def test_access_log_stream_restart(spark, tmp_path):
    src, later = two_landings(tmp_path, "access_log")
    out = run_twice(lambda s, o, c: access_log_stream.start_access_log_stream(spark, s, o, c, available_now=True),
                    src, later, tmp_path)
    sf = os.path.join(data_root(), "sf0.01")
    parsed = read_output(spark, f"{out}/parsed").drop("batch_id")
    assert rows_of_spark(parsed) == rows_of_spark(access_logs.access_log_parse(spark, sf))
    rejects = read_output(spark, f"{out}/rejects").drop("batch_id")
    assert rows_of_spark(rejects) == rows_of_spark(access_logs.access_log_rejects(spark, sf))


def test_closures_by_area_stream_restart(spark, tmp_path):
    src, later = two_landings(tmp_path, "listings")
    out = run_twice(lambda s, o, c: listing_streams.start_closures_by_area_stream(
        spark, s, o + "/counts", c, available_now=True), src, later, tmp_path)
    got = listing_streams.latest_counts(spark, f"{out}/counts")
    want = restaurants.closures_by_area(spark, os.path.join(data_root(), "sf0.01"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_publish_active_stream_restart(spark, tmp_path):
    src, later = two_landings(tmp_path, "listings")
    out = run_twice(lambda s, o, c: listing_streams.start_publish_active_stream(spark, s, o, c, available_now=True),
                    src, later, tmp_path)
    sf = os.path.join(data_root(), "sf0.01")
    got = read_output(spark, f"{out}/messages").select("topic", "value")
    assert rows_of_spark(got) == rows_of_spark(restaurants.publish_active_by_location(spark, sf))
    rejects = read_output(spark, f"{out}/rejects").drop("batch_id")
    assert rows_of_spark(rejects) == rows_of_spark(restaurants.topic_rejects(spark, sf))


def test_ingest_stream_equals_batch(spark, tmp_path):
    sf = os.path.join(data_root(), "sf0.01")
    src = tmp_path / "landing"
    land(src, "export_lines", pq.read_table(os.path.join(sf, "export_lines.parquet")), 1, 0)
    out = str(tmp_path / "out")
    run_to_end(ingest_stream.start_restaurant_ingest_stream(spark, str(src), out, str(tmp_path / "ck"),
                                                            available_now=True))
    got = read_output(spark, f"{out}/listings").drop("batch_id")
    assert rows_of_spark(got) == rows_of_spark(ingest.parsed_export(spark, sf).transform(
        lambda df: df.filter("reason IS NULL OR reason = 'review_payload'")).select(*got.columns))


def test_export_file_in_two_parts_across_restart(spark, tmp_path):
    """Every export file is cut in the middle; the second part lands after a stop."""
    sf = os.path.join(data_root(), "sf0.001")
    lines = pq.read_table(os.path.join(sf, "export_lines.parquet"))
    half = (lines.to_pandas().groupby("file_name").line_no.rank(pct=True) <= 0.5).to_numpy()
    src = tmp_path / "landing"
    land(src, "export_lines", lines.filter(half), 1, 0)
    out = run_twice(lambda s, o, c: ingest_stream.start_restaurant_ingest_stream(spark, s, o, c, available_now=True),
                    src, lambda: land(src, "export_lines", lines.filter(~half), 1, 10), tmp_path)
    parsed = ingest.parsed_export(spark, sf).cache()
    for table, schema, want in (
        ("listings", ingest_stream.LISTINGS_SCHEMA, export.listing_rows(parsed)),
        ("reviews", ingest_stream.REVIEWS_SCHEMA, export.review_rows(parsed)),
        ("quarantine", ingest_stream.QUARANTINE_SCHEMA, export.quarantine_rows(parsed)),
    ):
        assert rows_of_spark(ingest_stream.current_rows(spark, out, table, schema)) == rows_of_spark(want)


def made_up_posts():
    """Invented posts: redeliveries with different text, in one file and across files."""
    t0 = datetime.datetime(2026, 1, 1, 10, 0, tzinfo=datetime.timezone.utc)
    minute = datetime.timedelta(minutes=1)
    first = [  # post_id, text, received offset (minutes)
        (1, "first delivery", 0), (2, "only once", 1), (1, "redelivered copy", 3),
        (3, None, 2), (4, "late post", 4), (6, "before the hour", 55),
    ]
    second = [(3, "redelivered null", 8), (5, "new", 9), (4, "again", 12), (6, "after the hour", 63)]

    def table(rows):
        return pa.table({
            "post_id": pa.array([r[0] for r in rows], pa.int64()),
            "created_at": pa.array([t0 - datetime.timedelta(days=2 if r[0] == 4 else 0) for r in rows],
                                   pa.timestamp("us", tz="UTC")),
            "author": pa.array([f"user_{r[0]}" for r in rows]),
            "lang": pa.array(["en"] * len(rows)),
            "text": pa.array([r[1] for r in rows]),
            "received_at": pa.array([t0 + r[2] * minute for r in rows], pa.timestamp("us", tz="UTC")),
        })
    return table(first), table(second)


def test_dedup_keeps_earliest_delivery_across_restart(spark, tmp_path):
    first, second = made_up_posts()
    src = tmp_path / "landing"
    land(src, "posts", first, 1, 0)
    out = run_twice(lambda s, o, c: post_streams.start_post_text_dedup_stream(spark, s, o, c, available_now=True),
                    src, lambda: land(src, "posts", second, 1, 10), tmp_path)
    got = {r.post_id: r.text for r in read_output(spark, out).collect()}
    assert got == {1: "first delivery", 2: "only once", 3: None, 4: "late post", 5: "new", 6: "before the hour"}


def test_dedup_over_many_batches_days_and_a_restart(spark, tmp_path):
    """Made-up posts, one file a batch and a day: every third repeats the post of the file five batches before."""
    t0 = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    src = tmp_path / "landing"

    def arrive(numbers):
        for n in numbers:
            post = n - 5 if n % 3 == 0 and n > 5 else n
            at = pa.array([t0 + datetime.timedelta(days=n)], pa.timestamp("us", tz="UTC"))
            land(src, "posts", pa.table({"post_id": [post], "created_at": at, "author": ["a"], "lang": ["en"],
                                         "text": [f"delivery {n}"], "received_at": at}), 1, n)
            path = src / "posts.parquet" / f"part-{n:04d}.parquet"
            os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))

    arrive(range(1, 8))
    out = run_twice(lambda s, o, c: post_streams.start_post_text_dedup_stream(
        spark, s, o, c, available_now=True, max_files_per_trigger=1), src, lambda: arrive(range(8, 14)), tmp_path)
    got = sorted(r.text for r in read_output(spark, out).collect())
    assert got == sorted(f"delivery {n}" for n in range(1, 14) if n % 3 or n < 5)
    assert list(tmp_path.rglob("*.changelog")), "seen posts are kept on disk and saved by change"


def test_a_damaged_output_table_is_no_empty_one(spark, tmp_path):
    from pyspark.errors import AnalysisException

    assert read_output(spark, str(tmp_path / "none"), "a bigint").count() == 0
    (tmp_path / "t" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "t" / "batch_id=0" / "part.parquet").write_text("damaged")
    with pytest.raises(Exception) as failure:
        read_output(spark, str(tmp_path / "t"), "a bigint").collect()
    assert not isinstance(failure.value, AnalysisException)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_whole_table(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(post_streams.post_text_dedup_stream(spark, data_dir))
    pdf = pq.read_table(os.path.join(data_dir, "posts.parquet")).to_pandas()
    earliest = pdf.sort_values(["post_id", "received_at"], kind="stable").groupby("post_id").head(1)
    assert len(got) == pdf.post_id.nunique()
    want = {r.post_id: (r.author, r.text if isinstance(r.text, str) else None) for r in earliest.itertuples()}
    ties = pdf.groupby("post_id").received_at.apply(lambda s: (s == s.min()).sum() > 1)
    for post_id, _, author, text in got:
        if not ties[post_id]:
            assert (author, text) == want[post_id]


def test_post_stream_from_json_files(spark, tmp_path):
    from tiffin.sources.tables import stream_json

    landing = tmp_path / "json"
    landing.mkdir()
    # Invented posts, one JSON object per line.
    (landing / "a.json").write_text(
        '{"post_id": 1, "text": "héllo\\nworld", "received_at": "2026-01-01T00:00:00Z"}\n'
        '{"post_id": 2, "text": null, "received_at": "2026-01-01T00:00:01Z"}\n')
    query = (stream_json(spark, str(landing), "posts").select("post_id", "text")
             .writeStream.format("memory").queryName("json_posts").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(map(tuple, spark.sql("SELECT * FROM json_posts").collect()), key=str) == [
        (1, "héllo\nworld"), (2, None)]


def test_kafka_json_values_parse(spark):
    from tiffin.sources.tables import parse_kafka_json

    # Invented Kafka records: the value carries one access-log row as JSON.
    messages = spark.createDataFrame([(b'{"log_id": 7, "value": "garbage"}',)], "value binary")
    assert [tuple(r) for r in parse_kafka_json(messages, "access_log").collect()] == [(7, None, "garbage")]


def test_batch_preview_shows_first_ten_arrivals_of_each_batch(spark, tmp_path):
    src, later = two_landings(tmp_path, "posts")
    out = run_twice(lambda s, o, c: post_streams.start_post_batch_preview(spark, s, o, c, available_now=True,
                                                                          show=False), src, later, tmp_path)
    shown = read_output(spark, out).collect()
    batches = sorted({r.batch_id for r in shown})
    assert len(batches) == 2
    landed = pq.read_table(str(src / "posts.parquet")).to_pandas()
    half = len(pq.read_table(os.path.join(data_root(), "sf0.01", "posts.parquet"))) // 2
    for batch_id, rows in zip(batches, (landed.iloc[:half], landed.iloc[half:])):
        first = rows.sort_values(["received_at", "post_id"]).head(10)
        got = sorted((r.position, r.post_id) for r in shown if r.batch_id == batch_id)
        assert got == list(enumerate(first.post_id.tolist(), start=1))
