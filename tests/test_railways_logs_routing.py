"""Railway flattening, access-log parsing and message routing."""

import datetime
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck, rows_of_spark
from tiffin.operators import features, logs, routing
from tiffin.plans import access_logs, railways, restaurants
from tiffin.sources.documents import read_collections_json

# A made-up train feature for the test.
FEATURE = {
    "type": "Feature",
    "geometry": {"type": "linestring", "coordinates": [[77.5, 12.9], [78.1, 13.0]]},
    "properties": {"number": "01234", "name": "Harbour Express", "arrival": "None", "zone": "SZ",
                   "distance": 120, "type": "Exp", "chair_car": None},
}


def write_collections(path, pretty):
    docs = [
        {"collection_id": 1, "type": "FeatureCollection", "features": [FEATURE, {**FEATURE, "geometry": None}]},
        {"collection_id": 2, "type": "FeatureCollection", "features": []},
        {"collection_id": 3, "type": "FeatureCollection", "features": None},
        {"collection_id": 4, "type": "FeatureCollection", "features": [{"type": "Feature", "properties": None}]},
    ]
    with open(path, "w") as f:
        if pretty:
            f.write(json.dumps(docs, indent=2))
        else:
            f.write("\n".join(json.dumps(d) for d in docs))


@pytest.mark.parametrize("pretty", [False, True])
def test_flatten_json_collections(spark, tmp_path, pretty):
    path = str(tmp_path / "trains.json")
    write_collections(path, pretty)
    flat = features.flatten_trains(read_collections_json(spark, path, multi_line=pretty))
    assert len(flat.columns) == 23 and len(set(flat.columns)) == 23
    rows = flat.collect()
    assert len(rows) == 3
    first = [r for r in rows if r.coordinates][0]
    assert (first.number, first.arrival, first.geometry_type, first.properties_type, first.chair_car) == (
        "01234", "None", "linestring", "Exp", None)
    assert sum(r.coordinates is None and r.number == "01234" for r in rows) == 1
    assert sum(r.number is None for r in rows) == 1
    out = str(tmp_path / "flat")
    flat.write.parquet(out)
    assert spark.read.parquet(out).count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_railway_jobs_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir)
    assert_same_rows(railways.flat_trains(spark, data_dir), con, railways.TRAIN_FLATTEN_SQL)
    assert_same_rows(railways.feature_types(spark, data_dir), con, railways.FEATURE_TYPES_SQL)


def test_access_log_examples(spark):
    # Made-up access-log lines, some deliberately malformed.
    lines = [
        '192.0.2.1 - ann [01/Jan/2024:10:00:00 +0530] "GET /a HTTP/1.1" 200 512 "-" "curl/8"',
        ' - - [01/Jan/2024:10:00:01 +0000] "GET /b HTTP/1.1" 304 - "-" "x"',
        'host.example - - [01/Jan/2024:10:00:02 +0000] "GET / HTTP/1.1" 200 1 "-" "x"',
        "garbage",
        "",
        '10.0.0.1 - - [01/Jan/2024:10:00:00 -0500] "GET /\u0001odd HTTP/1.1" 200 5 "r" "a b"',
        '10.0.0.2 - - [31/Feb/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "r" "a"',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "log_id bigint, value string")
    rows = {r.log_id: r for r in logs.parse_access_log(df).collect()}
    assert rows[0].is_valid and rows[0].ts == datetime.datetime(2024, 1, 1, 4, 30)
    assert (rows[0].ip, rows[0].user, rows[0].date_time, rows[0].request, rows[0].agent) == (
        "192.0.2.1", "ann", "[01/Jan/2024:10:00:00 +0530]", "GET /a HTTP/1.1", "curl/8")
    assert rows[1].is_valid and rows[1].ip == "" and rows[1].bytes == "-"
    assert [rows[i].is_valid for i in (2, 3, 4)] == [False, False, False]
    assert rows[3].request is None and rows[3].ts is None
    assert rows[5].request == "GET /\u0001odd HTTP/1.1" and rows[5].ts == datetime.datetime(2024, 1, 1, 15, 0)
    assert rows[6].is_valid and rows[6].ts is None
    assert sorted(r.log_id for r in logs.access_log_rejects(df).collect()) == [2, 3, 4]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_access_log_jobs_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir)
    assert_same_rows(access_logs.access_log_parse(spark, data_dir), con, access_logs.ACCESS_LOG_PARSE_SQL)
    assert_same_rows(access_logs.access_log_rejects(spark, data_dir), con, access_logs.ACCESS_LOG_REJECTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_json_round_trips(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    active = restaurants.active_listings(spark, data_dir)
    messages = routing.json_messages_by_location(active).collect()
    expected = []
    for r in active.collect():
        topic = re.sub(r"[^a-zA-Z0-9._-]", "", r.location or "")
        if topic:
            expected.append((topic, tuple(sorted((k, v) for k, v in r.asDict().items() if v is not None))))
    expected.sort()
    got = sorted((m.topic, tuple(sorted(json.loads(m.value).items()))) for m in messages)
    assert got == expected


def test_publish_keeps_a_copy_per_topic(spark, tmp_path, sf001):
    out = str(tmp_path / "pub")
    published = restaurants.run_publish_active_by_location(spark, sf001, out)
    assert rows_of_spark(published) == rows_of_spark(restaurants.publish_active_by_location(spark, sf001))
    manifest = {r.topic for r in spark.read.parquet(f"{out}/topic_manifest").collect()}
    assert manifest == {r.topic for r in published.select("topic").distinct().collect()}


def test_approx_distinct_within_five_percent(spark, sf001):
    active = restaurants.active_listings(spark, sf001)
    exact = {r.location: r.n for r in active.groupBy("location").agg(F.countDistinct("url").alias("n")).collect()}
    approx = {r.location: r.approx_restaurants
              for r in restaurants.approx_distinct_restaurants_by_location(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for location, n in exact.items():
        assert abs(approx[location] - n) <= 0.05 * n


def test_feature_per_line_input_flattens_the_same(spark, tmp_path):
    from tiffin.sources.documents import read_features_json

    collections_path = str(tmp_path / "collections.json")
    write_collections(collections_path, pretty=False)
    lines_path = tmp_path / "features.json"
    features_only = [FEATURE, {**FEATURE, "geometry": None}, {"type": "Feature", "properties": None}]
    lines_path.write_text("\n".join(json.dumps(f) for f in features_only))
    from_collections = features.flatten_trains(read_collections_json(spark, collections_path))
    from_lines = features.flatten_feature_lines(read_features_json(spark, str(lines_path)))
    assert from_lines.columns == from_collections.columns
    assert rows_of_spark(from_lines) == rows_of_spark(from_collections)
