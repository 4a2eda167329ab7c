"""Declared schemas and readers for the staged tables.

Every reader declares its schema, so no job pays for schema inference and a
drifting file fails loudly instead of silently changing types. Tables live in
one folder as ``<name>.parquet``; the folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Staged listing columns, in table order.
LISTING_COLUMNS = (
    "url", "address", "name", "online_order", "book_table", "rate", "votes", "phone", "location",
    "rest_type", "dish_liked", "cuisines", "approx_cost_for_two_people", "menu_item",
    "listed_in_type", "listed_in_city",
)

LISTINGS_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c == "votes" else T.StringType()) for c in LISTING_COLUMNS
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("review", T.StringType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TRAIN_PROPERTIES_SCHEMA = T.StructType([
    T.StructField("arrival", T.StringType()),
    T.StructField("chair_car", T.LongType()),
    T.StructField("classes", T.StringType()),
    T.StructField("departure", T.StringType()),
    T.StructField("distance", T.LongType()),
    T.StructField("duration_h", T.LongType()),
    T.StructField("duration_m", T.LongType()),
    T.StructField("first_ac", T.LongType()),
    T.StructField("first_class", T.LongType()),
    T.StructField("from_station_code", T.StringType()),
    T.StructField("from_station_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("return_train", T.StringType()),
    T.StructField("second_ac", T.LongType()),
    T.StructField("sleeper", T.LongType()),
    T.StructField("third_ac", T.LongType()),
    T.StructField("to_station_code", T.StringType()),
    T.StructField("to_station_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("zone", T.StringType()),
])

TRAIN_FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("properties", TRAIN_PROPERTIES_SCHEMA),
])

TRAIN_COLLECTIONS_SCHEMA = T.StructType([
    T.StructField("collection_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(TRAIN_FEATURE_SCHEMA)),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

ACCESS_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "train_collections": TRAIN_COLLECTIONS_SCHEMA,
    "posts": POSTS_SCHEMA,
    "access_log": ACCESS_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one staged Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of appended Parquet files.

    The table may be one file (``<name>.parquet``) or a folder of files that
    grows over time; either way the stream uses the declared schema and picks
    up new files as they land.
    """
    from tiffin.sources.paths import is_file

    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # A file source watches folders, so watch the parent and keep only this file.
        parent, base = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def stream_json(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read JSON-lines files landing in ``path`` as a stream, with table ``name``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def parse_kafka_json(messages: DataFrame, name: str) -> DataFrame:
    """Rows of table ``name`` from Kafka records whose value is a JSON object (batch or stream)."""
    from pyspark.sql import functions as F

    parsed = F.from_json(F.col("value").cast("string"), SCHEMAS[name]).alias("row")
    return messages.select(parsed).select("row.*")
