"""Railway jobs over ``train_collections`` (one feature collection per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import features as ops, networks, traffic
from tiffin.session import job_folder
from tiffin.sources.documents import read_collections_parquet
from tiffin.sources.tables import table_path


def collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collections_parquet(spark, table_path(data_dir, "train_collections"))


def flat_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per train, 23 uniquely named columns (lazy, not staged)."""
    return ops.flatten_trains(collections(spark, data_dir))


def stage_flat_trains(spark: SparkSession, data_dir: str, out_path: str, preview: bool = True) -> DataFrame:
    """Write the flat trains as Parquet (replacing ``out_path``), optionally show 20 rows and the schema."""
    ops.flatten_trains(collections(spark, data_dir)).write.mode("overwrite").parquet(out_path)
    staged = spark.read.parquet(out_path)
    if preview:
        staged.show(20, truncate=True)
        staged.printSchema()
    return staged


def train_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and stage the railway collections, show 20 rows and the schema; return the staged rows."""
    return stage_flat_trains(spark, data_dir, f"{job_folder(spark, 'train_flatten')}/trains")


def feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feature type values over all collections."""
    return ops.feature_types(collections(spark, data_dir))


def train_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains, distinct train numbers, distance and mean duration per railway zone."""
    return ops.zone_summary(flat_trains(spark, data_dir))


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest distance by rail from each station to every other one that trains lead to, with changes."""
    return networks.shortest_distances(networks.train_links(flat_trains(spark, data_dir)))


def rail_traffic_map(spark: SparkSession, data_dir: str, cell_degrees: float = 0.25) -> DataFrame:
    """Trains that run through each part of the country."""
    return traffic.traffic_map(flat_trains(spark, data_dir), cell_degrees)


TRAIN_FLATTEN_SQL = """
SELECT f.geometry.coordinates AS coordinates, f.geometry.type AS geometry_type,
       f.properties.arrival AS arrival, f.properties.chair_car AS chair_car, f.properties.classes AS classes,
       f.properties.departure AS departure, f.properties.distance AS distance,
       f.properties.duration_h AS duration_h, f.properties.duration_m AS duration_m,
       f.properties.first_ac AS first_ac, f.properties.first_class AS first_class,
       f.properties.from_station_code AS from_station_code, f.properties.from_station_name AS from_station_name,
       f.properties.name AS name, f.properties.number AS number, f.properties.return_train AS return_train,
       f.properties.second_ac AS second_ac, f.properties.sleeper AS sleeper, f.properties.third_ac AS third_ac,
       f.properties.to_station_code AS to_station_code, f.properties.to_station_name AS to_station_name,
       f.properties.type AS properties_type, f.properties.zone AS zone
FROM (SELECT unnest(features) AS f FROM train_collections)"""
FEATURE_TYPES_SQL = "SELECT DISTINCT f.type AS type FROM (SELECT unnest(features) AS f FROM train_collections)"
TRAIN_ZONE_SUMMARY_SQL = f"""
SELECT zone, CAST(count(*) AS BIGINT) AS trains, CAST(count(DISTINCT number) AS BIGINT) AS train_numbers,
       CAST(sum(distance) AS BIGINT) AS total_distance, avg(duration_h * 60 + duration_m) AS avg_duration_minutes
FROM ({TRAIN_FLATTEN_SQL}) GROUP BY zone"""

STATION_DISTANCES_SQL = f"""
WITH RECURSIVE links AS (
  SELECT from_station_code AS a, to_station_code AS b, min(distance) AS d FROM ({TRAIN_FLATTEN_SQL})
  WHERE distance >= 0 AND from_station_code IS NOT NULL AND to_station_code IS NOT NULL GROUP BY 1, 2),
ways(a, b, d) USING KEY (a, b) AS (
  SELECT a, b, d FROM links
  UNION
  SELECT w.a, l.b, min(w.d + l.d) FROM ways w JOIN links l ON w.b = l.a
  LEFT JOIN recurring.ways known ON known.a = w.a AND known.b = l.b
  WHERE known.d IS NULL OR w.d + l.d < known.d GROUP BY 1, 2)
SELECT a AS from_station_code, b AS to_station_code, d AS distance FROM ways WHERE a != b"""
