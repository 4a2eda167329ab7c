"""Flattening of railway feature collections (GeoJSON-shaped documents)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.sources.tables import TRAIN_PROPERTIES_SCHEMA


def features(collections: DataFrame) -> DataFrame:
    """One row per element of ``features``; NULL or empty arrays give no rows."""
    return collections.select(F.explode("features").alias("f"))


def flatten_features(feature_rows: DataFrame, feature_col: str = "f") -> DataFrame:
    """Flatten rows holding one feature struct each into 23 uniquely named columns."""
    f = feature_col
    props = [F.col(f"{f}.properties.{p.name}").alias("properties_type" if p.name == "type" else p.name)
             for p in TRAIN_PROPERTIES_SCHEMA.fields]
    return feature_rows.select(
        F.col(f"{f}.geometry.coordinates").alias("coordinates"),
        F.col(f"{f}.geometry.type").alias("geometry_type"),
        *props)


def flatten_trains(collections: DataFrame) -> DataFrame:
    """One row per train with uniquely named top-level columns.

    Geometry gives ``coordinates`` and ``geometry_type``; the properties follow
    in stored order with their ``type`` named ``properties_type``. The
    feature's own ``type`` is dropped. Values are unchanged.
    """
    return flatten_features(features(collections))


def flatten_feature_lines(feature_lines: DataFrame) -> DataFrame:
    """As ``flatten_trains`` for input with one feature per row (see ``read_features_json``)."""
    return flatten_features(feature_lines.select(F.struct(*feature_lines.columns).alias("f")))


def feature_types(collections: DataFrame) -> DataFrame:
    """Distinct ``type`` values of the feature elements (NULL is a value)."""
    return features(collections).select(F.col("f.type").alias("type")).distinct()


def zone_summary(flat: DataFrame) -> DataFrame:
    """Per railway zone: trains listed, distinct train numbers, total distance, mean duration in minutes.

    A NULL zone is its own group. Map-side combining keeps a zone that holds
    a large share of trains off a single reducer.
    """
    minutes = F.col("duration_h") * 60 + F.col("duration_m")
    return (flat.groupBy("zone")
                .agg(F.count("*").alias("trains"),
                     F.countDistinct("number").alias("train_numbers"),
                     F.sum("distance").alias("total_distance"),
                     F.avg(minutes).alias("avg_duration_minutes")))
