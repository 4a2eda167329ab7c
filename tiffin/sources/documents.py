"""Readers for feature-collection documents stored as JSON or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.tables import TRAIN_COLLECTIONS_SCHEMA, TRAIN_FEATURE_SCHEMA


def read_collections_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read feature collections from JSON with the declared schema.

    One document per line by default; ``multi_line`` reads pretty-printed
    documents (each file is then one task, so prefer many files).
    """
    return spark.read.schema(TRAIN_COLLECTIONS_SCHEMA).option("multiLine", multi_line).json(path)


def read_collections_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read staged feature collections with the declared schema."""
    return spark.read.schema(TRAIN_COLLECTIONS_SCHEMA).parquet(path)


def read_features_json(spark: SparkSession, path: str) -> DataFrame:
    """Read one feature object per line (no enclosing collection), with the declared schema.

    Prefer this layout for large route sets: every feature is its own row, so
    the work spreads over many tasks instead of one task per collection.
    """
    return spark.read.schema(TRAIN_FEATURE_SCHEMA).json(path)
