"""Listing cleaning and the open/closed split.

The restaurant jobs all start from the same chain: every column cleaned to
ASCII text, unrated rows dropped, then rows split by a link test. Each step is
a narrow projection or filter, so Catalyst fuses the chain into one
whole-stage-codegen span over the scan and prunes columns a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.links import ACTIVE_LINK_PATTERN, is_active_link, is_closed_link, is_shallow_link
from tiffin.functions.text import strip_non_ascii


def ascii_clean(df: DataFrame) -> DataFrame:
    """Every column as text with non-ASCII characters and ``\\xNN`` escapes removed.

    Column names and order are kept; numbers become their decimal text; NULL
    stays NULL; nothing is trimmed.
    """
    return df.select([strip_non_ascii(F.col(c).cast("string")).alias(c) for c in df.columns])


def rated(df: DataFrame) -> DataFrame:
    """Rows that carry any rating text (``NEW``, ``-`` and empty text count).

    Works before or after ``ascii_clean``: cleaning never turns a value into
    NULL or NULL into a value. Before it, the test reaches the Parquet scan.
    """
    return df.filter(F.col("rate").isNotNull())


def with_url(df: DataFrame) -> DataFrame:
    """Rows with a url (before or after cleaning, as for ``rated``)."""
    return df.filter(F.col("url").isNotNull())


def active(df: DataFrame, pattern: str = ACTIVE_LINK_PATTERN) -> DataFrame:
    """Rows whose url matches the open-restaurant link pattern."""
    return df.filter(is_active_link(F.col("url"), pattern))


def closed(df: DataFrame, pattern: str = ACTIVE_LINK_PATTERN) -> DataFrame:
    """Rows with a url that does not match the open-restaurant link pattern."""
    return df.filter(is_closed_link(F.col("url"), pattern))


def closed_by_depth(df: DataFrame) -> DataFrame:
    """Rows whose url is shallow (no city segment), the alternative closure rule."""
    return df.filter(is_shallow_link(F.col("url")))


def with_link_flags(df: DataFrame, pattern: str = ACTIVE_LINK_PATTERN) -> DataFrame:
    """Add ``closed_by_pattern`` and ``closed_by_depth`` for rows with a url."""
    return (df.filter(F.col("url").isNotNull())
              .withColumn("closed_by_pattern", is_closed_link(F.col("url"), pattern))
              .withColumn("closed_by_depth", F.coalesce(is_shallow_link(F.col("url")), F.lit(False))))
