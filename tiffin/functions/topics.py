"""Message topic names and payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a topic name may not contain: all but ASCII letters, digits, `.`, `_` and `-`.
ILLEGAL_TOPIC_CHARS = "[^a-zA-Z0-9._-]"


def topic_name(location: Column) -> Column:
    """Sanitised topic for a location: ``St. Ann`` -> ``St.Ann``; NULL stays NULL."""
    return F.regexp_replace(location, ILLEGAL_TOPIC_CHARS, "")


def is_valid_topic(topic: Column) -> Column:
    """False for NULL or empty topics, which cannot be published to."""
    return F.coalesce(F.length(topic) > 0, F.lit(False))


def row_json(*cols: str) -> Column:
    """The given columns as one JSON object text; NULL members are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
