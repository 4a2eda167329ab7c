"""Link tests that tell open restaurants from closed ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Links of open restaurants carry the site and the city segment. This is a
# case-sensitive, unanchored Java regex: `http[s]` only matches https and every
# dot matches any one character.
ACTIVE_LINK_PATTERN = "http[s]://www.example.com/harbourton/"


def is_active_link(url: Column, pattern: str = ACTIVE_LINK_PATTERN) -> Column:
    """True when ``url`` contains a match of ``pattern``; NULL for a NULL url."""
    return url.rlike(pattern)


def is_closed_link(url: Column, pattern: str = ACTIVE_LINK_PATTERN) -> Column:
    """True when ``url`` is non-NULL and holds no match of ``pattern``; NULL for NULL."""
    return ~url.rlike(pattern)


def is_shallow_link(url: Column) -> Column:
    """Link-depth test: a link without a city segment means closed.

    Cut the link at its first ``?``, drop the first eight characters (the
    scheme), drop trailing slashes and split at every ``/``; exactly two pieces
    (host and restaurant) is shallow. Inner empty pieces count. A link of eight
    characters or fewer is not shallow; NULL stays NULL.
    """
    rest = F.substring(F.substring_index(url, "?", 1), 9, 1 << 30)
    trimmed = F.regexp_replace(rest, r"/+\z", "")
    return F.size(F.split(trimmed, "/")) == 2
