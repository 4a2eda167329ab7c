"""Rating text and review payloads to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reviews of one listing are stored as `'Rated 4.0'# 'text')# ('Rated 3.5'# 'text'`;
# this separator (a literal `)# (`) splits them into one piece per review.
REVIEW_SEPARATOR = r"\)# \("
# The score of a review: `Rated `, a digit, a literal dot and a digit.
REVIEW_SCORE_PATTERN = r"Rated ([0-9]\.[0-9])"
# A decimal number; Spark's own cast also takes `NaN`, `Infinity` and `4.1f`.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Reviews a restaurant needs before its statistics are reported.
MIN_RATINGS = 30


def rate_out_of_5(rate: Column) -> Column:
    """Listing rate text to a number: ``4.1/5`` -> 4.1, ``3.9 /5`` -> 3.9.

    When the text holds a ``/``, the trimmed part before the first one is read
    as a decimal (NULL if it is not one, as for ``x/5``); otherwise, NULL
    included, the rating is 0.0.
    """
    head = F.trim(F.substring_index(rate, "/", 1))
    number = F.when(head.rlike(DECIMAL_NUMBER), head.try_cast("double"))
    return (F.when(rate.contains("/"), number)
            .otherwise(F.lit(0.0)))


def review_ratings(review: Column) -> Column:
    """All review scores of one payload, highest first.

    The payload is split at every ``)# (``; each piece contributes the first
    ``Rated d.d`` it holds (a score quoted later in the same review text is
    ignored) and pieces without one contribute nothing. NULL gives NULL.
    """
    pieces = F.split(review, REVIEW_SEPARATOR)
    scores = F.transform(
        pieces,
        lambda p: F.nullif(F.regexp_extract(p, REVIEW_SCORE_PATTERN, 1), F.lit("")).try_cast("double"))
    return F.sort_array(F.array_compact(scores), asc=False)


def ratings_mean(ratings: Column) -> Column:
    """Mean of an array of doubles; NULL for an empty or NULL array."""
    total = F.aggregate(ratings, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(ratings) > 0, total / F.size(ratings))


def decimal_rating(rate: Column) -> Column:
    """The decimal number before the first ``/``, white space around it ignored; NULL for any other text."""
    head = F.btrim(F.substring_index(rate, "/", 1), F.lit(" \t\n\x0b\f\r"))
    return F.when(rate.contains("/") & head.rlike(DECIMAL_NUMBER), head.try_cast("double"))
