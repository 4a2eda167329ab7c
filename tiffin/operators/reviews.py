"""Review ratings, per-restaurant statistics and star distributions.

Review payloads are long (hundreds of reviews per listing), so every job
reduces the text to a small array of scores - or to four numbers - *before* it
shuffles or joins, and never carries the text across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.ratings import MIN_RATINGS, ratings_mean, review_ratings
from tiffin.functions.text import strip_non_ascii


def with_ratings(reviews: DataFrame) -> DataFrame:
    """Add ``ratings``: the payload's scores, highest first (NULL review -> NULL)."""
    return reviews.withColumn("ratings", review_ratings(F.col("review")))


def exploded_ratings(reviews: DataFrame) -> DataFrame:
    """One row per score of every review row: url, 1-based position, stars."""
    return (reviews.select("url", F.posexplode(review_ratings(F.col("review"))).alias("pos", "stars"))
                   .select("url", (F.col("pos") + 1).cast("bigint").alias("position"), "stars"))


def review_summaries(reviews: DataFrame) -> DataFrame:
    """Per review row: the join key (cleaned url), rating count and statistics.

    The scores are parsed once per row and summarised in place - no shuffle,
    and the payload text never crosses the network. The summary struct is
    expanded with a generator, so a later filter on the count stays above
    the parse instead of being inlined into it (which would parse twice).
    """
    scored = reviews.select(strip_non_ascii(F.col("url")).alias("clean_url"),
                            review_ratings(F.col("review")).alias("_ratings"))
    ratings = F.col("_ratings")
    stats = F.struct(F.coalesce(F.size(ratings), F.lit(0)).cast("bigint").alias("n_ratings"),
                     ratings_mean(ratings).alias("avg_rating"),
                     F.array_min(ratings).alias("min_rating"),
                     F.array_max(ratings).alias("max_rating"))
    return scored.select("clean_url", F.inline(F.array(stats)))


def review_stats(reviews: DataFrame, active_rows: DataFrame, min_ratings: int = MIN_RATINGS,
                 keep_sparse: bool = False) -> DataFrame:
    """Statistics of every (review row, active listing row) pair with equal cleaned urls.

    With ``keep_sparse`` every pair is returned with ``n_ratings`` and NULL
    statistics below ``min_ratings``; otherwise only pairs with at least
    ``min_ratings`` scores are returned, best mean first.
    """
    summaries = review_summaries(reviews)
    if not keep_sparse:
        summaries = summaries.filter(F.col("n_ratings") >= min_ratings)
    listings = active_rows.select(F.col("url").alias("clean_url"), "name", "rate", "location")
    pairs = summaries.join(listings, "clean_url", "inner")
    if keep_sparse:
        enough = F.col("n_ratings") >= min_ratings
        return pairs.select("name", "rate", "location", "n_ratings",
                            *[F.when(enough, F.col(c)).alias(c) for c in ("avg_rating", "min_rating", "max_rating")])
    return (pairs.select("name", "rate", "location", "avg_rating", "min_rating", "max_rating")
                 .orderBy(F.desc_nulls_last("avg_rating")))


def star_distribution(reviews: DataFrame, active_rows: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Count of each star value per url, over the url's distinct reviews with enough scores.

    Only reviews of urls with at least one active listing count. Repeated
    review rows and repeated listings do not multiply counts: reviews are
    de-duplicated on (url, SHA-256 of the text), so the text itself is never
    shuffled, and listings enter through a semi join on their distinct urls.
    The size threshold is applied after de-duplication, where it reads the
    kept score array instead of parsing the text a second time.
    """
    distinct_reviews = (reviews.filter(F.col("review").isNotNull())
                               .select("url", F.sha2(F.col("review"), 256).alias("_digest"),
                                       review_ratings(F.col("review")).alias("ratings"))
                               .dropDuplicates(["url", "_digest"])
                               .filter(F.size("ratings") >= min_ratings))
    active_urls = active_rows.select(F.col("url").alias("_clean_url"))
    qualifying = distinct_reviews.join(active_urls, strip_non_ascii(F.col("url")) == F.col("_clean_url"),
                                       "left_semi")
    return (qualifying.select("url", F.explode("ratings").alias("stars"))
                      .groupBy("url", "stars").count())


def review_stats_by_location(reviews: DataFrame, active_rows: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Restaurants per location with a review text of enough scores, and the mean of all those scores.

    Repeated review rows and listings change nothing. Scores are summed per
    restaurant before the join, so a location never gathers single scores.
    """
    ratings = F.col("_ratings")
    summary = F.struct(F.size(ratings).alias("_count"), F.aggregate(ratings, F.lit(0.0), lambda a, x: a + x).alias("_sum"))
    per_url = (reviews.filter(F.col("review").isNotNull())
                      .select(strip_non_ascii(F.col("url")).alias("url"), F.sha2("review", 256).alias("_digest"),
                              review_ratings(F.col("review")).alias("_ratings"))
                      .select("url", "_digest", F.inline(F.array(summary)))
                      .filter(F.col("_count") >= min_ratings)
                      .dropDuplicates(["url", "_digest"])
                      .groupBy("url").agg(F.sum("_count").alias("_count"), F.sum("_sum").alias("_sum")))
    return (active_rows.select("url", "location").distinct().join(per_url, "url")
                       .groupBy("location")
                       .agg(F.count("*").alias("restaurants"), (F.sum("_sum") / F.sum("_count")).alias("avg_rating")))
