"""Find which names and dishes a text mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.ratings import REVIEW_SCORE_PATTERN, REVIEW_SEPARATOR
from tiffin.functions.text import strip_non_ascii


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters and digits of a cleaned, lower-cased text; NULL gives NULL."""
    return F.filter(F.split(F.lower(strip_non_ascii(text)), "[^a-z0-9]+"), lambda word: word != "")


def name_phrases(names: DataFrame) -> DataFrame:
    """Distinct names of column ``name`` as their words joined by single spaces, with their ``length`` in words."""
    words = names.select(plain_words(F.col("name")).alias("words")).where(F.size("words") > 0)
    return words.select(F.array_join("words", " ").alias("name"), F.size("words").alias("length")).distinct()


def phrases_of(words: str, lengths: list[int]) -> Column:
    """Distinct phrases of column ``words`` that have one of the ``lengths`` in words."""
    def of_length(length: int) -> Column:
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
        return F.coalesce(F.transform(starts, lambda at: F.array_join(F.slice(words, at, length), " ")),
                          F.array().cast("array<string>"))

    return F.array_distinct(F.concat(F.array().cast("array<string>"), *map(of_length, lengths)))


def phrase_lengths(phrases: DataFrame) -> list[int]:
    """The lengths that occur in ``name_phrases``: as many as there are words in the longest name, at most."""
    return sorted(row.length for row in phrases.select("length").distinct().collect())


def mentions(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Posts and authors that mention each name: ``name, posts, authors``.

    Every text is cut once into the phrases that are as long as some name, and an equality join looks
    them up among the names. So a text is never compared with each name, names inside names are
    found, and Spark keeps a small set of names on every executor instead of moving the posts.
    ``posts`` has ``post_id``, ``author`` and ``text``; repeated deliveries count once.
    """
    phrases = name_phrases(names)
    lengths = phrase_lengths(phrases)
    cut = posts.select("post_id", "author", plain_words(F.col("text")).alias("words")).select(
        "post_id", "author", F.explode(phrases_of("words", lengths)).alias("name"))
    return (cut.join(phrases.select("name"), "name").groupBy("name")
               .agg(F.countDistinct("post_id").alias("posts"), F.countDistinct("author").alias("authors")))


def dish_reviews(reviews: DataFrame, active: DataFrame) -> DataFrame:
    """Reviews that mention each dish at each restaurant, and their mean stars: ``url, dish, reviews, avg_stars``.

    Dishes are the items of ``dish_liked`` of all ``active`` rows together. A payload is cut into its
    reviews where it lies, and only (restaurant, dish, stars) rows with a digest of the payload are
    shuffled. The digest makes repeated payloads count once.
    """
    dishes = name_phrases(active.select(F.explode(F.split("dish_liked", ",")).alias("name")))
    lengths = phrase_lengths(dishes)
    payloads = reviews.select(strip_non_ascii(F.col("url")).alias("url"), F.sha2("review", 256).alias("payload"),
                              F.split("review", REVIEW_SEPARATOR).alias("pieces"))
    pieces = (payloads.join(active.select("url").distinct(), "url", "left_semi")
                      .select("url", "payload", F.posexplode("pieces").alias("place", "piece"))
                      .withColumn("stars", F.regexp_extract("piece", REVIEW_SCORE_PATTERN, 1).try_cast("double"))
                      .where("stars IS NOT NULL")
                      .select("url", "payload", "place", "stars", plain_words(F.col("piece")).alias("words")))
    found = pieces.select("url", "payload", "place", "stars", F.explode(phrases_of("words", lengths)).alias("name"))
    return (found.join(dishes.select("name"), "name").distinct()
                 .groupBy("url", F.col("name").alias("dish"))
                 .agg(F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars")))
