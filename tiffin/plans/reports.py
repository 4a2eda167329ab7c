"""Reports on restaurants from the staged ``listings`` and ``posts`` tables.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The reference queries beside them
state the same results in DuckDB SQL; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.links import ACTIVE_LINK_PATTERN
from tiffin.operators import cleaning, directory, expectations, menus
from tiffin.operators.mentions import dish_reviews as reviews_of_dishes, mentions
from tiffin.plans.restaurants import (
    ACTIVE_LISTINGS_SQL, CLEANED_LISTINGS_SQL, COST_BUCKET_SQL, DISTINCT_LISTINGS_SQL, active_listings, cleaned_listings,
    distinct_listings,
)
from tiffin.sources.tables import read_table


def restaurant_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and authors that mention each active restaurant by name."""
    return mentions(read_table(spark, data_dir, "posts"), active_listings(spark, data_dir).select("name"))


def restaurant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per restaurant, merged from its category listings."""
    return directory.restaurant_directory(cleaning.ascii_clean(distinct_listings(spark, data_dir)))


def rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of active restaurants by location, price band, cuisine, type and services."""
    return directory.rating_factors(active_listings(spark, data_dir))


def dish_prices_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each dish costs in each area, from the menus of active restaurants."""
    return menus.dish_prices(active_listings(spark, data_dir))


def vegetarian_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas by the share of active restaurants that serve mostly vegetarian food."""
    return menus.vegetarian_areas(active_listings(spark, data_dir))


def dish_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to order at each active restaurant: its dishes by the stars of the reviews that mention them."""
    return reviews_of_dishes(read_table(spark, data_dir, "reviews"), active_listings(spark, data_dir))


def expected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of each open restaurant, and what its other attributes let expect."""
    return expectations.expected_ratings(cleaning.active(cleaned_listings(spark, data_dir)))


def _words_sql(column: str) -> str:
    ascii_text = f"regexp_replace(regexp_replace({column}, '[^\\x00-\\x7F]', '', 'g'), '\\\\x[0-9]{{2}}', '', 'g')"
    return f"trim(regexp_replace(lower({ascii_text}), '[^a-z0-9]+', ' ', 'g'))"


RESTAURANT_MENTIONS_SQL = f"""
WITH names AS (SELECT DISTINCT {_words_sql("name")} AS name FROM ({ACTIVE_LISTINGS_SQL})),
texts AS (SELECT post_id, author, ' ' || {_words_sql("text")} || ' ' AS words FROM posts)
SELECT name, CAST(count(DISTINCT post_id) AS BIGINT) AS posts, CAST(count(DISTINCT author) AS BIGINT) AS authors
FROM names JOIN texts ON contains(words, ' ' || name || ' ') WHERE name != '' GROUP BY name"""
DISH_REVIEWS_SQL = f"""
WITH active AS ({ACTIVE_LISTINGS_SQL}),
dishes AS (SELECT DISTINCT {_words_sql("item")} AS dish FROM (SELECT unnest(string_split(dish_liked, ',')) AS item FROM active)),
texts AS (
  SELECT DISTINCT regexp_replace(regexp_replace(url, '[^\\x00-\\x7F]', '', 'g'), '\\\\x[0-9]{{2}}', '', 'g') AS url, review FROM reviews),
pieces AS (
  SELECT url, review, unnest(string_split(review, ')# (')) AS piece, generate_subscripts(string_split(review, ')# ('), 1) AS place
  FROM texts WHERE url IN (SELECT url FROM active)),
scored AS (
  SELECT url, TRY_CAST(regexp_extract(piece, 'Rated ([0-9]\\.[0-9])', 1) AS DOUBLE) AS stars, ' ' || {_words_sql("piece")} || ' ' AS words
  FROM pieces)
SELECT url, dish, CAST(count(*) AS BIGINT) AS reviews, avg(stars) AS avg_stars
FROM scored JOIN dishes ON contains(words, ' ' || dish || ' ') WHERE dish != '' AND stars IS NOT NULL GROUP BY url, dish"""
DISH_PRICES_BY_AREA_SQL = rf"""
WITH entries AS (
  SELECT location, url, unnest(regexp_extract_all(menu_item,
    '\((?:''[^'']*''|"[^"]*"), ''Rs\. [0-9]+(?:\.[0-9]+)?''\)')) AS entry FROM ({ACTIVE_LISTINGS_SQL})),
offers AS (
  SELECT DISTINCT location, url, entry[3:length(entry) - length(regexp_extract(entry, '., ''Rs[^'']*''\)$'))] AS dish,
         CAST(regexp_extract(entry, 'Rs\. ([0-9.]+)''\)$', 1) AS DOUBLE) AS price FROM entries)
SELECT location, dish, CAST(count(DISTINCT url) AS BIGINT) AS restaurants, min(price) AS min_price,
       median(price) AS median_price, max(price) AS max_price
FROM offers GROUP BY location, dish"""

_AGREED_SQL = " UNION ALL ".join(
    f"SELECT url, name, '{c}' AS field, {c} AS value, count(*) AS n FROM cleaned WHERE {c} IS NOT NULL GROUP BY ALL"
    for c in directory.AGREED_COLUMNS)
_FIELDS_SQL = {c: f"max(value) FILTER (WHERE field = '{c}') AS {c}" for c in directory.AGREED_COLUMNS} | {
    "url": "r.url", "name": "r.name", "votes": "any_value(votes) AS votes",
    "listed_in_types": "any_value(types) AS listed_in_types",
    "is_active": f"regexp_matches(r.url, '{ACTIVE_LINK_PATTERN}') AS is_active"}
RESTAURANT_DIRECTORY_SQL = f"""
WITH cleaned AS ({CLEANED_LISTINGS_SQL.replace("FROM listings", f"FROM ({DISTINCT_LISTINGS_SQL})")}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY url, name, field ORDER BY n DESC, value) AS place FROM ({_AGREED_SQL})),
restaurants AS (
  SELECT url, name, max(CAST(votes AS BIGINT)) AS votes, list_sort(list(DISTINCT listed_in_type)) AS types
  FROM cleaned GROUP BY url, name)
SELECT {", ".join(_FIELDS_SQL[c] for c in directory.ENTRY_COLUMNS)}
FROM restaurants r LEFT JOIN ranked v ON v.url = r.url AND v.name IS NOT DISTINCT FROM r.name AND place = 1
GROUP BY r.url, r.name"""
_PLAIN_FACTORS_SQL = " UNION ALL ".join(
    f"SELECT url, '{factor}' AS factor, {value} AS value FROM rated"
    for factor, value in [(c, c) for c in ("location", "online_order", "book_table", "listed_in_type")]
    + [("cost_bucket", COST_BUCKET_SQL)])
_LIST_FACTORS_SQL = " UNION ALL ".join(
    f"SELECT url, '{c}', nullif(trim(unnest(string_split({c}, ','))), '') FROM rated" for c in ("cuisines", "rest_type"))
RATING_FACTORS_SQL = f"""
WITH rated AS (
  SELECT *, approx_cost_for_two_people AS cost, TRY_CAST(trim(split_part(rate, '/', 1)) AS DOUBLE) AS rating
  FROM ({ACTIVE_LISTINGS_SQL}) WHERE contains(rate, '/') AND regexp_matches(rate, '^ *[0-9.]+ */')),
best AS (SELECT url, max(rating) AS rating FROM rated GROUP BY url),
pairs AS (SELECT DISTINCT * FROM ({_PLAIN_FACTORS_SQL} UNION ALL {_LIST_FACTORS_SQL}) WHERE value IS NOT NULL)
SELECT factor, value, CAST(count(*) AS BIGINT) AS restaurants, avg(rating) AS avg_rating
FROM pairs JOIN best USING (url) GROUP BY factor, value"""
