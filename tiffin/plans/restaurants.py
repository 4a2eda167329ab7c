"""Restaurant jobs over the staged ``listings`` and ``reviews`` tables.

Each job takes ``(spark, data_dir)`` - ``data_dir`` holds ``listings.parquet``
and ``reviews.parquet`` - and returns a lazy DataFrame. They share one chain:
read with the declared schema, clean every column to ASCII text, keep rated
rows, then split by the open-restaurant link pattern.

Beside the jobs are reference queries in DuckDB SQL (``*_SQL``) that state the
same results over the same tables; the test-suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.links import ACTIVE_LINK_PATTERN, is_active_link
from tiffin.operators import cleaning, listings as ops, reviews as review_ops, routing
from tiffin.session import job_folder, kafka_settings
from tiffin.sources.tables import LISTING_COLUMNS, read_listings, read_reviews


# ---------------------------------------------------------------- shared chain

def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listings with every column cleaned to ASCII text."""
    return cleaning.ascii_clean(read_listings(spark, data_dir))


def rated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings that carry any rating text.

    Cleaning keeps NULL exactly where the raw value is NULL, so the rating test
    runs on the raw column, before cleaning, where Parquet can use it.
    """
    return cleaning.ascii_clean(cleaning.rated(read_listings(spark, data_dir)))


def _rated_with_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.ascii_clean(cleaning.with_url(cleaning.rated(read_listings(spark, data_dir))))


def active_listings(spark: SparkSession, data_dir: str, pattern: str = ACTIVE_LINK_PATTERN) -> DataFrame:
    """Rated listings whose link matches the open-restaurant pattern."""
    return cleaning.active(_rated_with_url(spark, data_dir), pattern)


def closed_listings(spark: SparkSession, data_dir: str, pattern: str = ACTIVE_LINK_PATTERN) -> DataFrame:
    """Rated listings with a link that does not match the open-restaurant pattern."""
    return cleaning.closed(_rated_with_url(spark, data_dir), pattern)


# ---------------------------------------------------------------- jobs

def ascii_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing column as ASCII text (non-ASCII and ``\\xNN`` escapes removed)."""
    return cleaned_listings(spark, data_dir)


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listings without exact repeated rows (raw values, NULLs equal)."""
    return read_listings(spark, data_dir).distinct()


def closed_by_url_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows closed by the link-depth rule (a link without a city segment)."""
    return cleaning.closed_by_depth(_rated_with_url(spark, data_dir))


def link_test_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows on which the link-pattern and link-depth closure tests disagree."""
    flagged = cleaning.with_link_flags(_rated_with_url(spark, data_dir))
    return (flagged.filter(F.col("closed_by_pattern") != F.col("closed_by_depth"))
                   .select("url", "location", "closed_by_pattern", "closed_by_depth"))


def closures_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed listing rows per area, most closures first."""
    return ops.closures_by_area(closed_listings(spark, data_dir))


def most_closed_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area with the most closed listing rows, and that count."""
    return ops.most_closed_area(closed_listings(spark, data_dir))


def area_closure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and closed rated rows per area, and the share closed."""
    return ops.area_closure_share(cleaning.with_link_flags(_rated_with_url(spark, data_dir)))


def listing_attribute_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rows with their cuisine list, type list and rating out of five."""
    return ops.with_attribute_lists(active_listings(spark, data_dir))


def cuisine_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (cuisine, restaurant type) pair of every active row."""
    return ops.cuisine_type_pairs(active_listings(spark, data_dir))


def top_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-rated active restaurants per area, restaurant type and cuisine."""
    return ops.top_by_cuisine(ops.cuisine_type_pairs(active_listings(spark, data_dir)))


def top_by_cuisine_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``top_by_cuisine`` with white space around items ignored."""
    pairs = ops.trim_pair_items(ops.cuisine_type_pairs(active_listings(spark, data_dir)))
    return ops.top_by_cuisine(pairs)


def cuisine_locality_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cuisine, the area(s) with the most active restaurants serving it."""
    return ops.cuisine_locality_leaders(active_listings(spark, data_dir))


def cost_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rows placed in price bands for two people."""
    return ops.cost_buckets(active_listings(spark, data_dir))


def top5_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price band over all areas, rows holding the five highest distinct ratings."""
    return ops.top5_by_bucket(ops.cost_buckets(active_listings(spark, data_dir)))


def top5_by_location_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and price band, rows holding the five highest distinct ratings."""
    return ops.top5_by_location_bucket(ops.cost_buckets(active_listings(spark, data_dir)))


def stage_top5_by_location_bucket(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Save ``top5_by_location_bucket`` as Parquet, replacing ``out_path``, and read it back.

    Without ``out_path`` the table goes to a fresh folder below the checkpoint root.
    """
    out_path = out_path or f"{job_folder(spark, 'top5_by_location_bucket')}/top5"
    top5_by_location_bucket(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return ops.presented_top5(spark.read.parquet(out_path))


def top5_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and price band, at most five restaurants with a fixed tie order."""
    return ops.top5_exact(ops.cost_buckets(active_listings(spark, data_dir)))


def approx_distinct_restaurants_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active restaurant urls per area (HyperLogLog++)."""
    return ops.approx_distinct_by_location(active_listings(spark, data_dir))


def cuisine_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many active restaurants and areas serve each cuisine, and how well they rate."""
    return ops.cuisine_popularity(active_listings(spark, data_dir))


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each area's active listings in each price band."""
    return ops.price_band_mix(cost_buckets(spark, data_dir))


def area_specialities(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each area is known for: cuisines more common there than in the whole city."""
    return ops.area_specialities(active_listings(spark, data_dir))


def review_stats_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score and restaurants per area, over active restaurants with at least 30 scores."""
    return review_ops.review_stats_by_location(read_reviews(spark, data_dir), active_listings(spark, data_dir))


def review_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with its scores, highest first."""
    return review_ops.with_ratings(read_reviews(spark, data_dir))


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per score of every review row, with its place in the sorted list."""
    return review_ops.exploded_ratings(read_reviews(spark, data_dir))


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest score of active restaurants with at least 30 scores."""
    return review_ops.review_stats(read_reviews(spark, data_dir), active_listings(spark, data_dir))


def review_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``review_stats`` for every pair, statistics empty below 30 scores."""
    return review_ops.review_stats(read_reviews(spark, data_dir), active_listings(spark, data_dir),
                                   keep_sparse=True)


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active restaurant with at least 30 scores, how many of each star value."""
    return review_ops.star_distribution(read_reviews(spark, data_dir), active_listings(spark, data_dir))


def route_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with the cleaned location, unchanged, as topic and the url as value."""
    return routing.messages_by_raw_location(active_listings(spark, data_dir))


def publish_active_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with the sanitised location as topic and the url as value (invalid topics left out)."""
    return routing.messages_by_location(active_listings(spark, data_dir))


def route_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages carrying the whole cleaned listing as a JSON object, by sanitised location."""
    return routing.json_messages_by_location(active_listings(spark, data_dir))


def route_fixed_topic(spark: SparkSession, data_dir: str,
                      topic: str = routing.DEFAULT_FIXED_TOPIC) -> DataFrame:
    """Messages on one fixed topic, keyed by cleaned location, with the url as value."""
    return routing.messages_on_fixed_topic(active_listings(spark, data_dir), topic)


def route_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with the sanitised location as both topic and key."""
    return routing.keyed_messages_by_location(active_listings(spark, data_dir))


def topic_manifest(spark: SparkSession, data_dir: str, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Topics needed to publish by location: one partition, one replica each.

    Those that do not exist yet are created when ``kafka_options`` or the session name a broker.
    """
    manifest = routing.topic_manifest(active_listings(spark, data_dir))
    routing.ensure_topics(spark, manifest, kafka_options or kafka_settings(spark))
    return manifest


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active listings whose location gives no valid topic name."""
    return routing.topic_rejects(active_listings(spark, data_dir))


def _delivered(spark: SparkSession, messages: DataFrame, job: str, out_dir: str | None,
               kafka_options: dict[str, str] | None) -> DataFrame:
    out = f"{out_dir or job_folder(spark, job)}/messages"
    routing.publish(messages, kafka_options or kafka_settings(spark), out)
    return routing.read_copy(spark, out, messages)


def publish_route_raw(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Deliver ``route_raw`` messages (Kafka when configured, always a Parquet copy) and return them."""
    return _delivered(spark, route_raw(spark, data_dir), "route_raw", out_dir, kafka_options)


def publish_route_json(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Deliver ``route_json`` messages and return them."""
    return _delivered(spark, route_json(spark, data_dir), "route_json", out_dir, kafka_options)


def publish_route_fixed_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Deliver ``route_fixed_topic`` messages (keyed by location) and return them."""
    return _delivered(spark, route_fixed_topic(spark, data_dir), "route_fixed_topic", out_dir, kafka_options)


def publish_route_keyed(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Deliver ``route_keyed`` messages and return them."""
    return _delivered(spark, route_keyed(spark, data_dir), "route_keyed", out_dir, kafka_options)


def run_publish_active_by_location(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish active listings by location: manifest, rejects, then the messages.

    Writes ``out_dir/topic_manifest`` (topics to create before sending),
    ``out_dir/topic_rejects`` and a copy of the messages in
    ``out_dir/messages``; sends to Kafka when ``kafka_options`` or the
    session name a broker, and creates the missing topics there first. Returns the published message frame as written.
    """
    out_dir = out_dir or job_folder(spark, "publish_active_by_location")
    active = active_listings(spark, data_dir)
    kafka_options = kafka_options or kafka_settings(spark)
    routing.topic_manifest(active).write.mode("overwrite").parquet(f"{out_dir}/topic_manifest")
    routing.topic_rejects(active).write.mode("overwrite").parquet(f"{out_dir}/topic_rejects")
    routing.ensure_topics(spark, spark.read.parquet(f"{out_dir}/topic_manifest"), kafka_options)
    messages = routing.messages_by_location(active)
    routing.publish(messages, kafka_options, f"{out_dir}/messages")
    return routing.read_copy(spark, f"{out_dir}/messages", messages)


def restaurant_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        kafka_options: dict[str, str] | None = None) -> DataFrame:
    """The whole restaurant job from staged Parquet.

    Cleans listings, drops unrated rows and stages the rest once, partitioned
    into active and closed (later steps read the staged rows instead of
    re-cleaning). Then it writes
    the four analyses - closures per area, best restaurants per cuisine,
    review statistics and the per-area price-band top five - and publishes
    active listings by location. Returns one row per output with its row count.
    """
    out_dir = out_dir or job_folder(spark, "restaurant_analysis")
    # One scan and one cleaning pass: rated rows are staged once, partitioned by
    # their link status, and each analysis reads only the partition it needs.
    status = (F.when(is_active_link(F.col("url")), F.lit("active"))
               .when(F.col("url").isNotNull(), F.lit("closed")))
    (_rated_with_url(spark, data_dir).withColumn("status", status).filter(F.col("status").isNotNull())
        .write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/rated"))
    staged = spark.read.parquet(f"{out_dir}/rated")
    active = staged.filter(F.col("status") == "active").drop("status")
    closed = staged.filter(F.col("status") == "closed").drop("status")
    outputs = {
        "closures_by_area": ops.closures_by_area(closed),
        "top_by_cuisine": ops.top_by_cuisine(ops.cuisine_type_pairs(active)),
        "review_stats": review_ops.review_stats(read_reviews(spark, data_dir), active),
        "top5_by_location_bucket": ops.top5_by_location_bucket(ops.cost_buckets(active)),
    }
    for name, frame in outputs.items():
        frame.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    routing.topic_manifest(active).write.mode("overwrite").parquet(f"{out_dir}/topic_manifest")
    routing.topic_rejects(active).write.mode("overwrite").parquet(f"{out_dir}/topic_rejects")
    kafka_options = kafka_options or kafka_settings(spark)
    routing.ensure_topics(spark, spark.read.parquet(f"{out_dir}/topic_manifest"), kafka_options)
    routing.publish(routing.messages_by_location(active), kafka_options, f"{out_dir}/messages")
    written = None
    for name in [*outputs, "topic_manifest", "topic_rejects", "messages"]:
        part = spark.read.parquet(f"{out_dir}/{name}").select(F.lit(name).alias("output"))
        written = part if written is None else written.unionByName(part)
    written = written.unionByName(staged.select(F.col("status").alias("output")))
    return written.groupBy("output").agg(F.count("*").alias("rows"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _clean_sql(col: str) -> str:
    return (f"regexp_replace(regexp_replace(CAST({col} AS VARCHAR), '[^\\x00-\\x7F]', '', 'g'), "
            f"'\\\\x[0-9]{{2}}', '', 'g')")


CLEANED_LISTINGS_SQL = "SELECT " + ", ".join(f"{_clean_sql(c)} AS {c}" for c in LISTING_COLUMNS) + " FROM listings"

_ACTIVE_RE = ACTIVE_LINK_PATTERN
_CHAIN = f"""
cleaned AS ({CLEANED_LISTINGS_SQL}),
rated AS (SELECT * FROM cleaned WHERE rate IS NOT NULL),
active AS (SELECT * FROM rated WHERE regexp_matches(url, '{_ACTIVE_RE}')),
closed AS (SELECT * FROM rated WHERE url IS NOT NULL AND NOT regexp_matches(url, '{_ACTIVE_RE}'))
"""
_COLS = ", ".join(LISTING_COLUMNS)
_RATE_SQL = ("CASE WHEN contains(rate, '/') THEN TRY_CAST(trim(split_part(rate, '/', 1)) AS DOUBLE) "
             "ELSE 0.0 END")


def _list_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, ',+$', '')"
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN [''] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, ',') END")


_DEPTH_SQL = ("coalesce(len(string_split(regexp_replace(substr(split_part(url, '?', 1), 9), '/+$', ''), '/')) = 2, "
              "false)")
COST_BUCKET_SQL = """CASE
  WHEN cost IS NULL THEN NULL
  WHEN regexp_replace(cost, '[^0-9]', '', 'g') = '' THEN '<=300'
  WHEN TRY_CAST(regexp_replace(cost, '[^0-9]', '', 'g') AS BIGINT) IS NULL THEN NULL
  WHEN TRY_CAST(regexp_replace(cost, '[^0-9]', '', 'g') AS BIGINT) <= 300 THEN '<=300'
  WHEN TRY_CAST(regexp_replace(cost, '[^0-9]', '', 'g') AS BIGINT) <= 499 THEN '300-500'
  WHEN TRY_CAST(regexp_replace(cost, '[^0-9]', '', 'g') AS BIGINT) <= 799 THEN '500-800'
  ELSE '>=800' END"""
_RATINGS_SQL = ("list_sort(list_filter(list_transform(string_split(review, ')# ('), "
                "lambda p: TRY_CAST(regexp_extract(p, 'Rated ([0-9]\\.[0-9])', 1) AS DOUBLE)), lambda x: x IS NOT NULL), "
                "'DESC')")

ASCII_CLEAN_SQL = CLEANED_LISTINGS_SQL
DISTINCT_LISTINGS_SQL = f"SELECT DISTINCT {_COLS} FROM listings"
RATED_LISTINGS_SQL = f"WITH {_CHAIN} SELECT {_COLS} FROM rated"
ACTIVE_LISTINGS_SQL = f"WITH {_CHAIN} SELECT {_COLS} FROM active"
CLOSED_LISTINGS_SQL = f"WITH {_CHAIN} SELECT {_COLS} FROM closed"
CLOSED_BY_URL_DEPTH_SQL = f"WITH {_CHAIN} SELECT {_COLS} FROM rated WHERE url IS NOT NULL AND {_DEPTH_SQL}"
LINK_TEST_COMPARE_SQL = f"""WITH {_CHAIN},
flags AS (SELECT url, location, NOT regexp_matches(url, '{_ACTIVE_RE}') AS closed_by_pattern,
                 {_DEPTH_SQL} AS closed_by_depth FROM rated WHERE url IS NOT NULL)
SELECT * FROM flags WHERE closed_by_pattern <> closed_by_depth"""
CLOSURES_BY_AREA_SQL = f"""WITH {_CHAIN}
SELECT location, CAST(count(*) AS BIGINT) AS count FROM closed GROUP BY location
ORDER BY count DESC, location ASC NULLS LAST"""
AREA_CLOSURE_SHARE_SQL = f"""WITH {_CHAIN},
flags AS (SELECT location, NOT regexp_matches(url, '{_ACTIVE_RE}') AS c FROM rated WHERE url IS NOT NULL)
SELECT location, CAST(sum(CASE WHEN c THEN 0 ELSE 1 END) AS BIGINT) AS active_count,
       CAST(sum(CASE WHEN c THEN 1 ELSE 0 END) AS BIGINT) AS closed_count,
       sum(CASE WHEN c THEN 1 ELSE 0 END) / count(*) AS closed_share
FROM flags GROUP BY location"""
LISTING_ATTRIBUTE_LISTS_SQL = f"""WITH {_CHAIN}
SELECT {_COLS}, {_list_sql('cuisines')} AS cuisine_list, {_list_sql('rest_type')} AS rest_type_list,
       {_RATE_SQL} AS rate_out_of_5 FROM active"""
_PAIRS = f"""pairs AS (
  SELECT url, name, location, rate_out_of_5, cuisine, restaurant_type FROM (
    SELECT url, name, location, {_RATE_SQL} AS rate_out_of_5,
           {_list_sql('cuisines')} AS cl, {_list_sql('rest_type')} AS tl FROM active) a,
  LATERAL (SELECT unnest(cl) AS cuisine) c, LATERAL (SELECT unnest(tl) AS restaurant_type) t)"""
CUISINE_TYPE_PAIRS_SQL = f"WITH {_CHAIN}, {_PAIRS} SELECT * FROM pairs"


def _top_by_cuisine_sql(trim: bool) -> str:
    cuisine = "regexp_replace(cuisine, '^\\s+|\\s+$', '', 'g')" if trim else "cuisine"
    rtype = "regexp_replace(restaurant_type, '^\\s+|\\s+$', '', 'g')" if trim else "restaurant_type"
    return f"""WITH {_CHAIN}, {_PAIRS},
p AS (SELECT location, {cuisine} AS cuisine, {rtype} AS restaurant_type, name, rate_out_of_5 FROM pairs),
best AS (SELECT location, cuisine, restaurant_type, max(rate_out_of_5) AS best FROM p
         GROUP BY location, cuisine, restaurant_type)
SELECT DISTINCT p.location, p.cuisine, p.restaurant_type, p.name, p.rate_out_of_5
FROM p JOIN best b ON p.location IS NOT DISTINCT FROM b.location AND p.cuisine IS NOT DISTINCT FROM b.cuisine
 AND p.restaurant_type IS NOT DISTINCT FROM b.restaurant_type AND p.rate_out_of_5 IS NOT DISTINCT FROM b.best"""


TOP_BY_CUISINE_SQL = _top_by_cuisine_sql(trim=False)
TOP_BY_CUISINE_TRIMMED_SQL = _top_by_cuisine_sql(trim=True)
CUISINE_LOCALITY_LEADERS_SQL = f"""WITH {_CHAIN},
items AS (SELECT DISTINCT url, location, regexp_replace(c, '^\\s+|\\s+$', '', 'g') AS cuisine
          FROM (SELECT url, location, unnest({_list_sql('cuisines')}) AS c FROM active WHERE location IS NOT NULL)),
counts AS (SELECT cuisine, location, count(DISTINCT url) AS restaurants FROM items WHERE cuisine <> ''
           GROUP BY cuisine, location)
SELECT cuisine, location, CAST(restaurants AS BIGINT) AS restaurants FROM counts
WHERE restaurants = (SELECT max(restaurants) FROM counts c2 WHERE c2.cuisine = counts.cuisine)"""
_BUCKETS = f"""buckets AS (
  SELECT name, location, approx_cost_for_two_people AS cost, {_RATE_SQL} AS rate_out_of_5,
         {COST_BUCKET_SQL.replace('cost', 'approx_cost_for_two_people')} AS cost_bucket FROM active)"""
COST_BUCKETS_SQL = f"WITH {_CHAIN}, {_BUCKETS} SELECT * FROM buckets"


def _top5_sql(keys: str) -> str:
    return f"""WITH {_CHAIN}, {_BUCKETS},
t AS (SELECT DISTINCT location, cost_bucket, name, cost, rate_out_of_5 FROM buckets WHERE cost IS NOT NULL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY {keys} ORDER BY rate_out_of_5 DESC NULLS LAST) AS rk FROM t)
SELECT location, cost_bucket, name, cost, rate_out_of_5 FROM r WHERE rk <= 5
ORDER BY location ASC NULLS FIRST, cost_bucket ASC NULLS FIRST, rate_out_of_5 DESC NULLS LAST"""


TOP5_BY_BUCKET_SQL = _top5_sql("cost_bucket")
TOP5_BY_LOCATION_BUCKET_SQL = _top5_sql("location, cost_bucket")
TOP5_EXACT_SQL = f"""WITH {_CHAIN}, {_BUCKETS},
b AS (SELECT location, cost_bucket, name, cost, max(rate_out_of_5) AS rate_out_of_5 FROM buckets
      WHERE cost IS NOT NULL GROUP BY location, cost_bucket, name, cost),
r AS (SELECT *, row_number() OVER (PARTITION BY location, cost_bucket
        ORDER BY rate_out_of_5 DESC NULLS LAST, name COLLATE "C" ASC NULLS LAST, cost COLLATE "C" ASC NULLS LAST) AS rn
      FROM b)
SELECT location, cost_bucket, name, cost, rate_out_of_5 FROM r WHERE rn <= 5"""
REVIEW_RATING_LISTS_SQL = f"SELECT url, review, {_RATINGS_SQL} AS ratings FROM reviews"
REVIEW_RATINGS_SQL = f"""SELECT url, CAST(pos AS BIGINT) AS position, stars FROM (
  SELECT url, unnest(r) AS stars, unnest(generate_series(1, len(r))) AS pos
  FROM (SELECT url, {_RATINGS_SQL} AS r FROM reviews WHERE review IS NOT NULL))"""
_REVIEW_PAIRS = f"""rv AS (SELECT url, {_RATINGS_SQL} AS r FROM reviews),
pairs AS (SELECT a.name, a.rate, a.location, coalesce(len(rv.r), 0) AS n,
                 list_avg(rv.r) AS avg_rating, list_min(rv.r) AS min_rating, list_max(rv.r) AS max_rating
          FROM rv JOIN active a ON {_clean_sql('rv.url')} = a.url)"""
REVIEW_STATS_SQL = f"""WITH {_CHAIN}, {_REVIEW_PAIRS}
SELECT name, rate, location, avg_rating, min_rating, max_rating FROM pairs WHERE n >= 30
ORDER BY avg_rating DESC"""
REVIEW_STATS_ALL_SQL = f"""WITH {_CHAIN}, {_REVIEW_PAIRS}
SELECT name, rate, location, CAST(n AS BIGINT) AS n_ratings,
       CASE WHEN n >= 30 THEN avg_rating END AS avg_rating,
       CASE WHEN n >= 30 THEN min_rating END AS min_rating,
       CASE WHEN n >= 30 THEN max_rating END AS max_rating FROM pairs"""
STAR_DISTRIBUTION_SQL = f"""WITH {_CHAIN},
d AS (SELECT DISTINCT url, review FROM reviews
      WHERE {_clean_sql('url')} IN (SELECT url FROM active)),
q AS (SELECT url, {_RATINGS_SQL} AS r FROM d WHERE review IS NOT NULL)
SELECT url, stars, CAST(count(*) AS BIGINT) AS count FROM (SELECT url, unnest(r) AS stars FROM q WHERE len(r) >= 30)
GROUP BY url, stars"""
_TOPIC_SQL = "regexp_replace(location, '[^a-zA-Z0-9._-]', '', 'g')"
ROUTE_RAW_SQL = f"WITH {_CHAIN} SELECT location AS topic, url AS value FROM active WHERE location IS NOT NULL"
PUBLISH_ACTIVE_BY_LOCATION_SQL = f"""WITH {_CHAIN}
SELECT {_TOPIC_SQL} AS topic, url AS value FROM active WHERE coalesce(length({_TOPIC_SQL}) > 0, false)"""
ROUTE_FIXED_TOPIC_SQL = f"""WITH {_CHAIN}
SELECT 'open_restaurants' AS topic, location AS key, url AS value FROM active"""
ROUTE_KEYED_SQL = f"""WITH {_CHAIN}
SELECT {_TOPIC_SQL} AS topic, {_TOPIC_SQL} AS key, url AS value FROM active
WHERE coalesce(length({_TOPIC_SQL}) > 0, false)"""
TOPIC_MANIFEST_SQL = f"""WITH {_CHAIN}
SELECT DISTINCT {_TOPIC_SQL} AS topic, CAST(1 AS INTEGER) AS partitions, CAST(1 AS INTEGER) AS replication
FROM active WHERE coalesce(length({_TOPIC_SQL}) > 0, false)"""
TOPIC_REJECTS_SQL = f"""WITH {_CHAIN}
SELECT {_COLS} FROM active WHERE NOT coalesce(length({_TOPIC_SQL}) > 0, false)"""
CUISINE_POPULARITY_SQL = f"""WITH {_CHAIN},
items AS (SELECT url, location, CASE WHEN contains(rate, '/') THEN {_RATE_SQL} END AS rating,
                 regexp_replace(c, '^\\s+|\\s+$', '', 'g') AS cuisine
          FROM (SELECT url, location, rate, unnest({_list_sql('cuisines')}) AS c FROM active)),
kept AS (SELECT * FROM items WHERE cuisine <> ''),
best AS (SELECT cuisine, url, max(rating) AS best FROM kept GROUP BY cuisine, url)
SELECT b.cuisine, CAST(count(*) AS BIGINT) AS restaurants,
       (SELECT CAST(count(DISTINCT location) AS BIGINT) FROM kept k WHERE k.cuisine = b.cuisine) AS areas,
       avg(best) AS avg_rating
FROM best b GROUP BY b.cuisine"""
PRICE_BAND_MIX_SQL = f"""WITH {_CHAIN}, {_BUCKETS}
SELECT location, cost_bucket, CAST(count(*) AS BIGINT) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM buckets GROUP BY location, cost_bucket"""
AREA_SPECIALITIES_SQL = f"""WITH {_CHAIN},
placed AS (SELECT * FROM active WHERE location IS NOT NULL),
items AS (SELECT DISTINCT url, location, regexp_replace(c, '^\\s+|\\s+$', '', 'g') AS cuisine
          FROM (SELECT url, location, unnest({_list_sql('cuisines')}) AS c FROM placed)),
here AS (SELECT location, cuisine, count(*) AS restaurants FROM items WHERE cuisine <> '' GROUP BY ALL),
city AS (SELECT cuisine, count(DISTINCT url) / (SELECT count(DISTINCT url) FROM placed) AS city_share
         FROM items GROUP BY cuisine),
area AS (SELECT location, count(DISTINCT url) AS total FROM placed GROUP BY location)
SELECT location, cuisine, restaurants, restaurants / total AS area_share, city_share,
       restaurants / total / city_share AS lift
FROM here JOIN city USING (cuisine) JOIN area USING (location)"""
REVIEW_STATS_BY_LOCATION_SQL = f"""WITH {_CHAIN},
pairs AS (SELECT DISTINCT {_clean_sql('url')} AS url, review, {_RATINGS_SQL} AS ratings FROM reviews),
places AS (SELECT DISTINCT url, location FROM active)
SELECT location, count(DISTINCT url) AS restaurants, sum(list_sum(ratings)) / sum(len(ratings)) AS avg_rating
FROM pairs JOIN places USING (url) WHERE len(ratings) >= 30 GROUP BY location"""
