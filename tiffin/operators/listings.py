"""Restaurant analyses over cleaned listings.

All inputs are cleaned listing rows (see ``tiffin.operators.cleaning``). The
aggregations are plain ``groupBy`` calls, so Spark combines partial counts on
the map side: a hot area (one location holding a large share of rows) costs a
single pre-aggregated row per map task, not a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.cost import bucket_of_value, cost_value
from tiffin.functions.lists import split_list, trimmed_items
from tiffin.functions.ratings import rate_out_of_5
from tiffin.operators.ranking import best_rows, top_distinct_values, top_rows

# Price bands are four labels plus NULL, so a table keyed by band alone has a
# fixed, tiny size.
MAX_BUCKET_GROUPS = 5


def closures_by_area(closed_rows: DataFrame) -> DataFrame:
    """Closed rows per location (rows, not restaurants), most closures first."""
    return closed_rows.groupBy("location").count().orderBy(F.desc("count"), F.asc_nulls_last("location"))


def most_closed_area(closed_rows: DataFrame) -> DataFrame:
    """The one location with the most closed rows (a top-1, not a full sort)."""
    return (closed_rows.groupBy("location").count()
            .orderBy(F.desc("count"), F.asc_nulls_last("location")).limit(1))


def area_closure_share(flagged: DataFrame) -> DataFrame:
    """Active and closed row counts per location and the closed share.

    ``flagged`` carries ``closed_by_pattern`` (see ``with_link_flags``).
    """
    closed_flag = F.col("closed_by_pattern").cast("bigint")
    return (flagged.groupBy("location")
            .agg(F.sum(1 - closed_flag).alias("active_count"), F.sum(closed_flag).alias("closed_count"))
            .withColumn("closed_share",
                        F.col("closed_count") / (F.col("active_count") + F.col("closed_count"))))


def with_attribute_lists(df: DataFrame) -> DataFrame:
    """Add ``cuisine_list``, ``rest_type_list`` and ``rate_out_of_5``."""
    return df.withColumns({
        "cuisine_list": split_list(F.col("cuisines")),
        "rest_type_list": split_list(F.col("rest_type")),
        "rate_out_of_5": rate_out_of_5(F.col("rate")),
    })


def cuisine_type_pairs(df: DataFrame) -> DataFrame:
    """One row per (cuisine, restaurant type) item pair of each listing row.

    Items are as split (leading spaces kept). A row with no items in either
    list yields no rows.
    """
    return (df.select("url", "name", "location",
                      rate_out_of_5(F.col("rate")).alias("rate_out_of_5"),
                      split_list(F.col("cuisines")).alias("_cuisines"),
                      split_list(F.col("rest_type")).alias("_types"))
              .withColumn("cuisine", F.explode("_cuisines"))
              .withColumn("restaurant_type", F.explode("_types"))
              .select("url", "name", "location", "rate_out_of_5", "cuisine", "restaurant_type"))


def trim_pair_items(pairs: DataFrame) -> DataFrame:
    """Strip white space around cuisine and type items so variants merge."""
    def trim(c: str):
        return F.regexp_replace(F.col(c), r"^\s+|\s+\z", "")

    return pairs.withColumns({"cuisine": trim("cuisine"), "restaurant_type": trim("restaurant_type")})


def top_by_cuisine(pairs: DataFrame) -> DataFrame:
    """Best-rated restaurants per (location, restaurant type, cuisine), ties kept.

    A group's best is its highest non-NULL rating, or NULL when all are NULL.
    The result is distinct on (location, cuisine, restaurant_type, name, rating).
    """
    tuples = pairs.select("location", "cuisine", "restaurant_type", "name", "rate_out_of_5").distinct()
    return best_rows(tuples, ["location", "restaurant_type", "cuisine"], "rate_out_of_5")


def cuisine_locality_leaders(df: DataFrame) -> DataFrame:
    """Per cuisine, the location(s) with the most distinct restaurant urls serving it."""
    items = (df.filter(F.col("location").isNotNull())
               .select("url", "location", F.explode(trimmed_items(split_list(F.col("cuisines")))).alias("cuisine"))
               .filter(F.col("cuisine") != ""))
    counts = (items.distinct()
                   .groupBy("cuisine", "location")
                   .agg(F.count("url").alias("restaurants")))
    return best_rows(counts, ["cuisine"], "restaurants")


def cost_buckets(df: DataFrame) -> DataFrame:
    """Name, location, cost text, numeric rating and price band of each row.

    The cost number is parsed once in its own projection and then banded.
    """
    return (df.select("name", "location",
                      F.col("approx_cost_for_two_people").alias("cost"),
                      rate_out_of_5(F.col("rate")).alias("rate_out_of_5"),
                      cost_value(F.col("approx_cost_for_two_people")).alias("_cost_value"))
              .select("name", "location", "cost", "rate_out_of_5",
                      bucket_of_value(F.col("_cost_value")).alias("cost_bucket")))


def _bucket_tuples(buckets: DataFrame) -> DataFrame:
    return (buckets.filter(F.col("cost").isNotNull())
                   .select("location", "cost_bucket", "name", "cost", "rate_out_of_5")
                   .distinct())


def presented_top5(df: DataFrame) -> DataFrame:
    """Order price-band rankings by location, band text, then rating descending."""
    return df.orderBy(F.asc_nulls_first("location"), F.asc_nulls_first("cost_bucket"),
                      F.desc_nulls_last("rate_out_of_5"))


def top5_by_bucket(buckets: DataFrame, k: int = 5) -> DataFrame:
    """Rows holding the k highest distinct ratings of their price band, over all areas."""
    tuples = _bucket_tuples(buckets)
    # At most MAX_BUCKET_GROUPS * k threshold rows, so broadcasting them is safe.
    return presented_top5(top_distinct_values(tuples, ["cost_bucket"], "rate_out_of_5", k,
                                          broadcast_thresholds=True))


def top5_by_location_bucket(buckets: DataFrame, k: int = 5) -> DataFrame:
    """Rows holding the k highest distinct ratings of their (area, price band)."""
    tuples = _bucket_tuples(buckets)
    return presented_top5(top_distinct_values(tuples, ["location", "cost_bucket"], "rate_out_of_5", k))


def top5_exact(buckets: DataFrame, k: int = 5) -> DataFrame:
    """At most k restaurants per (area, price band) by best rating, then name, then cost."""
    best = (buckets.filter(F.col("cost").isNotNull())
                   .groupBy("location", "cost_bucket", "name", "cost")
                   .agg(F.max("rate_out_of_5").alias("rate_out_of_5")))
    order = [F.col("rate_out_of_5").desc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("cost").asc_nulls_last()]
    return (top_rows(best, ["location", "cost_bucket"], order, k)
            .select("location", "cost_bucket", "name", "cost", "rate_out_of_5"))


def approx_distinct_by_location(df: DataFrame, log2_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct urls per location: exact for small areas, about 1% off for large ones."""
    return (df.groupBy("location")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("url", log2_size)).cast("double").alias("approx_restaurants")))


def cuisine_popularity(df: DataFrame) -> DataFrame:
    """Per cuisine item (trimmed, case kept): distinct restaurants, areas and their mean rating.

    ``avg_rating`` averages each restaurant's best numeric rating; rows whose
    rate text has no ``/`` (``NEW``, ``-``) are left out of the mean. Both
    aggregations combine on the map side, so a cuisine served almost
    everywhere is no hot spot.
    """
    items = (df.select("url", "location",
                       F.when(F.col("rate").contains("/"), rate_out_of_5(F.col("rate"))).alias("rating"),
                       F.explode(trimmed_items(split_list(F.col("cuisines")))).alias("cuisine"))
               .filter(F.col("cuisine") != ""))
    ratings = (items.groupBy("cuisine", "url").agg(F.max("rating").alias("best"))
                    .groupBy("cuisine").agg(F.count("*").alias("restaurants"), F.avg("best").alias("avg_rating")))
    areas = items.groupBy("cuisine").agg(F.countDistinct("location").alias("areas"))
    return ratings.join(areas, "cuisine").select("cuisine", "restaurants", "areas", "avg_rating")


def price_band_mix(buckets: DataFrame) -> DataFrame:
    """Listings per location and price band, and their share of the location's listings.

    Rows without a price band form a band of their own. The window sees at
    most ``MAX_BUCKET_GROUPS`` counts per location.
    """
    counts = buckets.groupBy("location", "cost_bucket").agg(F.count("*").alias("listings"))
    return counts.withColumn("share", F.col("listings") / F.sum("listings").over(Window.partitionBy("location")))


def area_specialities(df: DataFrame) -> DataFrame:
    """How much more common each cuisine is in a location than in the whole city.

    Counts distinct restaurant urls; those without cuisines count in the
    totals. ``lift`` is the location's share divided by the city's.
    """
    placed = df.filter(F.col("location").isNotNull())
    served = (placed.select("url", "location", F.explode(trimmed_items(split_list(F.col("cuisines")))).alias("cuisine"))
                    .filter(F.col("cuisine") != ""))
    here = served.groupBy("location", "cuisine").agg(F.countDistinct("url").alias("restaurants"))
    everywhere = served.groupBy("cuisine").agg(F.countDistinct("url").alias("_serving"))
    in_area = placed.groupBy("location").agg(F.countDistinct("url").alias("_in_area"))
    in_city = placed.select(F.countDistinct("url")).scalar()
    return (here.join(everywhere, "cuisine").join(in_area, "location")
                .select("location", "cuisine", "restaurants",
                        (F.col("restaurants") / F.col("_in_area")).alias("area_share"),
                        (F.col("_serving") / in_city).alias("city_share"))
                .withColumn("lift", F.col("area_share") / F.col("city_share"))
                .orderBy("location", F.desc("lift")))
