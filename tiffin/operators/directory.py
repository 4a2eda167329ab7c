"""One entry per restaurant, and what goes with its rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.cost import cost_bucket
from tiffin.functions.links import is_active_link
from tiffin.functions.lists import split_list, trimmed_items
from tiffin.functions.ratings import decimal_rating

# Columns of an entry that hold the value most listings agree on, before and after the highest vote count.
AGREED_COLUMNS = ("address", "online_order", "book_table", "rate", "phone", "location", "rest_type", "dish_liked",
                  "cuisines", "approx_cost_for_two_people", "menu_item", "listed_in_city")
ENTRY_COLUMNS = ("url", "name", "address", "online_order", "book_table", "rate", "votes", "phone", "location", "rest_type",
                 "dish_liked", "cuisines", "approx_cost_for_two_people", "menu_item", "listed_in_city", "listed_in_types",
                 "is_active")


def restaurant_directory(cleaned: DataFrame) -> DataFrame:
    """Merge the listings of each restaurant (``url`` and ``name``) into one entry.

    The most frequent non-NULL value of each column wins, the first in code-point order on a tie. All
    columns are counted in one aggregation, whose partial counts are merged before the only shuffle.
    """
    agreed = [F.mode(column, deterministic=True).alias(column) for column in AGREED_COLUMNS]
    entries = cleaned.groupBy("url", "name").agg(
        *agreed, F.max(F.col("votes").cast("bigint")).alias("votes"),
        F.array_sort(F.collect_set("listed_in_type")).alias("listed_in_types"))
    return entries.withColumn("is_active", F.coalesce(is_active_link(F.col("url")), F.lit(False))).select(*ENTRY_COLUMNS)


def factor_values() -> Column:
    """Pairs of factor and value of one listing; lists give one pair for each item."""
    def one(factor: str, value: Column) -> Column:
        return F.array(F.struct(F.lit(factor).alias("factor"), value.alias("value")))

    def many(factor: str) -> Column:
        items = F.filter(trimmed_items(split_list(F.col(factor))), lambda item: item != "")
        pairs = F.transform(items, lambda item: F.struct(F.lit(factor).alias("factor"), item.alias("value")))
        return F.coalesce(pairs, F.array().cast("array<struct<factor: string, value: string>>"))

    plain = [one(factor, F.col(factor)) for factor in ("location", "online_order", "book_table", "listed_in_type")]
    every = F.concat(*plain, one("cost_bucket", cost_bucket(F.col("approx_cost_for_two_people"))), many("cuisines"),
                     many("rest_type"))
    return F.filter(every, lambda pair: pair["value"].isNotNull())


def rating_factors(active: DataFrame) -> DataFrame:
    """Restaurants and their mean rating for each value of seven factors.

    Listings are read once: a restaurant's values and its best rating come from the same aggregation
    by link, so it counts once for each value however often it is listed.
    """
    rated = active.select("url", decimal_rating(F.col("rate")).alias("rating"), factor_values().alias("pairs"))
    restaurants = rated.where("rating IS NOT NULL").groupBy("url").agg(
        F.max("rating").alias("rating"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    return (restaurants.select("rating", F.inline("pairs")).groupBy("factor", "value")
                       .agg(F.count("*").alias("restaurants"), F.avg("rating").alias("avg_rating")))
