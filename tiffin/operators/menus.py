"""Dishes and prices from the menus of restaurants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.lists import split_list, trimmed_items
from tiffin.staging import settled

# A menu is a text like [('Soup', 'Rs. 120.0'), ("Chef's Soup", 'Rs. 90')].
MENU_ENTRY = r"""\((?:'([^']*)'|"([^"]*)"), 'Rs\. ([0-9]+(?:\.[0-9]+)?)'\)"""


def menu_entries(menu: Column) -> Column:
    """Array of ``dish`` and ``price`` of each menu entry; other text is skipped."""
    def parsed(entry: Column) -> Column:
        dish = F.when(entry.startswith("('"), F.regexp_extract(entry, MENU_ENTRY, 1)).otherwise(
            F.regexp_extract(entry, MENU_ENTRY, 2))
        return F.struct(dish.alias("dish"), F.regexp_extract(entry, MENU_ENTRY, 3).cast("double").alias("price"))

    return F.transform(F.regexp_extract_all(menu, F.lit(MENU_ENTRY), F.lit(0)), parsed)


def dish_prices(active: DataFrame) -> DataFrame:
    """Restaurants offering each dish of a location, with the lowest, median and highest price.

    Prices count once per restaurant. The median comes from the number of restaurants at each price,
    so a dish sold everywhere is one short list of prices, not one row per restaurant.
    """
    offers = active.select("location", "url", F.inline(menu_entries(F.col("menu_item"))))
    # A restaurant counts at the first of its prices, and every price counts once.
    own = offers.groupBy("location", "dish", "url").agg(F.array_sort(F.collect_set("price")).alias("prices")).select(
        "location", "dish", F.posexplode("prices").alias("place", "price"))
    counts = own.groupBy("location", "dish", "price").agg(
        F.count("*").alias("n"), F.sum((F.col("place") == 0).cast("bigint")).alias("restaurants"))
    dish = Window.partitionBy("location", "dish")
    placed = counts.withColumn("up_to", F.sum("n").over(dish.orderBy("price"))).withColumn("all", F.sum("n").over(dish))

    def price_at(place: Column) -> Column:
        return F.min(F.when(F.col("up_to") >= place, F.col("price")))

    middle = (price_at(F.floor((F.col("all") + 1) / 2)) + price_at(F.floor(F.col("all") / 2) + 1)) / 2
    return placed.groupBy("location", "dish").agg(
        F.sum("restaurants").alias("restaurants"), F.min("price").alias("min_price"), middle.alias("median_price"),
        F.max("price").alias("max_price"))


# Cuisines that are nearly always vegetarian, and some that rarely are. What other restaurants cook is learnt.
VEGETARIAN_CUISINES = ("Salad", "Healthy Food", "Juices")
MEAT_CUISINES = ("Seafood", "BBQ", "Mughlai")
PROPAGATION_ROUNDS = 3
# Restaurants without an opinion that each dish is averaged with.
SMOOTHING = 2.0


def dish_leanings(active: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How vegetarian each dish and each restaurant is, from -1 to 1: ``dish, leaning`` and ``url, leaning``.

    Restaurants with only vegetarian or only meat cuisines among the seeds start at 1 or -1. A dish
    takes the mean of the restaurants that offer it, and every other restaurant the mean of its
    dishes, several times over. So dishes that no seed restaurant offers are judged by their company.
    """
    liked = F.filter(trimmed_items(split_list(F.col("dish_liked"))), lambda dish: dish != "")
    listed = F.transform(menu_entries(F.col("menu_item")), lambda entry: entry["dish"])
    none = F.array().cast("array<string>")
    cuisines = trimmed_items(split_list(F.col("cuisines")))

    def serves(seeds: tuple[str, ...]) -> Column:
        return F.max(F.coalesce(F.arrays_overlap(cuisines, F.array(*map(F.lit, seeds))), F.lit(False)).cast("int"))

    restaurants = settled(active.groupBy("url").agg(
        (serves(VEGETARIAN_CUISINES) - serves(MEAT_CUISINES)).cast("double").alias("seed"),
        F.array_distinct(F.flatten(F.collect_set(F.concat(F.coalesce(liked, none), F.coalesce(listed, none))))).alias("dishes")))
    offers = restaurants.select("url", F.explode("dishes").alias("dish"))
    seeds = restaurants.select("url", "seed")
    leaning = seeds.withColumnRenamed("seed", "leaning")
    for _ in range(PROPAGATION_ROUNDS):
        dishes = settled(offers.join(leaning, "url").groupBy("dish").agg(
            (F.sum("leaning") / (F.count("*") + SMOOTHING)).alias("leaning")))
        by_dishes = offers.join(dishes, "dish").groupBy("url").agg(F.avg("leaning").alias("by_dishes"))
        leaning = settled(seeds.join(by_dishes, "url", "left").select(
            "url", F.when(F.col("seed") != 0, F.col("seed")).otherwise(F.coalesce("by_dishes", F.lit(0.0))).alias("leaning")))
    return dishes, leaning


def vegetarian_areas(active: DataFrame) -> DataFrame:
    """Restaurants of each location, those with mostly vegetarian food, and their share; most vegetarian first.

    A restaurant is vegetarian if its leaning is above zero (see ``dish_leanings``). An area is mostly
    vegetarian if more than half of its restaurants are.
    """
    _, leaning = dish_leanings(active)
    placed = active.select("location", "url").distinct().join(leaning, "url")
    counts = placed.groupBy("location").agg(
        F.count("*").alias("restaurants"), F.count(F.when(F.col("leaning") > 0, 1)).alias("vegetarian"))
    share = F.col("vegetarian") / F.col("restaurants")
    return (counts.withColumn("share", share).withColumn("mostly_vegetarian", F.col("share") > 0.5)
                  .orderBy(F.desc("share"), F.asc_nulls_last("location")))
