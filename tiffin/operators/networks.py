"""Shortest ways through a network of trains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.staging import Scratch, settled


# More than a way can have: its trains are fewer than the stations.
MAX_TRAINS = 1_000_000_000


def train_links(flat_trains: DataFrame) -> DataFrame:
    """One row (``start, end, distance, trains``) per pair of stations that a train connects directly.

    Trains without a station code or with an unknown or negative distance are left out, and so are
    round trips: they never shorten a way.
    """
    return (flat_trains
            .where("from_station_code IS NOT NULL AND to_station_code IS NOT NULL AND distance >= 0 "
                   "AND from_station_code != to_station_code")
            .groupBy(F.col("from_station_code").alias("start"), F.col("to_station_code").alias("end"))
            .agg(F.min("distance").alias("distance"))
            .withColumn("trains", F.lit(1)))


def shortest_distances(links: DataFrame) -> DataFrame:
    """Smallest sum of distances over any number of trains, for each ordered pair of connected stations.

    Each round doubles the number of trains up to which distances are final. A shortest way of more
    than ``reach`` trains begins with a shortest way of exactly ``reach`` trains, so only those are
    joined with the known ways. The rounds thus grow with the logarithm of the longest way, and few
    rows take part in the last ones. A table of ways is small for the ways that it leads to, so each
    round deals its starts out to all tasks, whatever its size, and each task keeps its best ways only.
    """
    tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with Scratch(links.sparkSession, "shortest-distances") as scratch:
        ways, reach = scratch.keep(links.select("start", "end", "distance", "trains")), 1
        while not ways.where(F.col("trains") >= reach).isEmpty():
            first = ways.where(F.col("trains") == reach).select(
                "start", F.col("end").alias("change"), F.col("distance").alias("so_far")).repartition(tasks, "start")
            onward = ways.select(F.col("start").alias("change"), "end", "distance", "trains")
            longer = first.join(onward, "change").where("start != end").select(
                "start", "end", (F.col("so_far") + F.col("distance")).alias("distance"),
                (F.col("trains") + reach).alias("trains"))
            # One number orders ways by distance, then trains: unlike a struct, Spark keeps its minimum in a hash table.
            rank = F.col("distance").cast("decimal(20,0)") * MAX_TRAINS + F.col("trains")
            best = ways.unionByName(longer).groupBy("start", "end").agg(F.min(rank).alias("rank"))
            ways = scratch.keep(best.select("start", "end", F.expr(f"rank div {MAX_TRAINS}").alias("distance"),
                                            (F.col("rank") % MAX_TRAINS).cast("int").alias("trains")))
            reach *= 2
        return settled(ways.select(F.col("start").alias("from_station_code"), F.col("end").alias("to_station_code"),
                                   "distance"))
