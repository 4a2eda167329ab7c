"""Shortest rail distances against brute force. All networks are made up for the tests."""

import itertools
import os
import random

import pytest

from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck
from tiffin import staging
from tiffin.operators import networks
from tiffin.plans import railways

SCHEMA = "from_station_code string, to_station_code string, distance bigint, zone string"


def brute_force(trains):
    stations = sorted({s for a, b, *_ in trains for s in (a, b) if s is not None})
    best = {}
    for a, b, distance, _ in trains:
        if None not in (a, b, distance) and distance >= 0:
            best[a, b] = min(distance, best.get((a, b), distance))
    for middle, a, b in itertools.product(stations, repeat=3):
        if (a, middle) in best and (middle, b) in best:
            best[a, b] = min(best[a, middle] + best[middle, b], best.get((a, b), 1 << 60))
    return {(a, b, d) for (a, b), d in best.items() if a != b}


@pytest.mark.parametrize("seed", range(6))
def test_random_networks_with_cycles_and_zero_distances(spark, seed):
    pick = random.Random(seed)
    stations = ["A", "B", "C", "D", "E", "F", "a", "B ", "", None][:4 + seed]
    trains = [(pick.choice(stations), pick.choice(stations), pick.choice([0, 0, 1, 2, 7, 30, -1, None]), "Z")
              for _ in range(4 * len(stations))]
    found = networks.shortest_distances(networks.train_links(spark.createDataFrame(trains + trains[:3], SCHEMA)))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(trains))


def test_rounds_grow_with_the_logarithm_of_the_longest_way(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(staging.Scratch, "keep", lambda self, df, keep=staging.Scratch.keep: tables.append(0) or keep(self, df))
    line = [(f"{k:03}", f"{k + 1:03}", 1, "Z") for k in range(40)]
    found = networks.shortest_distances(networks.train_links(spark.createDataFrame(line, SCHEMA)))
    assert found.count() == 40 * 41 // 2 and len(tables) <= 8


def test_no_trains(spark):
    assert networks.shortest_distances(networks.train_links(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_distances_match_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(railways.station_distances(spark, data_dir), duck(data_dir), railways.STATION_DISTANCES_SQL)
