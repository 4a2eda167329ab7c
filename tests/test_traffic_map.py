"""The map of rail traffic against exact geometry on made-up routes."""

import math
import random
from fractions import Fraction

from tiffin.operators.traffic import traffic_map
from tiffin.plans import railways


def crossed_cells(start, end, size):
    """Cells of all points between two points: those at each crossing of a cell border, and those halfway between crossings."""
    places = {Fraction(0), Fraction(1)}
    for a, b in zip(start, end):
        low, high = sorted((a, b))
        if a != b:
            places |= {(k * size - a) / (b - a) for k in range(math.ceil(low / size), math.floor(high / size) + 1)}
    places = sorted(places)
    places += [(a + b) / 2 for a, b in zip(places, places[1:])]
    return {tuple(math.floor((a + (b - a) * at) / size) for a, b in zip(start, end)) for at in places}


def test_equals_exact_geometry(spark):
    pick = random.Random(5)
    size = Fraction(1, 4)
    routes = []
    for k in range(300):
        step = pick.choice([Fraction(1, 4), Fraction(1, 8), Fraction(1, 100), Fraction(1, 100_000)])
        routes.append((f"0{k % 200}", [tuple(step * round(Fraction(pick.uniform(-3, 3)) / step) for _ in "xy")
                                       for _ in range(pick.randint(1, 4))]))
    want = {}
    for number, route in routes:
        for start, end in zip(route, route[1:] + route[-1:]):
            for cell in crossed_cells(start, end, size):
                want.setdefault(cell, set()).add(number)

    def found(routes):
        table = spark.createDataFrame([(n, [[float(v) for v in p] for p in r]) for n, r in routes],
                                      "number string, coordinates array<array<double>>")
        return {(r.west, r.south): r.trains for r in traffic_map(table).collect()}

    got = found(routes)
    assert got == {(c / 4, r / 4): len(numbers) for (c, r), numbers in want.items()}
    assert got == found([(number, route[::-1]) for number, route in routes + routes[:9]])


def test_points_outside_the_map_are_skipped(spark):
    table = spark.createDataFrame([
        ("1", [[0.1, 0.1], [200.0, 0.1], [None, 1.0], [0.3, 0.1], [5.0], None, [float("nan"), 0.0]]), ("01", [[0.25, 0.0]]),
        (None, [[9.0, 9.0]]), ("2", []), ("3", None)], "number string, coordinates array<array<double>>")
    assert sorted(map(tuple, traffic_map(table).collect())) == [(0.0, 0.0, 1), (0.25, 0.0, 2)]


def test_given_tables(spark, sf001, odd):
    assert railways.rail_traffic_map(spark, sf001).count() > 100
    assert railways.rail_traffic_map(spark, odd).count() > 0
