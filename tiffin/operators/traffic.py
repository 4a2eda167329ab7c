"""Which parts of the map trains run through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coordinates are taken to a millionth of a degree (a tenth of a metre), so that borders are met exactly.
UNITS = 1_000_000


def whole_cells(place: str, size: str | int) -> str:
    """SQL for ``place`` divided by ``size``, rounded down also below zero."""
    return f"(({place}) - pmod({place}, {size})) div ({size})"


def route_pieces(coordinates: str) -> Column:
    """Straight pieces of a route from west to east, in units; its last point is a piece of its own.

    Points without a longitude from -180 to 180 and a latitude from -90 to 90 are skipped.
    """
    points = F.expr(f"""
        transform(filter({coordinates}, p -> get(p, 0) BETWEEN -180 AND 180 AND get(p, 1) BETWEEN -90 AND 90),
                  p -> struct(bigint(round(p[0] * {UNITS})) AS x, bigint(round(p[1] * {UNITS})) AS y))""")

    def piece(point: Column, place: Column) -> Column:
        onward = F.coalesce(F.get(points, place + 1), point)
        west, east = F.least(point, onward), F.greatest(point, onward)
        return F.struct(west["x"].alias("x0"), west["y"].alias("y0"), east["x"].alias("x1"), east["y"].alias("y1"))

    return F.transform(points, piece)


def traffic_map(flat_trains: DataFrame, cell_degrees: float = 0.25) -> DataFrame:
    """Distinct train numbers in each cell of the map: ``west, south, trains``.

    A cell includes its western and southern border. Each straight piece is cut into the columns of
    cells that it crosses, and in each column it covers the cells between the heights at which it
    enters and leaves. Whole numbers keep this exact where a route meets a corner.
    """
    size = round(cell_degrees * UNITS)
    pieces = (flat_trains.where("number IS NOT NULL")
                         .select("number", F.inline(route_pieces("coordinates"))).distinct())
    columns = pieces.withColumn("column", F.explode(F.expr(
        f"sequence({whole_cells('x0', size)}, {whole_cells('x1', size)})")))
    # Heights are fractions of (x1 - x0): a piece leaves a column before its eastern border, so a rising one stays below that height.
    leaves = f"(column + 1) * {size}"
    heights = columns.selectExpr(
        "number", "column", "y0", "y1", "x1 - x0 AS width",
        f"y0 * (x1 - x0) + (y1 - y0) * (greatest(x0, column * {size}) - x0) AS enter",
        f"y0 * (x1 - x0) + (y1 - y0) * (least(x1, {leaves}) - x0) - int(x1 >= {leaves} AND y1 > y0) AS leave")
    rows = heights.selectExpr(
        "number", "column",
        f"if(width = 0, {whole_cells('y0', size)}, {whole_cells('enter', f'greatest(width, 1) * {size}')}) AS one",
        f"if(width = 0, {whole_cells('y1', size)}, {whole_cells('leave', f'greatest(width, 1) * {size}')}) AS other")
    cells = rows.select("number", "column", F.explode(F.expr("sequence(least(one, other), greatest(one, other))")).alias("row"))
    return cells.groupBy("column", "row").agg(F.countDistinct("number").alias("trains")).select(
        (F.col("column") * size / UNITS).alias("west"), (F.col("row") * size / UNITS).alias("south"), "trains")
