"""Outbreak areas: map points with many cases, joined through their neighbours.

Points are put on a sphere in three dimensions, where neither the date line nor
the poles are special, and into cubic cells so small that all points of one are
neighbours. Whole cells are then joined instead of points. The boxes around
the points of a cell's small parts tell in nearly all cases whether
two cells have neighbours in each other; only where they leave it open are single
points compared. The parts of a cell are few, however many points a city has.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.operators.cleaning import filter_time_range
from caseflow.operators.graphs import connected_components, cut_lineage

EARTH_RADIUS_KM = 6371.0
#: Small parts along the side of a cell.
PARTS = 16
AXES = ("x", "y", "z")
#: Cell numbers along an axis take so many bits of a cell's id.
_BITS = 21
#: Room for rounding where boxes are compared; single points are compared without it.
_MARGIN = 1e-9


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points given in degrees, on a sphere."""
    a1, a2 = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell_id(place: str, *shift: Column) -> Column:
    """One integer for the cell that a point (or, shifted, a neighbour of its cell) lies in."""
    moved = [F.col(f"{place}.{a}") + (shift[k] if shift else 0) + (1 << (_BITS - 1)) for k, a in enumerate(AXES)]
    return F.shiftleft(moved[0].cast("long"), 2 * _BITS) + F.shiftleft(moved[1].cast("long"), _BITS) + moved[2].cast("long")


def _placed(points: DataFrame, side: float) -> DataFrame:
    """Add the position on the sphere, the cell, and the part of the cell."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    position = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    points = points.withColumns({a: p * EARTH_RADIUS_KM for a, p in zip(AXES, position)})
    points = points.withColumn("at", F.struct(*(F.floor(F.col(a) / side).cast("int").alias(a) for a in AXES)))
    return points.withColumns({"cell": _cell_id("at"), "part": F.struct(*(F.floor(F.col(a) * PARTS / side) for a in AXES))})


def _box_gap(nearest: bool) -> Column:
    """The smallest or largest distance that points in the boxes ``a`` and ``b`` can have."""
    total = F.lit(0.0)
    for k in AXES:
        low, high = F.col(f"a.high_{k}"), F.col(f"b.high_{k}")
        gap = (
            F.greatest(F.col(f"a.low_{k}") - high, F.col(f"b.low_{k}") - low, F.lit(0.0))
            if nearest
            else F.greatest(low - F.col(f"b.low_{k}"), high - F.col(f"a.low_{k}"))
        )
        total = total + gap * gap
    return F.sqrt(total)


def _linked_cells(points: DataFrame, distance_km: float, chord: float) -> DataFrame:
    """Pairs of cells (a, b) that hold at least one pair of neighbours."""
    bounds = [f(a).alias(f"{name}_{a}") for a in AXES for f, name in ((F.min, "low"), (F.max, "high"))]
    boxes = cut_lineage(points.groupBy("cell", "part").agg(F.first("at").alias("at"), *bounds))
    cells = boxes.groupBy("cell").agg(F.first("at").alias("at"))
    # Neighbours lie at most two cells apart along each axis; one direction of each pair is enough.
    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    shifts = F.explode(F.array(*(F.struct(*(F.lit(v).alias(a) for v, a in zip(step, AXES))) for step in steps))).alias("shift")
    around = cells.select("cell", "at", shifts).select(F.col("cell").alias("one"), _cell_id("at", *(F.col(f"shift.{a}") for a in AXES)).alias("other"))
    pairs = around.join(cells.select(F.col("cell").alias("other")), "other")
    compared = (
        pairs.join(boxes.select(F.col("cell").alias("one"), F.struct("*").alias("a")), "one")
        .join(boxes.select(F.col("cell").alias("other"), F.struct("*").alias("b")), "other")
        .where(_box_gap(nearest=True) <= chord * (1 + _MARGIN))
        .withColumn("sure", _box_gap(nearest=False) <= chord * (1 - _MARGIN))
        .select("one", "other", F.col("a.part").alias("part_a"), F.col("b.part").alias("part_b"), "sure")
    )
    compared = cut_lineage(compared)
    sure = compared.where("sure").select("one", "other").distinct()
    unsure = compared.join(sure, ["one", "other"], "left_anti")
    lat_lon = ("latitude", "longitude")
    place = points.select("cell", "part", *lat_lon).distinct()
    sides = [place.select(F.col("cell").alias(c), F.col("part").alias(f"part_{s}"), *(F.col(k).alias(f"{k}_{s}") for k in lat_lon)) for c, s in (("one", "a"), ("other", "b"))]
    met = unsure.join(sides[0], ["one", "part_a"]).join(sides[1], ["other", "part_b"])
    near = great_circle_km(*(F.col(f"{k}_{s}") for s in "ab" for k in lat_lon)) <= distance_km
    return sure.union(met.where(near).select("one", "other").distinct())


def outbreak_areas(regional: DataFrame, start: dt.date, end: dt.date, min_cases: int = 100, distance_km: float = 100.0) -> DataFrame:
    """Areas of map points with at least ``min_cases`` new cases in the range, linked through
    neighbours at most ``distance_km`` apart.

    One row per area: ``region, latitude, longitude`` of its point with most cases (of equal ones
    the first by region, latitude and longitude), ``points`` and ``cases``.
    Points without usable coordinates (0, NaN or off the globe) are left out; a null
    label is a label of its own. ``distance_km`` is at least 0.01 and below a quarter of the globe.
    """
    if not 0.01 <= distance_km < EARTH_RADIUS_KM * math.pi / 2:
        raise ValueError("distance_km must be from 0.01 to a quarter of the globe")
    on_globe = F.col(S.LATITUDE).between(-90, 90) & F.col(S.LONGITUDE).between(-180, 180) & (F.col(S.LATITUDE) != 0) & (F.col(S.LONGITUDE) != 0)
    points = filter_time_range(regional, start, end).where(on_globe).groupBy("region", S.LATITUDE, S.LONGITUDE).agg(F.sum("confirmed").alias("cases"))
    points = points.where(F.col("cases") >= min_cases).select("region", *(F.col(k).cast("double").alias(k) for k in (S.LATITUDE, S.LONGITUDE)), "cases")
    chord = 2 * EARTH_RADIUS_KM * math.sin(distance_km / EARTH_RADIUS_KM / 2)
    # The diagonal of a cell is just below the distance.
    points = cut_lineage(_placed(points, chord / math.sqrt(3) * (1 - 1e-6)))
    links = _linked_cells(points, distance_km, chord).toDF("a", "b")
    areas = points.join(connected_components(links).toDF("cell", "root"), "cell", "left").groupBy(F.coalesce("root", "cell").alias("area"))
    first = F.min(F.struct((-F.col("cases")).alias("order"), F.col("region"), F.col(S.LATITUDE), F.col(S.LONGITUDE))).alias("first")
    found = areas.agg(first, F.count("*").alias("points"), F.sum("cases").cast("long").alias("cases"))
    return found.select("first.region", "first.latitude", "first.longitude", "points", "cases")
