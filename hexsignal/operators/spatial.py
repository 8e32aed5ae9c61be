"""Towers near readings: in range, nearest and ranked, in one pass over the readings.

Distances are haversine great-circle metres on a sphere of radius 6,371,000 m.

Space is cut into boxes, a grid over unit-sphere vectors whose edge is the search radius.
For each box that holds readings, the few towers that can matter to any point in it are
gathered into one array. A reading then reads its box's array and works out all its tower
columns from it. Boxes are far fewer than readings, and the arrays are broadcast while a
check of their size allows, so that readings are neither shuffled nor joined to pairs.

Which towers can matter follows from the triangle inequality: with ``d`` the distance from
the middle of the box to its k-th nearest tower, and ``r`` from there to a corner, the k
nearest towers of every point in the box lie within ``d + 2 r`` of the middle. To find them
without pairing all boxes with all towers, box edges double level by level; the first level
at which k towers lie in or next to the box bounds how far away the nearest ones can be.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexsignal.operators.readings import READING_KEY

EARTH_RADIUS_M = 6_371_000.0
DEFAULT_RADIUS_M = 500.0
# Largest candidate table that is broadcast, by an estimate of its size in memory.
BROADCAST_BYTES = 64 << 20
BYTES_PER_BOX, BYTES_PER_CANDIDATE = 100, 120

SITE_COLUMNS = ["tower_id", "tower_lat", "tower_lon", "tower_type", "freq_band"]


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres; the asin argument is clamped to 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


BOX = ["bx", "by", "bz"]
_AROUND = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def _chord(metres: float) -> float:
    """Straight-line distance on the unit sphere of points this far apart."""
    return 2.0 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2.0)


def _vector(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def _boxes(lat: Column, lon: Column, edge: float) -> list[Column]:
    return [F.floor(v / edge).alias(b) for v, b in zip(_vector(lat, lon), BOX)]


def _coarser(level: Column | int) -> list[Column]:
    """Box that holds a finest box, with edges doubled ``level`` times."""
    return [F.floor(F.col(b) / F.pow(F.lit(2.0), F.lit(level))).alias(b) for b in BOX]


def _around() -> Column:
    return F.explode(F.array(*[F.struct(*[(F.col(b) + F.lit(o)).alias(b) for b, o in zip(BOX, offset)]) for offset in _AROUND]))


def pairs_in_range(points: DataFrame, key: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(key, near): every ordered pair of points at most ``radius_m`` apart, each point with itself included.

    A point meets those in its own box and the boxes next to it, so nothing is paired with all points.
    """
    edge = _chord(radius_m) * (1.0 + 1e-9)
    placed = points.select(F.struct(F.col(key).alias("id"), "latitude", "longitude").alias("a"),
                           *_boxes(F.col("latitude"), F.col("longitude"), edge))
    around = placed.select(F.col("a").alias("b"), *BOX).select("b", _around().alias("box")).select("b", "box.*")
    apart = haversine_m(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    return placed.join(around, BOX).where(apart <= radius_m).select(F.col("a.id").alias(key), F.col("b.id").alias("near"))


def usable_sites(sites: DataFrame) -> DataFrame:
    ok = (F.col("tower_lat").isNotNull() & F.col("tower_lon").isNotNull()
          & ~F.isnan("tower_lat") & ~F.isnan("tower_lon"))
    return sites.where(ok)


def candidate_sites(boxes: DataFrame, sites: DataFrame, edge: float, k: int) -> DataFrame:
    """Per box an array ``candidates`` of all sites that can be among the k nearest of a point
    in it, or within an edge's length of one. Boxes without candidates have no row."""
    top = max(0, math.ceil(math.log2(2.0 / edge)))
    levels = F.explode(F.array(*map(F.lit, range(top + 1)))).alias("level")
    placed = usable_sites(sites).select(
        F.struct(*SITE_COLUMNS).alias("site"), F.array(*_vector(F.col("tower_lat"), F.col("tower_lon"))).alias("at"),
        *_boxes(F.col("tower_lat"), F.col("tower_lon"), edge)).checkpoint()
    by_level = placed.select("site", "at", *BOX, levels).select("site", "at", "level", *_coarser(F.col("level")))

    # The finest level at which k sites lie in a box or next to it.
    reach = (by_level.groupBy("level", *BOX).agg(F.count(F.lit(1)).alias("n"))
             .select("level", "n", _around().alias("b")).select("level", "n", "b.*").groupBy("level", *BOX)
             .agg(F.sum("n").alias("n")).where(F.col("n") >= k).drop("n"))
    boxes = boxes.select(*BOX, F.struct(*BOX).alias("box"))
    found = (boxes.select("box", *BOX, levels).select("box", "level", *_coarser(F.col("level")))
             .join(reach, ["level", *BOX]).groupBy("box").agg(F.min("level").alias("level")))
    # Two levels up, edges are longer than the way to the farthest of those k sites.
    wide = boxes.join(found, "box", "left").select("box", *BOX, F.least(F.coalesce("level", F.lit(top)) + 2, F.lit(top)).alias("level"))
    wide = wide.select("box", "level", *_coarser(F.col("level"))).select("box", "level", _around().alias("b")).select("box", "level", "b.*")
    middle = [(F.col("box")[b] + 0.5) * edge for b in BOX]
    away = F.sqrt(sum(((F.col("at")[i] - m) * (F.col("at")[i] - m) for i, m in enumerate(middle)), F.lit(0.0)))
    pairs = wide.join(by_level, ["level", *BOX]).select("box", "site", away.alias("away")).checkpoint()

    nearest = Window.partitionBy("box").orderBy("away")
    kth = (pairs.select("box", "away", F.row_number().over(nearest).alias("n")).where(F.col("n") <= k)
           .groupBy("box").agg(F.when(F.count(F.lit(1)) == k, F.max("away")).alias("kth")))
    corner = edge * math.sqrt(3.0) / 2.0
    bound = F.greatest(F.col("kth") + 2 * corner, F.lit(edge + corner)) * (1 + 1e-9)
    return (pairs.join(kth, "box").where(F.col("kth").isNull() | (F.col("away") <= bound))
            .groupBy("box").agg(F.collect_list("site").alias("candidates")).select("box.*", "candidates"))


def with_near_sites(readings: DataFrame, sites: DataFrame, radius_m: float = DEFAULT_RADIUS_M, k: int = 1) -> DataFrame:
    """``readings`` with ``near``: an array of (distance_m, tower_id, tower_type, freq_band) that
    holds at least all sites within the radius and the k nearest ones; NULL without sites."""
    edge = _chord(radius_m) * (1.0 + 1e-9)
    boxed = readings.select("*", *[b.alias(f"_{name}") for name, b in
                                   zip(BOX, _boxes(F.col("latitude"), F.col("longitude"), edge))])
    boxes = boxed.select(*[F.col(f"_{b}").alias(b) for b in BOX]).distinct().checkpoint()
    found = candidate_sites(boxes, sites, edge, k).checkpoint()
    size = found.agg(F.count(F.lit(1)) * BYTES_PER_BOX + F.sum(F.size("candidates")) * BYTES_PER_CANDIDATE).first()[0] or 0
    found = found.select(*[F.col(b).alias(f"_{b}") for b in BOX], "candidates")
    if size <= BROADCAST_BYTES:
        found = F.broadcast(found)
    near = F.transform("candidates", lambda s: F.struct(
        haversine_m(F.col("latitude"), F.col("longitude"), s["tower_lat"], s["tower_lon"]).alias("distance_m"),
        s["tower_id"].alias("tower_id"), s["tower_type"].alias("tower_type"), s["freq_band"].alias("freq_band")))
    return boxed.join(found, [f"_{b}" for b in BOX], "left").select(*readings.columns, near.alias("near"))


def with_tower_columns(readings: DataFrame, sites: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """``readings`` with their nearest tower, at any distance, and the number of towers in range.

    Equal distances go to the lowest tower_id. Without towers the columns are NULL and 0.
    """
    nearest = F.array_min("near").alias("nearest")
    in_range = F.size(F.filter("near", lambda t: t["distance_m"] <= radius_m))
    return with_near_sites(readings, sites, radius_m).select(
        *readings.columns, nearest, F.when(F.col("near").isNull(), 0).otherwise(in_range).cast("long")
        .alias("tower_count_within_500m")).select(
        *readings.columns, F.col("nearest.tower_id").alias("nearest_tower_id"),
        F.col("nearest.distance_m").alias("distance_to_nearest_tower"),
        F.col("nearest.tower_type").alias("nearest_tower_type"),
        F.col("nearest.freq_band").alias("nearest_tower_freq_band"), "tower_count_within_500m")


def _positions(readings: DataFrame, keys) -> DataFrame:
    return readings.select(*keys, *[c for c in ("latitude", "longitude") if c not in keys])


def reading_sites_in_range(readings: DataFrame, sites: DataFrame,
                           radius_m: float = DEFAULT_RADIUS_M, keys=READING_KEY) -> DataFrame:
    """One row per (reading, tower) within radius_m, inclusive: the reading key, tower_id, distance_m."""
    near = F.filter("near", lambda t: t["distance_m"] <= radius_m)
    return (with_near_sites(_positions(readings, keys), sites, radius_m).select(*keys, F.explode(near).alias("t"))
            .select(*keys, "t.tower_id", "t.distance_m"))


def sites_within_radius(readings: DataFrame, sites: DataFrame,
                        radius_m: float = DEFAULT_RADIUS_M, keys=READING_KEY) -> DataFrame:
    """Towers within radius_m of each reading, 0 when none."""
    return with_tower_columns(_positions(readings, keys), sites, radius_m).select(*keys, "tower_count_within_500m")


def nearest_site(readings: DataFrame, sites: DataFrame, keys=READING_KEY) -> DataFrame:
    """Nearest tower of every reading, any distance; readings are kept when there are no towers."""
    return with_tower_columns(_positions(readings, keys), sites).select(
        *keys, "nearest_tower_id", "distance_to_nearest_tower", "nearest_tower_type", "nearest_tower_freq_band")


def rank_sites(readings: DataFrame, sites: DataFrame, k: int = 3, keys=READING_KEY) -> DataFrame:
    """The k nearest towers of each reading by distance, then tower_id: key, rank, tower_id, distance_m."""
    first = F.slice(F.array_sort("near"), 1, k)
    return (with_near_sites(_positions(readings, keys), sites, k=k).select(*keys, F.posexplode(first).alias("place", "t"))
            .select(*keys, (F.col("place") + 1).cast("int").alias("rank"), "t.tower_id", "t.distance_m"))


def site_serving_summary(nearest_with_cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Per tower: readings it is nearest to, their distinct cells, mean signal
    and mean distance; towers nearest to no reading get 0, 0 and NULLs."""
    served = (nearest_with_cells.where(F.col("nearest_tower_id").isNotNull())
              .groupBy(F.col("nearest_tower_id").alias("tower_id"))
              .agg(F.count(F.lit(1)).alias("n_readings"),
                   F.count_distinct("h3_index").alias("n_cells"),
                   F.avg("rsrp").alias("avg_rsrp"),
                   F.avg("distance_to_nearest_tower").alias("avg_distance_m")))
    return (sites.select("tower_id").join(served, "tower_id", "left")
            .select("tower_id",
                    F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
                    F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
                    "avg_rsrp", "avg_distance_m"))
