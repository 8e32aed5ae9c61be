"""Cells of the grid, connected gaps of weak signal and roll-ups, against brute force."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hexsignal.functions import icosa as I
from hexsignal.functions.cell_grid import cell_centre, cell_parent, is_cell, neighbours
from hexsignal.functions.hexgrid import cell_id_to_hex, with_cell_ids
from hexsignal.operators import areas as A

PUBLISHED = [(37.3615593, -122.0553238, 5, "85283473fffffff"), (37.3615593, -122.0553238, 7, "87283472bffffff"),
             (37.775938728915946, -122.41795063018799, 9, "8928308280fffff"), (40.689167, -74.044444, 10, "8a2a1072b59ffff")]


def cells_of(spark, points, resolution=10):
    df = with_cell_ids(spark.createDataFrame(points, "latitude double, longitude double"), resolution=resolution)
    return sorted({r.h3_index for r in df.collect()})


def test_published_cell_ids(spark):
    for lat, lng, resolution, text in PUBLISHED:
        assert [f"{c:x}" for c in cells_of(spark, [(lat, lng)], resolution)] == [text]


def test_neighbours_of_a_published_cell(spark):
    one = spark.createDataFrame([(int("8928308280fffff", 16),)], "h3_index long")
    ring = {r[0] for r in neighbours(one, resolution=9).select(cell_id_to_hex("neighbour")).collect()}
    assert ring == {"8928308280bffff", "89283082873ffff", "89283082877ffff", "8928308283bffff", "89283082807ffff", "89283082803ffff"}


def patch(lat, lng, step=0.0009, n=9):
    """Points around a place, dense enough to meet every resolution-10 cell there."""
    wide = step / max(0.05, math.cos(math.radians(lat)))
    return [(lat + i * step / 2, lng + j * wide / 2) for i in range(-n, n + 1) for j in range(-n, n + 1)]


def border_places():
    """A place in one base cell, one on the border of two, and a pentagon's centre."""
    pentagon = next(iter(I.PENTAGONS))
    centre = 1 << 59 | 10 << 52 | pentagon << 45 | (1 << 15) - 1
    (lat,), (lng,) = I.cell_centres([centre])
    low, high = -74.0, -40.0
    base = lambda x: int(I.cells_for_points(pd.Series([40.0]), pd.Series([x]), 10)[0]) >> 45 & 127
    while high - low > 1e-7:
        middle = (low + high) / 2
        low, high = (middle, high) if base(middle) == base(-74.0) else (low, middle)
    return [(33.3, -111.87), (40.0, low), (float(lat), float(lng))]


@pytest.mark.parametrize("place", range(3))
def test_gaps_equal_a_flood_fill(spark, place):
    cells = cells_of(spark, patch(*border_places()[place]))
    corners = {c: {(round(lat, 8), round(lng, 8)) for lat, lng in ring} for c, ring in zip(cells, I.cell_boundaries(cells))}
    weak = {c for k, c in enumerate(cells) if c * 2654435761 % 100 < 45}
    near = {c: {d for d in cells if d != c and len(corners[c] & corners[d]) == 2} for c in cells}
    found = {}
    for c in sorted(weak):
        todo = [] if c in found else [c]
        while todo:
            d = todo.pop()
            if d not in found:
                found[d] = c
                todo += near[d] & weak
    rows = [(c, -110.0 if c in weak else -105.0, k + 1, float(k)) for k, c in enumerate(cells)]
    table = spark.createDataFrame(rows, "h3_index long, avg_rsrp double, measurement_count long, avg_distance_to_nearest_tower double")
    members = A.gap_cells(table)
    assert {r.h3_index: r.gap_id for r in members.collect()} == found and len(set(found.values())) > 3
    gaps = {r.gap_id: r for r in A.coverage_gaps(table, members).collect()}
    assert sum(g.n_cells for g in gaps.values()) == len(weak) and set(gaps) == set(found.values())
    for gap, g in gaps.items():
        own = [r for r in rows if found.get(r[0]) == gap]
        assert g.measurement_count == sum(r[2] for r in own) and g.avg_rsrp == -110.0
        assert math.isclose(g.avg_distance_to_nearest_tower, sum(r[3] for r in own) / len(own))


def test_no_weak_cells_no_gaps(spark):
    table = spark.createDataFrame([(1, -90.0, 1, None), (2, None, 1, None)],
                                  "h3_index long, avg_rsrp double, measurement_count long, avg_distance_to_nearest_tower double")
    assert A.coverage_gaps(table, A.gap_cells(table)).count() == 0


def test_pyramid_adds_up_at_every_level(spark):
    places = [(33.3, -111.87), (33.9, -111.2), (40.0, -74.0), (-20.0, 30.0)]
    cells = cells_of(spark, [p for place in places for p in patch(*place, n=3)])
    rows = [(c, -80.0 - k % 30, 1 + k % 7) for k, c in enumerate(cells)]
    table = spark.createDataFrame(rows, "h3_index long, avg_rsrp double, measurement_count long")
    levels = {}
    for r in A.coverage_pyramid(table).collect():
        levels.setdefault(r.resolution, {})[r.h3_index] = r
    assert sorted(levels) == list(range(11)) and set(levels[10]) == set(cells)
    for resolution, found in levels.items():
        groups = {}
        for row in rows:
            above = row[0] & ~(15 << 52) | resolution << 52 | (1 << 3 * (15 - resolution)) - 1
            groups.setdefault(above, []).append(row)
        assert set(found) == set(groups)
        for cell, own in groups.items():
            readings = sum(r[2] for r in own)
            assert (found[cell].n_cells, found[cell].measurement_count) == (len(own), readings)
            assert math.isclose(found[cell].avg_rsrp, sum(r[1] * r[2] for r in own) / readings)
            assert found[cell].min_avg_rsrp == min(r[1] for r in own)


def test_parents_centres_and_validity(spark):
    fine = int("8928308280fffff", 16)
    df = spark.createDataFrame([(fine,)], "c long")
    assert f"{df.select(cell_parent(F.col('c'), 5)).first()[0]:x}" == "85283083fffffff"
    centre = df.select(cell_centre("c").alias("p")).select("p.*").first()
    assert cells_of(spark, [tuple(centre)], 9) == [fine]
    pentagon = 1 << 59 | 10 << 52 | next(iter(I.PENTAGONS)) << 45 | (1 << 15) - 1
    good = int("8a2a1072b59ffff", 16)
    cases = {good: True, pentagon: True, pentagon | 2 << 15: True, pentagon | 1 << 15: False, pentagon | 1 << 42 | 1 << 15: False,
             good | 1 << 56: False, good | 1 << 63 - 1: False, good & ~1: False, fine: False, good | 7 << 15: False,
             good & ~(127 << 45) | 122 << 45: False, 0: False, -1: False, -good: False}
    got = spark.createDataFrame([(c,) for c in cases], "c long").select("c", is_cell(F.col("c"), 10)).collect()
    assert dict(map(tuple, got)) == cases
