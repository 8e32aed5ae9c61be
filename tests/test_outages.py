"""Cells without a tower equal a full rebuild from the remaining towers."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from hexsignal.functions.hexgrid import with_cell_ids
from hexsignal.operators import cells as C
from hexsignal.operators import model as M
from hexsignal.operators import outages as O
from hexsignal.operators import readings as R
from hexsignal.operators import spatial as S
from hexsignal.sources.tables import SITE_SCHEMA


def rebuilt(readings, sites):
    return {r[C.CELL]: r for r in C.rollup_cells(R.model_inputs(S.with_tower_columns(readings, sites))).collect()}


def alike(a, b):
    return all(x == y or None not in (x, y) and math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b))


def test_outages_equal_rebuilds(spark):
    r = random.Random(7)
    sites = [(k, 33.0 + r.random() * 0.02, -111.0 + r.random() * 0.02, r.choice(["macro", "small_cell"]), r.choice(["n71", "B2", None])) for k in range(3)]
    sites.append((9, 60.0, 10.0, "macro", "B2"))                           # matters to no reading
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(33.0 + r.random() * 0.02, -111.0 + r.random() * 0.02, start + dt.timedelta(hours=k), -80.0 - k % 40, None, "NETWORK_TYPE_LTE") for k in range(150)]
    readings = with_cell_ids(spark.createDataFrame(
        rows, "latitude double, longitude double, timestamp timestamp, rsrp double, wifi_rssi double, network_type string")).checkpoint()
    towers = spark.createDataFrame(sites, SITE_SCHEMA)
    without = O.cells_without_towers(readings, towers).checkpoint()
    got = {}
    for x in without.collect():
        got.setdefault(x.tower_id, {})[x[C.CELL]] = x
    all_cells = rebuilt(readings, towers)
    for k in range(3):
        new = rebuilt(readings, towers.where(F.col("tower_id") != k))
        assert all(alike([x[c] for c in C.FEATURES], [new[cell][c] for c in C.FEATURES]) for cell, x in got[k].items())
        changed = {cell for cell in new if not alike([new[cell][c] for c in C.FEATURES], [all_cells[cell][c] for c in C.FEATURES])}
        assert changed and changed <= set(got[k])
    assert 9 not in got and set().union(*got.values()) == set(all_cells)

    cells = C.rollup_cells(R.model_inputs(S.with_tower_columns(readings, towers)))
    model = M.train_regressor(cells, params=M.BoostParams(rounds=3, min_instances_per_node=2))
    impact = {x.tower_id: x for x in O.tower_outage_impact(cells, without, towers, model).collect()}
    assert len(impact) == 4 and tuple(impact[9])[1:] == (0, None, None, None, 0)
    for k in range(3):
        assert impact[k].n_cells == len(got[k]) and impact[k].distance_without_m >= impact[k].distance_m


def test_sole_tower(spark):
    readings = spark.createDataFrame([(33.0, -111.0, None, -80.0, None, None, 5)], "latitude double, longitude double, timestamp timestamp, "
                                     "rsrp double, wifi_rssi double, network_type string, h3_index long")
    one = spark.createDataFrame([(1, 33.1, -111.0, "macro", "B2")], SITE_SCHEMA)
    x = O.cells_without_towers(readings, one).first()
    assert (x.tower_id, x.avg_distance_to_nearest_tower, x.dominant_tower_type_enc, x.avg_tower_count_within_500m) == (1, None, -1, 0.0)
    assert O.cells_without_towers(readings, one.limit(0)).count() == 0
