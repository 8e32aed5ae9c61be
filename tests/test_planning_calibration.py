"""Site plans against choosing one site after another, device offsets against a dense solution."""

import math
import random

import numpy as np

from hexsignal.operators import calibration as K
from hexsignal.operators import site_planning as P

CELLS = "h3_index long, latitude double, longitude double, measurement_count long, avg_rsrp double"


def metres(a, b):
    la, lo, lb, lp = map(math.radians, (a[1], a[2], b[1], b[2]))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def one_after_another(weak):
    near = {a[0]: {b[0] for b in weak if metres(a, b) <= 500} for a in weak}
    rows, left, plan = {a[0]: a for a in weak}, {a[0] for a in weak}, []
    while left:
        site = min(near, key=lambda s: (-len(near[s] & left), s))
        new = near[site] & left
        plan.append((len(plan) + 1, site, *rows[site][1:3], len(new), sum(rows[c][3] for c in new)))
        left -= new
    return plan


def test_plan_equals_choosing_one_after_another(spark):
    r = random.Random(3)
    cells = [(k, 33 + r.random() * 0.03, -111 + r.random() * 0.03, r.randint(1, 9), r.choice([-110.0, -108.0, -105.0, -90.0, None]))
             for k in r.sample(range(10_000), 250)]
    # An even grid, where many sites tie, and cells on both sides of the date line.
    cells += [(20_000 + 12 * i + j, 40 + i * 0.0012, 5 + j * 0.0015, 1, -120.0) for i in range(12) for j in range(12)]
    cells += [(30_000, 10.0, 179.999, 2, -120.0), (30_001, 10.0, -179.999, 3, -120.0)]
    plan = [tuple(x) for x in P.plan_sites(spark.createDataFrame(cells, CELLS)).orderBy("site_rank").collect()]
    assert plan == one_after_another([c for c in cells if c[4] is not None and c[4] < -105])


def test_no_weak_cell_needs_no_site(spark):
    assert P.plan_sites(spark.createDataFrame([(1, 33.0, -111.0, 5, -105.0)], CELLS)).count() == 0


def test_offsets_equal_a_dense_solution(spark):
    r = random.Random(4)
    bias = {d: r.gauss(0, 5) for d in [None, "", *"abcdefgh"]}
    rows = [(r.choice([1, 2, 3, 4, 5]), d, -90 + bias[d] + r.gauss(0, 2)) for d in bias for _ in range(r.choice([1, 4, 60]))]
    rows += [(6, "a", -70.0)] * 3000                    # a device that stays in one place
    rows += [(7, "far", -80.0), (7, "away", -90.0), (8, "alone", -100.0)]   # devices that meet none of the others
    devices, cells = sorted({x[1] for x in rows}, key=str), sorted({x[0] for x in rows})
    a, b = np.zeros((len(cells) + len(devices),) * 2), np.zeros(len(cells) + len(devices))
    for cell, device, signal in rows:
        i, j = cells.index(cell), len(cells) + devices.index(device)
        a[[i, i, j, j], [i, j, i, j]] += 1
        b[[i, j]] += signal
    a[range(len(cells), len(b)), range(len(cells), len(b))] += 10
    exact = np.linalg.solve(a, b)

    sums = K.cell_device_sums(spark.createDataFrame(rows, "h3_index long, device string, rsrp double")).checkpoint()
    offsets = K.device_offsets(sums)
    found = {x.device: x for x in K.device_names(offsets).collect()}
    assert set(found) == set(devices) and abs(sum(x.offset_db for x in found.values())) < 1e-2
    assert all(abs(found[d].offset_db - exact[len(cells) + k]) < 1e-3 for k, d in enumerate(devices))
    for x in K.calibrated_coverage(sums, offsets).collect():
        here = [y for y in rows if y[0] == x.h3_index]
        assert (x.n_readings, x.n_devices) == (len(here), len({y[1] for y in here}))
        assert abs(x.raw_rsrp - sum(y[2] for y in here) / len(here)) < 1e-9
        assert abs(x.calibrated_rsrp - exact[cells.index(x.h3_index)]) < 1e-3


def test_no_readings_have_no_offsets(spark):
    sums = K.cell_device_sums(spark.createDataFrame([], "h3_index long, device string, rsrp double"))
    assert K.calibrated_coverage(sums, K.device_offsets(sums)).count() == 0
