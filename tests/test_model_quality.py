"""Anonymous areas, errors by distance and age, and signal ranges on small made-up cells."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from hexsignal.functions.hexgrid import with_cell_ids
from hexsignal.operators import areas as A
from hexsignal.operators import cells as C
from hexsignal.operators import model as M
from hexsignal.operators import model_quality as MQ

FEW = M.BoostParams(rounds=8, step_size=0.2, min_instances_per_node=5)


def parent(cell, resolution):
    return cell & ~(15 << 52) | resolution << 52 | (1 << 3 * (15 - resolution)) - 1


def test_anonymous_areas_match_brute_force(spark):
    r = random.Random(6)
    rows = [(33.0 + r.random() ** 3, -111.0 + r.random() ** 3, f"d{int(r.random() ** 2 * 40)}", -90.0 - k % 9) for k in range(900)]
    rows += [(-60.0, 20.0, "alone", -100.0)] * 7
    table = with_cell_ids(spark.createDataFrame(rows, "latitude double, longitude double, device string, rsrp double")).checkpoint()
    got = {r[C.CELL]: tuple(r)[1:] for r in A.anonymous_coverage(table, table).collect()}
    waiting, want = [tuple(x) for x in table.select(C.CELL, "device", "rsrp").collect()], {}
    for resolution in range(10, -1, -1):
        groups = {}
        for row in waiting:
            groups.setdefault(parent(row[0], resolution), []).append(row)
        for area, own in list(groups.items()):
            if len({d for _, d, _ in own}) >= 5:
                want[area] = (resolution, len({d for _, d, _ in own}), len({c for c, _, _ in own}), len(own), sum(s for *_, s in own) / len(own))
                del groups[area]
        waiting = [row for own in groups.values() for row in own]
    assert set(got) == set(want) and len({w[0] for w in want.values()}) > 3 and any(d == "alone" for _, d, _ in waiting)
    for area, w in want.items():
        assert got[area][:4] == w[:4] and math.isclose(got[area][4], w[4])


def test_error_by_distance(spark):
    scored = spark.createDataFrame([(0.0, -80.0, -82.0), (499.9, -80.0, -79.0), (500.0, -90.0, -86.0), (None, -70.0, -70.0)],
                                   f"avg_distance_to_nearest_tower double, {C.LABEL} double, prediction double")
    got = {r.from_m: tuple(r)[1:] for r in MQ.error_by_distance(scored).collect()}
    assert got == {0: (2, math.sqrt(2.5), 1.5, -0.5), 500: (1, 4.0, 4.0, 4.0), None: (1, 0.0, 0.0, 0.0)}


def made_cells(spark, n):
    """Cells whose signal follows their latitude, with noise that grows with their longitude."""
    r = random.Random(9)
    rows = []
    for k in range(n):
        values = [r.random() for _ in C.FEATURES]
        rows.append((k, "train", -80.0 - 30 * values[0] + r.gauss(0, 0.5 + 6 * values[1]), *values))
    return spark.createDataFrame(rows, f"{C.CELL} long, split string, {C.LABEL} double, " + ", ".join(f"{c} double" for c in C.FEATURES))


def test_ranges_hold_nine_in_ten_unseen_cells(spark):
    cells = made_cells(spark, 3000).checkpoint()
    model = M.train_regressor(cells.where("h3_index % 3 = 0"), params=FEW)
    unseen, new = cells.where("h3_index % 3 = 1"), cells.where("h3_index % 3 = 2")
    got = MQ.prediction_ranges(new, unseen, model, params=FEW).collect()
    inside = [r.low_rsrp <= r.actual_rsrp <= r.high_rsrp for r in got]
    assert len(got) == 1000 and 0.85 < sum(inside) / len(inside) < 0.95
    got.sort(key=lambda r: r.high_rsrp - r.low_rsrp)
    error = [(r.prediction - r.actual_rsrp) ** 2 for r in got]
    assert sum(error[500:]) > 2 * sum(error[:500])
    blind = MQ.prediction_ranges(new, unseen.limit(0), model).first()
    assert blind.high_rsrp - blind.prediction == blind.prediction - blind.low_rsrp == MQ.UNKNOWN_HALF_WIDTH_DBM


def test_aging_counts_known_and_new_cells(spark):
    known = made_cells(spark, 200)
    at = lambda *d: dt.datetime(*d, 12, tzinfo=dt.timezone.utc)
    readings = [(k, at(2026, 3, 3), -90.0) for k in range(5)] + [(0, at(2026, 3, 8), -92.0), (900, at(2026, 3, 8), -92.0),
                (901, at(2026, 3, 9), -70.0), (1, at(2026, 3, 1), -70.0), (1, None, -70.0)]
    table = spark.createDataFrame(readings, f"{C.CELL} long, timestamp timestamp, rsrp double")
    got = {r.week_start: r for r in MQ.model_aging(known, table, dt.date(2026, 3, 1), FEW).collect()}
    assert {w: (r.n_cells, r.n_new_cells) for w, r in got.items()} == {dt.date(2026, 3, 2): (5, 1), dt.date(2026, 3, 9): (0, 1)}
    first, mean = got[dt.date(2026, 3, 2)], known.agg(F.avg(C.LABEL)).first()[0]
    actual = [-91.0, -90.0, -90.0, -90.0, -90.0]
    assert math.isclose(first.baseline_rmse, math.sqrt(sum((mean - a) ** 2 for a in actual) / 5))
    assert first.rmse >= first.mae >= abs(first.mean_error) and tuple(got[dt.date(2026, 3, 9)])[3:] == (None,) * 4
    assert MQ.model_aging(known.limit(0), table, dt.date(2026, 3, 1), FEW).count() == 2
