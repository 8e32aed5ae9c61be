"""Model fits on small made-up cells: error against the mean, folds by area, unmeasured places."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from hexsignal.functions.hexgrid import with_cell_ids
from hexsignal.operators import cells as C
from hexsignal.operators import model as M
from hexsignal.operators import unseen_areas as U
from hexsignal.sources.tables import SITE_SCHEMA

FEW = M.BoostParams(rounds=8, step_size=0.2, min_instances_per_node=2)


@pytest.fixture(scope="module")
def cells(spark):
    """Cells whose signal fades from south to north."""
    r = random.Random(4)
    rows = [(33.0 + k % 20 * 0.004, -111.0 + k // 20 * 0.004) for k in range(400)]
    placed = with_cell_ids(spark.createDataFrame(rows, "latitude double, longitude double")).dropDuplicates([C.CELL]).collect()
    schema = ", ".join([f"{C.CELL} long", f"{C.LABEL} double"] + [f"{c} double" for c in C.FEATURES])
    made = [(p[C.CELL], -80.0 - 400 * (p.latitude - 33.0) + r.random(), p.latitude, p.longitude, *[r.random() for _ in range(9)]) for p in placed]
    return spark.createDataFrame(made, schema).withColumn("split", C.assign_split(F.col(C.CELL))).checkpoint()


def rmse(rows):
    return math.sqrt(sum((a - b) ** 2 for a, b in rows) / len(rows))


def test_model_beats_the_mean_and_curve_falls(cells):
    train, rest = cells.where("split = 'train'"), cells.where("split = 'holdout'")
    model = M.train_regressor(train, params=FEW)
    mean = train.agg(F.avg(C.LABEL)).first()[0]
    scored = M.predict(model, rest).collect()
    assert rmse([(r.prediction, r[C.LABEL]) for r in scored]) < 0.6 * rmse([(mean, r[C.LABEL]) for r in scored])
    curve = [r.val_rmse for r in M.validation_curve(model, rest).orderBy("round").collect()]
    assert len(curve) == 8 and curve[-1] < curve[0] and math.isclose(curve[-1], rmse([(r.prediction, r[C.LABEL]) for r in scored]))


def test_registry_prefers_version_ten_and_counts_splits(spark, cells, tmp_path):
    model = M.train_regressor(cells, params=M.BoostParams(rounds=2, min_instances_per_node=2))
    registry = M.Registry(spark, str(tmp_path / "registry"))
    for _ in range(10):
        registry.register("m", model, M.FeatureLookup(table="t"), {"val_rmse": 1.0})
        registry.promote_latest()
    version, loaded, lookup, path = registry.load("m")
    assert (version, lookup.features) == (10, tuple(C.FEATURES))
    found = M.feature_importance(spark, path).collect()
    assert found[0].feature == "latitude" and len(found) == 11
    keys = spark.createDataFrame([(cells.first()[C.CELL],), (5,), (None,)], f"{C.CELL} long")
    got = {r[C.CELL]: r.prediction for r in M.score_cells(loaded, keys, cells, lookup).collect()}
    assert got[5] is got[None] is None and sum(v is not None for v in got.values()) == 1


def test_no_area_is_in_fit_and_test(spark, cells, monkeypatch):
    fitted = []

    def recorded(rows, **kwargs):
        fitted.append({r[C.CELL] for r in rows.collect()})
        return M.train_regressor(rows, **kwargs)

    monkeypatch.setattr(U, "train_regressor", recorded)
    got = {r.fold: r for r in U.spatial_validation(cells, FEW).collect()}
    area = lambda c: c & ~(15 << 52) | 8 << 52 | (1 << 21) - 1
    fold = lambda c: int(hashlib.md5(f"{area(c)}:42".encode()).hexdigest()[:8], 16) % 5
    every = {r[C.CELL]: r[C.LABEL] for r in cells.collect()}
    assert {f: r.n_cells for f, r in got.items()} == {f: sum(fold(c) == f for c in every) for f in map(fold, every)}
    for own in fitted:
        left_out = {area(c) for c in every.keys() - own}
        assert left_out and not left_out & {area(c) for c in own}
    for f, r in got.items():
        others = [y for c, y in every.items() if fold(c) != f]
        mean = sum(others) / len(others)
        assert math.isclose(r.baseline_rmse, rmse([(mean, y) for c, y in every.items() if fold(c) == f]), rel_tol=1e-9)
        assert r.mae <= r.rmse < r.baseline_rmse
    alone = U.spatial_validation(cells.limit(1), FEW).collect()
    assert [tuple(r)[1:] for r in alone] == [(1, None, None, None)] and U.spatial_validation(cells.limit(0)).count() == 0


def test_unmeasured_places(spark, cells):
    sites = spark.createDataFrame([(1, 33.0, -111.0, "macro", "n71"), (2, 33.07, -110.95, "small_cell", None)], SITE_SCHEMA)
    far = int("8a2a1072b59ffff", 16)
    asked = spark.createDataFrame([(far,), (far,), (None,), (7,), (far + 1,), (cells.first()[C.CELL],)], f"{C.CELL} long")
    got = {r[C.CELL]: r for r in U.predict_unmeasured_cells(cells.select(C.CELL, C.LABEL, "split"), asked, sites, FEW).collect()}
    held = {r[C.CELL]: r[C.LABEL] for r in cells.where("split = 'holdout'").collect()}
    assert set(got) == set(held) | {far} and got[far].actual_rsrp is None and math.isfinite(got[far].prediction)
    mean = cells.where("split = 'train'").agg(F.avg(C.LABEL)).first()[0]
    assert rmse([(got[c].prediction, y) for c, y in held.items()]) < rmse([(mean, y) for y in held.values()])
    assert abs(got[far].latitude - 40.6892) < 0.001 and got[far].nearest_tower_type_enc == 1 and got[far].nearest_tower_freq_band_enc == -1
    assert got[far].tower_count_within_500m == 0 and got[far].distance_to_nearest_tower > 3e6
