"""Cell tables, coverage map and summaries on hand-made rows, NULLs and halves included."""

import json
import math

import pytest
from pyspark.sql import functions as F

from hexsignal.operators import cells as C
from hexsignal.operators import coverage as V
from hexsignal.operators import readings as R
from hexsignal.sources import tables as T

CELL = int("8a2a1072b59ffff", 16)


def rows_of(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture(scope="module")
def features(spark):
    schema = ", ".join([f"{C.CELL} long"] + [f"{c} {'int' if c in C.INT_FEATURES else 'long' if c == 'measurement_count' else 'double'}"
                                             for c in C.FEATURES])
    return spark.createDataFrame([(CELL, 40.5, -74.5, 120.25, 1, 3, 0.25, 0, None, None, -0.05, 4),
                                  (CELL + 1, 41.0, -75.0, None, -1, 9, 0.0, 4, 1.5, 2.5, 0.0, 1),
                                  (CELL + 2, 42.0, -76.0, 10.35, 0, 0, 1.0, 2, 1.0, 1.0, -60.25, 2)], schema)


@pytest.fixture(scope="module")
def view(spark, features):
    labels = spark.createDataFrame([(CELL, -90.125, "train"), (CELL + 1, -100.0, "holdout"), (7, -1.0, "train")],
                                   f"{C.CELL} long, {C.LABEL} double, split string")
    scores = spark.createDataFrame([(CELL + 1, -96.255), (8, -1.0)], f"{C.CELL} long, prediction double")
    return V.coverage_view(features, labels, scores)


def test_rollup_of_one_cell(spark):
    schema = ("latitude double, longitude double, h3_index long, distance_to_nearest_tower double, nearest_tower_type_enc int, "
              "nearest_tower_freq_band_enc int, tower_count_within_500m long, network_type_enc int, hour_of_day int, "
              "day_of_week int, wifi_rssi_filled double, rsrp double")
    rows = [(1.0, 2.0, 5, 100.0, 1, -1, 0, 0, 10, 1, 0.0, -80.0), (2.0, 4.0, 5, 200.0, 1, 2, 1, 3, None, None, -50.0, -90.0),
            (3.0, 6.0, 5, 600.0, 0, -1, 2, 0, 13, 2, -40.0, -91.0), (9.0, 9.0, 6, None, -1, -1, 0, -1, None, None, 0.0, -70.0)]
    got = rows_of(C.rollup_cells(spark.createDataFrame(rows, schema)).drop("split"), C.CELL)
    assert got == [(5, 2.0, 4.0, 300.0, 1, -1, 1.0, 0, 11.5, 1.5, -30.0, 3, -87.0),
                   (6, 9.0, 9.0, None, -1, -1, 0.0, -1, None, None, 0.0, 1, -70.0)]


def test_splits_and_training_set(spark, features):
    labels = spark.createDataFrame([(CELL, -90.0, "train"), (CELL + 1, -91.0, "holdout"), (CELL + 9, -92.0, "train")],
                                   f"{C.CELL} long, {C.LABEL} double, split string")
    assert dict(C.split_counts(labels).collect()) == {"train": 2, "holdout": 1}
    assert dict(C.split_counts(labels.limit(0)).collect()) == {"train": 0, "holdout": 0}
    train = C.select_split(labels, "train")
    assert rows_of(train, C.CELL) == [(CELL, -90.0), (CELL + 9, -92.0)]
    got = C.training_set(train, features)
    assert got.columns == [*C.FEATURES, C.LABEL]
    assert rows_of(got, C.LABEL) == [(*[None] * 11, -92.0), (40.5, -74.5, 120.25, 1, 3, 0.25, 0, None, None, -0.05, 4, -90.0)]
    parts = {r.part for r in C.validation_split(spark.range(200).select(F.col("id").alias(C.CELL), F.lit(0.0).alias(C.LABEL))).collect()}
    assert parts == {"fit", "validation"}


def test_view_keeps_every_feature_row(view):
    got = {r[C.CELL]: (r.actual_rsrp, r.split, r.predicted_rsrp) for r in view.collect()}
    assert got == {CELL: (-90.125, "train", None), CELL + 1: (-100.0, "holdout", -96.255), CELL + 2: (None, None, None)}
    assert rows_of(V.unscored_cells(view), C.CELL) == [(CELL, "train"), (CELL + 2, None)]
    assert tuple(V.coverage_counts(view).first()) == (3, 1, 2, 1, 1)
    assert tuple(V.coverage_counts(view.limit(0)).first()) == (0, 0, 0, 0, 0)


def test_lookup_returns_a_cell_once(spark, view):
    asked = spark.createDataFrame([(CELL,), (CELL,), (None,), (99,)], f"{C.CELL} long")
    assert [r[C.CELL] for r in V.lookup_cells(view, asked).collect()] == [CELL]


def test_error_summary_uses_displayed_values(view):
    m = V.coverage_metrics(view).first()
    assert (m.n, m.avg_actual, m.avg_predicted) == (1, -100.0, -96.26)               # halves round away from zero
    assert math.isclose(m.mae, 3.74) and math.isclose(m.rmse, 3.74)
    assert tuple(V.coverage_metrics(view.limit(0)).first()) == (0, None, None, None, None)
    assert [r.split for r in V.coverage_metrics(view, by=["split"]).collect()] == ["holdout"]


def test_display_of_cells(features):
    decoded = rows_of(V.decode_cell_categories(features), C.CELL)
    assert decoded == [(CELL, "Small Cell", "B2", "LTE"), (CELL + 1, "Unknown", "Unknown", "HSPA"), (CELL + 2, "Macro", "n71", "UMTS")]
    rounded = rows_of(V.round_measures(features.withColumn(C.LABEL, F.lit(-90.125))), C.CELL)
    assert rounded == [(CELL, 120.3, 0.3, -0.1, -90.13), (CELL + 1, None, 0.0, 0.0, -90.13), (CELL + 2, 10.4, 1.0, -60.3, -90.13)]


def test_export_writes_nulls_and_outlines(view, tmp_path):
    path = str(tmp_path / "map")
    got = {r.h3_hex: r for r in V.export_coverage(view.where(F.col(C.CELL) == CELL), path).collect()}
    r = got["8a2a1072b59ffff"]
    assert (r.actual_rsrp, r.predicted_rsrp, r.split, r.tower_type, r.measurement_count) == (-90.13, None, "train", "Small Cell", 4)
    assert len(r.boundary) == 7 and r.boundary[0] == r.boundary[-1]
    text = "".join(p.read_text() for p in (tmp_path / "map").glob("part-*"))
    assert json.loads(text)["predicted_rsrp"] is None


def test_prediction_summary_skips_missing_values(spark):
    scored = spark.createDataFrame([(-80.0, -82.0), (-90.0, None), (None, -70.0)], f"{C.LABEL} double, prediction double")
    assert tuple(V.prediction_summary(scored).first()) == (3, -85.0, -76.0, 2.0)


def test_defaults_of_readings(spark):
    rows = [(1.0, 1.0, None, None, None), (1.0, 2.0, None, -50.0, 3)]
    df = spark.createDataFrame(rows, "latitude double, longitude double, timestamp timestamp, wifi_rssi double, tower_count_within_500m long")
    assert [r[3:] for r in rows_of(R.fill_reading_defaults(df), "longitude")] == [(0.0, 0), (-50.0, 3)]


def test_feature_table_rejects_bad_keys(spark):
    for keys in ([1, 1], [1, None]):
        with pytest.raises(ValueError):
            T.check_unique_key(spark.createDataFrame([(k,) for k in keys], "k long"), ["k"])
    T.check_unique_key(spark.createDataFrame([(1,), (2,)], "k long"), ["k"])
