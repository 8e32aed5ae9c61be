import hashlib

from pyspark.sql import functions as F

from hexsignal.operators import cells as C
from hexsignal.operators import coverage as V
from hexsignal.plans.snapshots import apply_changes, feature_changes


def test_split_draw_is_md5_of_key_and_seed(spark):
    keys = [0, 1, 2, 617700169958293503]
    df = spark.createDataFrame([(k,) for k in keys], "h3_index long")
    got = [r[0] for r in df.select(C.split_draw(F.col("h3_index"), "42")).collect()]
    want = [int(hashlib.md5(f"{k}:42".encode()).hexdigest()[:8], 16) / 2 ** 32 for k in keys]
    assert got == want
    splits = [r[0] for r in df.select(C.assign_split(F.col("h3_index"))).collect()]
    assert splits == ["train" if w < 0.8 else "holdout" for w in want]


def test_dominant_code_tie_rule(spark):
    rows = [(1, 2), (1, 2), (1, 0), (1, 0), (2, -1), (2, -1), (2, 3), (2, 3), (3, -1), (4, None)]
    df = spark.createDataFrame(rows, "cell long, code int")
    got = dict(df.groupBy("cell").agg(C.dominant_code(F.col("code")).alias("d")).collect())
    assert got == {1: 0, 2: 3, 3: -1, 4: None}


def test_distinct_counts_exact_and_estimate(spark):
    ids = spark.range(0, 5000).select((F.col("id") % 97 * 1000003).alias("h3_index"))
    assert C.distinct_cells(ids).first()[0] == 97
    assert C.approx_distinct_cells(ids).first()[0] == 97
    many = spark.range(0, 200000).select((F.col("id") * 7919).alias("h3_index"))
    est = C.approx_distinct_cells(many).first()[0]
    assert abs(est - 200000) / 200000 < 0.05


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(-80.0, -82.0), (-90.0, -90.0), (-100.0, -96.0), (None, -1.0)],
                               "avg_rsrp double, prediction double")
    r = V.regression_metrics(df).first()
    assert r["n"] == 3 and abs(r["mae"] - 2.0) < 1e-12
    assert abs(r["rmse"] - (20 / 3) ** 0.5) < 1e-12 and abs(r["r2"] - 0.9) < 1e-12
    empty = V.regression_metrics(df.limit(0)).first()
    assert empty["n"] == 0 and empty["rmse"] is None and empty["r2"] is None


def _view(spark):
    rows = [(1, -80.0, "train", None), (2, -90.0, "holdout", -91.005), (3, -100.0, "holdout", -107.0),
            (4, None, None, None)]
    base = spark.createDataFrame(rows, "h3_index long, actual_rsrp double, split string, predicted_rsrp double")
    return base


def test_merge_keeps_existing_predictions(spark):
    view = _view(spark)
    fresh = spark.createDataFrame([(1, -81.125), (2, -50.0), (4, None)], "h3_index long, score double")
    got = {r["h3_index"]: (r["predicted_rsrp"], r["filled"]) for r in V.merge_predictions(view, fresh).collect()}
    assert got == {1: (-81.13, True), 2: (-91.005, False), 3: (-107.0, False), 4: (None, False)}


def test_error_bands_and_range(spark):
    view = _view(spark)
    errs = {r["h3_index"]: (r["error"], r["band"]) for r in V.prediction_errors(view).collect()}
    assert errs[2] == (-1.01, "good") and errs[3] == (-7.0, "bad") and errs[1] == (None, None)
    counts = {r["band"]: r["n_cells"] for r in V.error_band_counts(V.prediction_errors(view)).collect()}
    assert counts == {"good": 1, "warn": 0, "bad": 1}
    rng = V.signal_range(view).first()
    assert (rng["lo"], rng["hi"]) == (-100.0, -80.0)
    none = V.signal_range(view.where(F.col("actual_rsrp").isNull())).first()
    assert (none["lo"], none["hi"]) == (-120.0, -60.0)


def test_scale_signal(spark):
    got = {r["h3_index"]: r for r in V.scale_signal(_view(spark)).collect()}
    assert got[1]["scaled"] == 1.0 and got[1]["height"] == 0.0
    assert got[3]["scaled"] == 0.0 and got[3]["height"] == 0.0
    assert abs(got[1]["actual_pct"] - 200 / 3) < 1e-9
    assert got[4]["scaled"] is None and got[4]["actual_pct"] is None


def test_changes_rebuild_the_new_snapshot(spark):
    cols = ", ".join(f"{c} {'int' if c in C.INT_FEATURES else 'long' if c == 'measurement_count' else 'double'}"
                     for c in C.FEATURES)
    schema = f"h3_index long, {cols}"

    def row(key, x, n):
        vals = [float(x)] * len(C.FEATURES)
        for i, c in enumerate(C.FEATURES):
            if c in C.INT_FEATURES:
                vals[i] = int(x)
            if c == "measurement_count":
                vals[i] = n
        return (key, *vals)
    old = spark.createDataFrame([row(1, 1, 1), row(2, 2, 2), row(3, 3, 3)], schema)
    new = spark.createDataFrame([row(1, 1, 1), row(2, 2, 5), row(4, 4, 4)], schema)
    changes = feature_changes(old, new)
    kinds = dict(changes.select("h3_index", "change").collect())
    assert kinds == {2: "update", 3: "delete", 4: "insert"}
    rebuilt = apply_changes(old, changes)
    assert sorted(rebuilt.collect()) == sorted(new.collect())


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    vals = list(rng.normal(-95, 8, 5003)) + [-95.0] * 400 + [None] * 7  # repeats and NULLs
    df = spark.createDataFrame([(float(x) if x is not None else None,) for x in vals], "avg_rsrp double")
    got = C.exact_quantiles(df.repartition(5), "avg_rsrp", (0.0, 0.25, 0.5, 0.75, 1.0))
    want = np.quantile(np.array([x for x in vals if x is not None]), [0.0, 0.25, 0.5, 0.75, 1.0])
    assert all(abs(g - w) < 1e-9 for g, w in zip(got, want))
    spark_pct = df.agg(F.percentile("avg_rsrp", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0]
    assert all(abs(g - w) < 1e-12 for g, w in zip(got[1:4], spark_pct))
    row = C.describe_label(df).first()
    assert row["count"] == 5403 and abs(row["p50"] - want[2]) < 1e-9
    assert C.exact_quantiles(df.where(F.lit(False)), "avg_rsrp", (0.5,)) == [None]
