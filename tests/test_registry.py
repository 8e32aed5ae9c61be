"""The model registry outlives changes of the input tables."""

import datetime as dt

from hexsignal.operators import cells as C
from hexsignal.operators import model as M
from hexsignal.plans.signal_jobs import SignalJobs
from hexsignal.sources import tables as T


def test_versions_go_on_after_new_requests(spark, tmp_path):
    # Made-up cells and requests.
    rows = [(k, -90.0 - k, *[float(k + i) for i in range(len(C.FEATURES))]) for k in range(20)]
    model = M.train_regressor(spark.createDataFrame(rows, [C.CELL, C.LABEL, *C.FEATURES]), params=M.BoostParams(rounds=2))
    folder = str(tmp_path)
    paths = set()
    for version in (1, 2):
        (spark.createDataFrame([(version, 0, "8a2a1072b59ffff", dt.datetime(2026, 3, version))], T.REQUEST_SCHEMA)
         .write.mode("append").parquet(f"{folder}/score_requests.parquet"))
        jobs = SignalJobs(spark, folder)
        paths.add(jobs.work)
        assert jobs.registry().register(M.MODEL_NAME, model, M.FeatureLookup(table=""), {}) == version
        jobs.registry().promote_latest()
        assert SignalJobs(spark, folder).champion()[0] == version
    assert len(paths) == 1                          # new requests rebuild no table
