"""Requests that arrive late, repeated deliveries, and the switch of a published version."""

import datetime as dt

from hexsignal.operators import cells as C
from hexsignal.operators import model as M
from hexsignal.sources import tables as T
from hexsignal.streaming.jobs import score_request_stream


def test_late_request_is_answered_after_a_restart(spark, tmp_path):
    # Made-up cells, features and requests.
    known = "8a2a1072b59ffff"
    rows = [(int(known, 16) + k, -90.0 - k, *[float(k + i) for i in range(len(C.FEATURES))]) for k in range(20)]
    cells = spark.createDataFrame(rows, [C.CELL, C.LABEL, *C.FEATURES])
    model = M.train_regressor(cells, params=M.BoostParams(rounds=2))
    folder = str(tmp_path)

    def arrive(request, day, cell):
        (spark.createDataFrame([(request, 0, cell, dt.datetime(2026, 3, day))], T.REQUEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{folder}/score_requests.parquet"))
        out = score_request_stream(spark, folder, f"{folder}/work", model, M.FeatureLookup(table=""), cells)
        return {r.request_id: r.prediction for r in out.collect()}

    first = arrive(1, 10, known)
    assert first[1] is not None
    second = arrive(2, 5, known)
    assert second == {1: first[1], 2: first[1]}
    assert arrive(1, 10, known) == second
    assert arrive(3, 1, "8az") == second | {3: None}


def test_published_version_is_replaced(spark, tmp_path):
    root = str(tmp_path / "published")
    for n in (3, 5):
        T.publish_version(spark.range(n), root)
        assert T.read_current(spark, root).count() == n
