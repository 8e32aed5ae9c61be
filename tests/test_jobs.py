"""Jobs over the smallest generated tables (sf0.001)."""

import math

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hexsignal.functions.hexgrid import parse_cell_hex
from hexsignal.operators import cells as C
from hexsignal.operators import model as M
from hexsignal.operators import readings as R
from hexsignal.plans import queries as Q
from hexsignal.plans.signal_jobs import SignalJobs
from hexsignal.sources import tables as TB
from hexsignal.sources.catalog import named_table, save_named_table
from hexsignal.streaming import jobs as STREAM


def test_stage_counts_are_consistent(spark, small_folder):
    stages = dict(Q.stage_counts(spark, small_folder).collect())
    raw = TB.read_raw_readings(spark, small_folder).count()
    assert stages["raw"] == raw
    assert stages["raw"] >= stages["clean"] >= stages["deduplicated"] >= stages["cells"] > 0
    assert stages["clean"] + Q.rejected_readings(spark, small_folder).count() == raw


def test_feature_build_has_one_row_per_cell(spark, small_folder):
    cells = Q.build_signal_features(spark, small_folder)
    assert cells.count() == Q.distinct_cells(spark, small_folder).first()["n_cells"]
    assert cells.select(C.CELL).distinct().count() == cells.count()
    assert cells.where(F.col(C.CELL).isNull()).count() == 0
    labels = Q.assign_cell_split(spark, small_folder)
    assert labels.count() == cells.count()
    assert set(r[0] for r in labels.select("split").distinct().collect()) <= {"train", "holdout"}


def test_deduped_readings_have_unique_keys(spark, small_folder):
    d = Q.dedupe_readings(spark, small_folder)
    assert d.count() == d.select("latitude", "longitude", "timestamp").distinct().count()


def test_stream_equals_batch_dedupe(spark, small_folder):
    streamed = Q.stream_clean_readings(spark, small_folder)
    batch = Q.dedupe_readings(spark, small_folder)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_parse_requests_keeps_every_row(spark, small_folder):
    parsed = Q.parse_cell_ids(spark, small_folder)
    assert parsed.count() == TB.read_requests(spark, small_folder).count()
    bad = parsed.where(F.col("h3_index").isNull() & F.col("h3_hex").isNotNull())
    assert bad.where(parse_cell_hex("h3_hex").isNotNull()).count() == 0


def test_late_changes_merge_into_the_published_snapshot(spark, small_folder):
    cutoff = "2026-03-01T00:00:00Z"
    changes = {r[C.CELL]: r for r in Q.sync_feature_changes(spark, small_folder, cutoff).collect()}
    jobs = SignalJobs(spark, small_folder)
    merged, rebuilt = ({r[C.CELL]: r for r in t.collect()} for t in (jobs.published("feature_snapshot"), jobs.features()))
    before = {r[C.CELL]: r for r in SignalJobs(spark, small_folder, uploaded_before=cutoff).features().collect()}

    def equal(a, b):
        return all(x == y or None not in (x, y) and math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b))

    assert set(merged) == set(rebuilt) and all(equal(merged[c], rebuilt[c]) for c in rebuilt)
    kinds = {c: "insert" if c not in before else "delete" if c not in rebuilt else "update"
             for c in before.keys() | rebuilt.keys() if c not in before or c not in rebuilt or not equal(before[c], rebuilt[c])}
    assert {c: r["change"] for c, r in changes.items()} == kinds and {"insert", "update"} <= set(kinds.values())


def test_stream_survives_a_crash_and_late_copies(spark, small_folder, tmp_path, monkeypatch):
    raw = TB.read_raw_readings(spark, small_folder)
    source, state = tmp_path / "in", str(tmp_path / "state")
    table = str(source / "signal_points.parquet")
    raw.repartitionByRange(3, "ED_UPLOADED_AT").write.parquet(table)
    write, calls = TB.write_pointer, []

    def stops_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("stopped between write and commit")
        write(*args)

    monkeypatch.setattr(TB, "write_pointer", stops_once)
    with pytest.raises(StreamingQueryException):
        STREAM.stream_clean_readings(spark, str(source), state)
    assert 0 < STREAM.CleanReadings(spark, f"{state}/readings_by_date").read().count() < raw.count()
    # The same readings again, later and with a weaker signal, which then survives.
    raw.where(F.hash("ED_TIMESTAMP") % 5 == 0).withColumn(R.RAW_RSRP, F.lit("-139")).coalesce(1).write.mode("append").parquet(table)
    for _ in range(2):
        out = STREAM.stream_clean_readings(spark, str(source), state)
        batch = R.dedupe_readings(R.clean_readings(TB.read_raw_readings(spark, str(source))))
        assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    dropped = spark.read.parquet(f"{state}/readings_by_date/_dropped")
    assert dropped.count() == R.rejected_readings(TB.read_raw_readings(spark, str(source))).count()


def test_named_tables_are_found_by_other_sessions(spark, tmp_path):
    with pytest.raises(LookupError):
        named_table(spark, "cell_towers", "other_place")
    save_named_table(spark.range(3), "cell_towers", "test_place")
    save_named_table(spark.range(4), "cell_towers", "test_place")
    assert spark.newSession().table("spark_catalog.test_place.cell_towers").count() == 4
    save_named_table(spark.range(2).selectExpr("id", "id * 2 AS twice"), "cell_towers", "test_place")      # new columns
    assert spark.newSession().table("test_place.cell_towers").columns == ["id", "twice"]
    spark.sql("DROP TABLE test_place.cell_towers")                       # as in a session whose catalog starts empty
    assert named_table(spark.newSession(), "cell_towers", "test_place").count() == 2


def test_all_signal_tables_by_name(spark, small_folder):
    jobs = SignalJobs(spark, small_folder)
    jobs.train_signal_model(M.BoostParams(rounds=2))
    runs = [{r.table_name: r for r in Q.named_signal_tables(spark, small_folder, "by_name").collect()} for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 4
    labels = spark.newSession().table("by_name.signal_observations")
    assert runs[0]["signal_features"].column_names == [C.CELL, *C.FEATURES]
    assert runs[0]["signal_features"].n_rows == runs[0]["signal_observations"].n_rows == labels.count()
    assert runs[0]["signal_predictions"].n_rows == labels.where("split = 'holdout'").count()
    assert runs[0]["cell_towers"].n_rows == jobs.sites().count()
