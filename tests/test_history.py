"""Weekly signal, period sketches and late arrivals on small hand-made readings."""

import datetime as dt
import math

from pyspark.sql import functions as F

from hexsignal.operators import history as H
from hexsignal.sources.tables import RAW_READING_SCHEMA

UTC = dt.timezone.utc


def at(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def test_trend_looks_back_to_the_last_measured_week(spark):
    rows = [(1, at(2026, 1, 5), -80.0), (1, at(2026, 1, 11, 23, 59), -90.0),        # Monday and Sunday of one week
            (1, at(2026, 1, 12), -100.0), (1, at(2026, 3, 4), -95.5),               # then a gap of weeks
            (2, at(2026, 3, 2), -70.0), (1, None, -50.0), (2, at(1970, 1, 1), -50.0), (2, at(1970, 12, 31, 23), -50.0)]
    got = H.cell_signal_trend(spark.createDataFrame(rows, "h3_index long, timestamp timestamp, rsrp double"))
    day = dt.date
    assert sorted(map(tuple, got.collect())) == [
        (1, day(2026, 1, 5), 2, -85.0, None, None, None),
        (1, day(2026, 1, 12), 1, -100.0, day(2026, 1, 5), -85.0, -15.0),
        (1, day(2026, 3, 2), 1, -95.5, day(2026, 1, 12), -100.0, 4.5),
        (2, day(2026, 3, 2), 1, -70.0, None, None, None)]


def test_sketches_merge_over_any_range(spark):
    readings = spark.range(60_000).select(
        (F.col("id") * 7919 % 9000).alias("h3_index"),
        F.timestamp_seconds(F.lit(1_767_571_200) + F.col("id") % 40 * 86_400).alias("timestamp"))   # from 2026-01-05
    few = spark.createDataFrame([(k % 100, at(1970, 1, 1)) for k in range(500)] + [(5, None)], readings.schema)
    readings = readings.unionByName(few).unionByName(few).checkpoint()
    sketches = H.daily_cell_sketches(readings).checkpoint()
    assert sketches.count() == 41
    dates = readings.select("h3_index", H.utc_date(F.col("timestamp")).alias("d")).distinct().collect()

    def exact(first, last):
        return len({r.h3_index for r in dates if r.d and first <= r.d <= last})

    rows = H.cell_sketch_rollup(sketches).collect()
    assert {r.grain for r in rows} == {"day", "week", "month", "all"}
    for r in rows:
        n = exact(r.first_date, r.last_date)
        assert abs(r.n_cells_estimate - n) <= (0 if n <= 100 else 0.05 * n)
        if r.grain == "week":
            assert r.first_date.weekday() == 0 and (r.last_date - r.first_date).days == 6
    assert len({(r.grain, r.first_date) for r in rows}) == len(rows)
    for first, last in ((dt.date(2026, 1, 7), dt.date(2026, 1, 20)), (dt.date(2026, 2, 1), dt.date(2026, 2, 1))):
        n = exact(first, last)
        assert abs(H.occupied_cells(sketches, first, last).first().n_cells_estimate - n) <= 0.05 * n
    assert H.occupied_cells(sketches, dt.date(2030, 1, 1)).count() == 0
    assert H.cell_sketch_rollup(sketches.limit(0)).count() == 0


def raw(spark, rows):
    """Uploads from (latitude, time, upload time, signal text)."""
    full = [("d1", lat, 1.0, ts, up, rsrp, None, None, None, None, None, None) for lat, ts, up, rsrp in rows]
    return spark.createDataFrame(full, RAW_READING_SCHEMA)


def test_freshness_counts_first_arrivals(spark):
    day = at(2026, 3, 10)
    hours = [24, 25, 25, 30, 100] + [50 + k / 60 for k in range(200)]
    rows = [(float(k % 80), day + dt.timedelta(seconds=k) - dt.timedelta(hours=h), day + dt.timedelta(seconds=k), "-90") for k, h in enumerate(hours)]
    rows += [(1.0, day - dt.timedelta(hours=23, minutes=59), day, "-90"), (2.0, None, day, "-90"), (2.0, at(1970, 1, 1), day, "-90")]
    again = [(lat, ts, up + dt.timedelta(days=3), "-80") for lat, ts, up, _ in rows]           # sent again later
    unusable = [(1.0, day, at(2026, 3, 1), "N/A"), (91.0, day, at(2026, 3, 1), "-90")]
    fresh = [(5.0, at(2026, 3, 12), at(2026, 3, 12, 5), "-90")]
    got = {r.upload_date: r for r in H.reading_freshness(H.first_arrivals(raw(spark, rows + again + unusable + fresh))).collect()}
    assert set(got) == {dt.date(2026, 3, 10), dt.date(2026, 3, 12)}
    r, late = got[dt.date(2026, 3, 10)], sorted(hours)
    assert (r.n_readings, r.n_undated, r.n_late) == (len(rows), 2, len(hours))
    for value, percent in ((r.median_hours_late, 50), (r.p99_hours_late, 99), (r.max_hours_late, 100)):
        assert math.isclose(value, late[math.ceil(percent * len(late) / 100) - 1], rel_tol=1e-9)
    assert tuple(got[dt.date(2026, 3, 12)])[1:] == (1, 0, 0, None, None, None)
