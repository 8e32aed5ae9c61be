import datetime as dt

from pyspark.sql import functions as F

from hexsignal.operators import readings as R
from hexsignal.sources.tables import RAW_READING_SCHEMA

T0 = dt.datetime(2026, 2, 1, 12, 30, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    """Made-up upload rows: (lat, lon, ts, rsrp text, wifi, network type)."""
    full = [(f"d{n:04x}", lat, lon, ts, T0, rsrp, wifi, net, "MOBILE", "LTE", "IN_SERVICE", "{}")
            for n, (lat, lon, ts, rsrp, wifi, net) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_READING_SCHEMA)


def test_clean_and_rejected_split_the_input(spark):
    nan = float("nan")
    raw = _raw(spark, [
        (40.0, -74.0, T0, "-95", None, "NETWORK_TYPE_LTE"),
        (40.0, -74.0, T0, " -95.5 ", -60.0, "NETWORK_TYPE_NR"),
        (40.0, -74.0, T0, "N/A", None, None),
        (40.0, -74.0, T0, "NaN", None, None),
        (40.0, -74.0, T0, "2147483647", None, None),
        (40.0, -74.0, T0, "", None, None),
        (40.0, -74.0, T0, None, None, None),
        (40.0, -74.0, T0, "-30", None, None),
        (nan, -74.0, T0, "-90", None, None),
        (91.0, -74.0, T0, "-90", None, None),
        (None, -74.0, T0, "-90", None, None),
        (0.0, 0.0, None, "-100", None, None),
    ])
    clean = R.clean_readings(raw).collect()
    assert sorted(r["rsrp"] for r in clean) == [-100.0, -95.5, -95.0]
    assert [c for c in R.clean_readings(raw).columns] == R.CLEAN_COLUMNS
    rejected = R.rejected_readings(raw)
    reasons = {r["reason"] for r in rejected.collect()}
    assert reasons == {"rsrp", "position"}
    assert rejected.where(F.col("reason") == "position").count() == 3
    assert len(clean) + rejected.count() == raw.count()


def test_dedupe_keeps_smallest_row_per_position_and_time(spark):
    raw = _raw(spark, [
        (40.0, -74.0, T0, "-90", None, "NETWORK_TYPE_LTE"),
        (40.0, -74.0, T0, "-90", None, "NETWORK_TYPE_LTE"),
        (40.0, -74.0, T0, "-90", -50.0, "NETWORK_TYPE_NR"),
        (40.0, -74.0, T0, "-91", None, None),
        (41.0, -74.0, None, "-80", None, "B"),
        (41.0, -74.0, None, "-80", None, "A"),
    ])
    out = R.dedupe_readings(R.clean_readings(raw)).orderBy("latitude").collect()
    assert len(out) == 2
    assert out[0]["rsrp"] == -91.0
    assert out[1]["timestamp"] is None and out[1]["network_type"] == "A"


def test_survivor_prefers_values_over_nulls(spark):
    raw = _raw(spark, [(40.0, -74.0, T0, "-90", None, "X"), (40.0, -74.0, T0, "-90", -70.0, "Y")])
    out = R.dedupe_readings(R.clean_readings(raw)).first()
    assert out["wifi_rssi"] == -70.0


def test_time_parts_are_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 4, 23, 59, tzinfo=dt.timezone.utc),),
                                (dt.datetime(1970, 1, 1, 0, 0, tzinfo=dt.timezone.utc),), (None,)],
                               "timestamp timestamp")
    hour, day = R.time_parts(F.col("timestamp"))
    got = [(r[0], r[1]) for r in df.select(hour, day).collect()]
    assert got == [(23, 1), (0, 5), (None, None)]  # a Sunday, a Thursday


def test_codes_are_exact_labels(spark):
    df = spark.createDataFrame([("NETWORK_TYPE_LTE",), ("network_type_lte",), (" NETWORK_TYPE_LTE",), (None,)],
                               "n string")
    got = [r[0] for r in df.select(R.code_of(F.col("n"), R.NETWORK_TYPE_CODES)).collect()]
    assert got == [R.NETWORK_TYPE_CODES["NETWORK_TYPE_LTE"], -1, -1, -1]
