import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hexsignal.functions import icosa as I
from hexsignal.functions.hexgrid import (cell_geojson, cell_id_to_hex, cell_ring, parse_cell_hex,
                                         with_cell_ids, with_cell_ids_jvm)


def _points(n=600, seed=7):
    rng = np.random.default_rng(seed)
    lat = np.degrees(np.arcsin(rng.uniform(-1, 1, n)))
    lng = rng.uniform(-180, 180, n)
    # odd rows: poles, antimeridian, off-globe and missing positions
    lat = np.concatenate([lat, [90.0, -90.0, 0.0, 45.0, 91.0, np.nan, 0.0]])
    lng = np.concatenate([lng, [0.0, 0.0, 180.0, -180.0, 10.0, 10.0, np.nan]])
    return pd.DataFrame({"latitude": lat, "longitude": lng})


def test_arrow_and_expression_encoders_agree(spark):
    pts = spark.createDataFrame(_points())
    for res in (0, 5, 10, 15):
        a = with_cell_ids(pts, resolution=res).select(
            "latitude", "longitude", F.col("h3_index").cast("string").alias("a"))
        b = with_cell_ids_jvm(pts, resolution=res).select(
            "latitude", "longitude", F.col("h3_index").cast("string").alias("b"))
        rows = a.join(b, ["latitude", "longitude"]).collect()
        assert len(rows) == len(_points())  # Spark treats NaN as equal to NaN
        assert all(r["a"] == r["b"] for r in rows)


def test_invalid_points_get_null(spark):
    pts = spark.createDataFrame(pd.DataFrame({"latitude": [91.0, np.nan, None, 40.0],
                                              "longitude": [0.0, 1.0, 1.0, -74.0]}))
    ids = [r["h3_index"] for r in with_cell_ids(pts).orderBy(F.col("latitude").asc_nulls_first()).collect()]
    assert sum(i is None for i in ids) == 3
    assert ids.count(None) == 3 and any(i is not None for i in ids)


def test_cell_id_layout():
    h, ok = I.points_to_cells(np.array([40.7]), np.array([-74.0]), 10)
    assert ok[0]
    cell = int(h[0])
    assert (cell >> 59) & 15 == 1          # cell mode
    assert (cell >> 52) & 15 == 10         # resolution
    assert cell & ((1 << 15) - 1) == (1 << 15) - 1  # five unused digits are 7


def test_parent_is_prefix():
    rng = np.random.default_rng(3)
    lat, lng = rng.uniform(-60, 60, 300), rng.uniform(-180, 180, 300)
    fine, _ = I.points_to_cells(lat, lng, 10)
    coarse, _ = I.points_to_cells(lat, lng, 9)
    # a resolution-9 cell is the resolution-10 cell with its last digit unused
    as_parent = (fine & ~np.int64(7 << 15)) | np.int64(7 << 15)
    as_parent = (as_parent & ~np.int64(15 << 52)) | np.int64(9 << 52)
    # the containing res-9 cell of a point is almost always its res-10 parent
    assert (as_parent == coarse).mean() > 0.9


def _inside(lng, lat, ring):
    xs = [p[0] for p in ring]
    ys = [p[1] for p in ring]
    inside = False
    for k in range(len(ring) - 1):
        x1, y1, x2, y2 = xs[k], ys[k], xs[k + 1], ys[k + 1]
        if (y1 > lat) != (y2 > lat) and lng < (x2 - x1) * (lat - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def test_every_point_lies_in_its_outline(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"latitude": rng.uniform(-60, 60, 300), "longitude": rng.uniform(-170, 170, 300)})
    out = (with_cell_ids(spark.createDataFrame(pdf))
           .select("latitude", "longitude", cell_ring(F.col("h3_index")).alias("ring")).collect())
    assert all(_inside(r["longitude"], r["latitude"], r["ring"]) for r in out)
    assert all(r["ring"][0] == r["ring"][-1] and len(r["ring"]) == 7 for r in out)


def test_geojson_text(spark):
    df = with_cell_ids(spark.createDataFrame(pd.DataFrame({"latitude": [39.1], "longitude": [-94.6]})))
    text = df.select(cell_geojson("h3_index").alias("g")).first()["g"]
    assert text.startswith('{"type":"Polygon","coordinates":[[[')


def test_hex_text_round_trip(spark):
    df = with_cell_ids(spark.createDataFrame(_points(200)))
    back = (df.where(F.col("h3_index").isNotNull())
            .select("h3_index", parse_cell_hex(cell_id_to_hex(F.col("h3_index"))).alias("back")))
    assert back.where(F.col("h3_index") != F.col("back")).count() == 0
    text = df.select(cell_id_to_hex(F.col("h3_index")).alias("t")).where(F.col("t").isNotNull()).first()["t"]
    assert text == text.lower() and not text.startswith("0")


def test_parse_odd_text(spark):
    # made-up request texts, including malformed ones
    rows = [(" 8A2A1072B59FFFF\n",), ("0x8a2a1072b59ffff",), ("8az",), ("",), ("null",), (None,),
            ("8a2a1072b59ffff0",), ("8a2a1072b59fff",), ("ffffffffffffffff",)]
    got = [r["id"] for r in spark.createDataFrame(rows, "t string")
           .select(parse_cell_hex("t").alias("id")).collect()]
    assert got[0] == got[1] == int("8a2a1072b59ffff", 16)
    assert got[2:6] == [None, None, None, None]
    assert got[6] is None                    # above 2^63
    assert got[7] == int("8a2a1072b59fff", 16)
    assert got[8] is None
