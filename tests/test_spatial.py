import math

import numpy as np
import pandas as pd
import pytest

from hexsignal.operators import spatial as S
from hexsignal.sources.tables import SITE_SCHEMA


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * S.EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


def _fixture(spark, n_points=300, n_sites=40, seed=5):
    rng = np.random.default_rng(seed)
    slat = 39.0 + rng.uniform(0, 0.05, n_sites)
    slon = -94.6 + rng.uniform(0, 0.05, n_sites)
    slat[1], slon[1] = slat[0], slon[0]          # two towers at one site: distances tie
    sites = [(int(i + 100), float(a), float(b), "macro", "n71") for i, (a, b) in enumerate(zip(slat, slon))]
    plat = list(39.0 + rng.uniform(-0.01, 0.06, n_points)) + [0.0, slat[0]]
    plon = list(-94.6 + rng.uniform(-0.01, 0.06, n_points)) + [0.0, slon[0]]
    pts = pd.DataFrame({"latitude": plat, "longitude": plon,
                        "timestamp": pd.Timestamp("2026-02-01", tz="UTC")})
    return spark.createDataFrame(pts), spark.createDataFrame(sites, SITE_SCHEMA), sites


def test_nearest_site_matches_brute_force(spark):
    pts, sites_df, sites = _fixture(spark)
    got = {(r["latitude"], r["longitude"]): (r["nearest_tower_id"], r["distance_to_nearest_tower"])
           for r in S.nearest_site(pts, sites_df).collect()}
    for (lat, lon), (tid, dist) in got.items():
        best = min((_haversine(lat, lon, s[1], s[2]), s[0]) for s in sites)
        assert tid == best[1]
        assert abs(dist - best[0]) < 1e-6
    assert len(got) == pts.count()


def test_sites_within_radius_matches_brute_force(spark):
    pts, sites_df, sites = _fixture(spark)
    got = {(r["latitude"], r["longitude"]): r["tower_count_within_500m"]
           for r in S.sites_within_radius(pts, sites_df).collect()}
    for (lat, lon), n in got.items():
        assert n == sum(_haversine(lat, lon, s[1], s[2]) <= 500.0 for s in sites)


def test_rank_sites_orders_three_nearest(spark):
    pts, sites_df, sites = _fixture(spark, n_points=50)
    rows = S.rank_sites(pts, sites_df, 3).collect()
    by_point = {}
    for r in rows:
        by_point.setdefault((r["latitude"], r["longitude"]), []).append((r["rank"], r["tower_id"]))
    for (lat, lon), ranked in by_point.items():
        want = sorted((_haversine(lat, lon, s[1], s[2]), s[0]) for s in sites)[:3]
        assert [t for _, t in sorted(ranked)] == [t for _, t in want]


def test_no_sites_keeps_readings(spark):
    pts, sites_df, _ = _fixture(spark, n_points=5)
    out = S.nearest_site(pts, sites_df.limit(0)).collect()
    assert len(out) == 7 and all(r["nearest_tower_id"] is None for r in out)


@pytest.mark.parametrize("broadcast_bytes", (S.BROADCAST_BYTES, 0))
def test_towers_all_over_the_globe(spark, monkeypatch, broadcast_bytes):
    # Points near and far from towers, at the poles and on both sides of the date line.
    monkeypatch.setattr(S, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(8)
    sites = [(k, float(a), float(b), "macro", None) for k, (a, b) in enumerate(zip(rng.uniform(-80, 80, 40), rng.uniform(-180, 180, 40)))]
    sites += [(100 + k, 50.0 + k * 0.003, 179.9995, "macro", None) for k in range(5)]
    points = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60))]
    points += [(90.0, 0.0), (-90.0, 10.0), (50.001, -179.9995), (50.004, 180.0), (50.0, 179.9995)]
    readings = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "timestamp long, latitude double, longitude double")
    table = spark.createDataFrame(sites, SITE_SCHEMA)
    for k in (1, 3):
        got = {}
        for r in S.rank_sites(readings, table, k).collect():
            got.setdefault(r["timestamp"], []).append((r["rank"], r["distance_m"]))
        for i, p in enumerate(points):
            want = sorted(_haversine(*p, s[1], s[2]) for s in sites)[:k]
            assert np.allclose([d for _, d in sorted(got[i])], want, rtol=1e-9, atol=1e-6)
    in_range = S.reading_sites_in_range(readings, table).collect()
    assert len(in_range) == sum(_haversine(*p, s[1], s[2]) <= 500 for p in points for s in sites) > 3


def test_fewer_towers_than_ranks(spark):
    pts, sites_df, sites = _fixture(spark, n_points=5)
    few = sites_df.where(f"tower_id < {sites[2][0]}")
    assert S.rank_sites(pts, few, 3).count() == 2 * pts.count()
