"""Properties that hold for any input, on generated rows made up for the test."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trajlens.functions.geo import geohash_bits, geohash_decode_bits, geohash_text
from trajlens.operators import encoders as enc
from trajlens.operators import grid as g
from trajlens.operators import splits as sp

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
coords = st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9))


@SETTINGS
@given(st.lists(coords, min_size=1, max_size=30))
def test_geohash_cell_contains_its_point(spark, pts):
    df = spark.createDataFrame(pts, "lat double, lon double")
    bits = geohash_bits(F.col("lat"), F.col("lon"), 6)
    lat, lon = geohash_decode_bits(F.array(*bits), 6)
    for r in df.select("lat", "lon", lat.alias("clat"), lon.alias("clon"),
                       geohash_text(bits).alias("h")).collect():
        assert len(r.h) == 6
        assert abs(r.clat - r.lat) <= 180 / 2 ** 15 / 2 + 1e-9
        assert abs(r.clon - r.lon) <= 360 / 2 ** 15 / 2 + 1e-9


@SETTINGS
@given(st.lists(coords, min_size=2, max_size=30))
def test_normalize_round_trip(spark, pts):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "id long, lat double, lon double")
    scaler = enc.fit_scaler(df)
    normed = enc.normalize(df, scaler)
    for r in normed.collect():
        assert -1 - 1e-9 <= r.lat_n <= 1 + 1e-9
    back = enc.denormalize(normed.drop("lat", "lon"), scaler).collect()
    for r in back:
        lat, lon = pts[r.id]
        assert math.isclose(r.lat, lat, abs_tol=1e-9) and math.isclose(r.lon, lon, abs_tol=1e-9)


@SETTINGS
@given(st.lists(st.integers(1, 6), min_size=1, max_size=12))
def test_split_is_disjoint_stable_and_covers_kept_users(spark, counts):
    rows, tid = [], 0
    for user, n in enumerate(counts):
        for _ in range(n):
            rows.append((user, tid, 0))
            tid += 1
    traj = spark.createDataFrame(rows, "label long, tid long, seq int")
    a = {(r.tid, r.split) for r in sp.stratified_split(traj, 0.2, 2).collect()}
    b = {(r.tid, r.split) for r in sp.stratified_split(traj.repartition(5), 0.2, 2).collect()}
    assert a == b
    sides = {}
    for t, s in a:
        assert t not in sides
        sides[t] = s
    users = {r[0] for r in rows if counts[r[0]] >= 2}
    labels = {r[1]: r[0] for r in rows}
    for u in users:
        mine = [s for t, s in sides.items() if labels[t] == u]
        assert "train" in mine and "test" in mine


@SETTINGS
@given(st.lists(st.tuples(st.floats(10.0, 10.5), st.floats(20.0, 20.5)), min_size=1, max_size=40))
def test_cell_counts_sum_to_points_on_grid(spark, pts):
    grid = g.Grid("t", 10.5, 20.5, 10, 10, 0.05, 0.05)
    df = spark.createDataFrame([(1, lat, lon) for lat, lon in pts], "label long, lat double, lon double")
    cells = g.grid_assign(df, grid)
    freq = g.cell_frequency(cells).collect()
    assert sum(r.n for r in freq) == cells.count()
    assert all(r.max_n == max(x.n for x in freq) for r in freq)
