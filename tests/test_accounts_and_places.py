"""Similar accounts, rolling estimates and visits near a place: completeness, bounds and what is read."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from comparison import data_dir, duck_rows
from keyfold.plans import accounts, activity, places


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1.0])
def test_similar_sets_equal_all_pairs(spark, least):
    draw = random.Random(2)
    sets = {f"u{k}": {f"i{min(int(draw.expovariate(0.15)), 25)}" for _ in range(draw.randint(1, 9))} for k in range(120)}
    sets["busy"] = {f"i{k}" for k in range(26)}
    rows = spark.createDataFrame([(u, i) for u, held in sets.items() for i in held], "owner string, item string")
    got = {(r.owner_a, r.owner_b): (r.shared, r.similarity) for r in accounts.similar_sets(rows, least).collect()}
    want = {(a, b): (len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}
    assert got == want


def test_item_of_all_owners_brings_no_pairs(spark):
    own = spark.range(5000).select(F.concat(F.lit("u"), "id").alias("owner"), F.concat(F.lit("i"), "id").alias("item"))
    rows = own.unionByName(own.withColumn("item", F.lit("shared"))).unionByName(own.withColumn("owner", F.lit("test")))
    assert accounts.candidate_pairs(rows, 0.5).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_actives_are_close(spark, scale):
    source = data_dir(scale)
    got = {(r.last_day, r.days): (r.users_est, r.devices_est) for r in activity.approx_rolling_actives(spark, source).collect()}
    want = {row[:2]: row[2:] for row in duck_rows(source, activity.ROLLING_ACTIVES_SQL)[1]}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=0.03) for k in want)


# The second place lies where the curve jumps in all three dimensions, which is the worst case.
@pytest.mark.parametrize("lat,lng,share", [(27.5, 107.3, 1 / 4), (0.0, 179.9, 1 / 3), (-89.9, 10.0, 1 / 4), (60.0, -180.0, 1 / 4)])
def test_search_reads_few_files_and_misses_nothing(spark, tmp_path, lat, lng, share):
    visits = spark.range(40000).select(
        F.col("id").alias("user_id"), F.degrees(F.asin(F.rand(1) * 2 - 1)).alias("lat"), (F.rand(2) * 360 - 180).alias("lng"),
        F.timestamp_seconds(F.lit(1731000000) + F.floor(F.rand(3) * 2592000)).alias("visit_time"))
    visits = visits.unionByName(spark.createDataFrame([(-1, lat, lng)], "user_id bigint, lat double, lng double")
                                .withColumn("visit_time", F.lit("2024-11-20 00:00:00").cast("timestamp")))
    places.store_visits(visits, str(tmp_path))
    span = ("2024-11-20 00:00:00", "2024-11-24 00:00:00")
    got = places.visits_in(spark, str(tmp_path), lat, lng, 700.0, *span)
    inside = (F.col("visit_time") >= span[0]) & (F.col("visit_time") < span[1]) & (places.distance_km(lat, lng) <= 700)
    stored = spark.read.parquet(f"{tmp_path}/visits")
    assert {r.user_id for r in got.collect()} == {r.user_id for r in stored.where(inside).collect()} >= {-1}
    assert len(got.inputFiles()) <= len(stored.inputFiles()) * share
    assert places.visits_in(spark, str(tmp_path), lat, lng, 700.0, "2030-01-01", "2030-01-02").count() == 0
