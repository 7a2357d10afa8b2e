"""Lap rules, rulings, identity, registration, versions and removal."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators import identity
from pitwall.operators.analytics import drivetrain_share, filter_cars, race_length, race_length_monthly
from pitwall.sources.tables import SchemaMismatch, typed_scan

from tests.rows import frame, lap, ts


def test_race_length_bounds_status_and_missing(spark):
    laps = frame(spark, "lap", [
        lap(1, when="2024-05-01 10:00:00", ms=90001, info="DSQ"), lap(2, when="2024-05-02 10:00:00", ms=90004),
        lap(3, when="2024-05-03 10:00:00", ms=5), lap(4, driver=2, when="2024-05-01 11:00:00", ms=7)])
    track = frame(spark, "track", [{"id_track": 1, "track_name": "Apex Ring"}])
    req = spark.createDataFrame(
        [(1, "apex ring  ", ts("2024-05-01 10:00:00"), ts("2024-05-02 10:00:00")),
         (1, "Nowhere", ts("2024-05-01 00:00:00"), ts("2024-05-09 00:00:00")),
         (1, "Apex Ring", ts("2024-05-09 00:00:00"), ts("2024-05-01 00:00:00"))],
        "id_driver bigint, track_name string, start timestamp_ntz, end timestamp_ntz")
    got = {r.track_name + str(r.start): (r.length_ms, r.length_clock) for r in race_length(laps, track, req).collect()}
    assert got["apex ring  2024-05-01 10:00:00"] == (180005, "00:03:00:007")
    assert got["Nowhere2024-05-01 00:00:00"] == (None, None)
    assert got["Apex Ring2024-05-09 00:00:00"] == (None, None)


def test_drivetrain_share_rows(spark):
    laps = frame(spark, "lap", [lap(i, car=1 + (i % 3)) for i in range(1, 7)] + [lap(9, track=2, car=9)])
    cars = frame(spark, "car", [{"id_car": 1, "drivetrain": "rwd "}, {"id_car": 2, "drivetrain": "4WD"},
                                {"id_car": 3, "drivetrain": None}])
    got = {(r.id_track, r.drivetrain): (r.laps, r.total, str(r.percentage))
           for r in drivetrain_share(laps, cars).collect()}
    assert got[(1, "RWD")] == (2, 6, "33.33") and got[(1, "4WD")] == (2, 6, "33.33")
    assert got[(1, None)] == (2, 6, "33.33") and got[(1, "AWD")] == (0, 6, "0.00")
    assert not any(k[0] == 2 for k in got)


def test_filter_cars_bounds_and_nulls(spark):
    cars = frame(spark, "car", [{"id_car": 1, "id_engine": 1, "drivetrain": "RWD", "curb_weight": 2000},
                                {"id_car": 2, "id_engine": 2, "drivetrain": "rwd ", "curb_weight": 900},
                                {"id_car": 3, "id_engine": 9, "drivetrain": "RWD", "curb_weight": 900}])
    engines = frame(spark, "engine", [{"id_engine": 1, "engine_type": "V8", "turbo": True, "displacement": 3000,
                                       "bhp": 500},
                                      {"id_engine": 2, "engine_type": "v8", "turbo": True, "displacement": 3000,
                                       "bhp": 30001}])
    assert [r.id_car for r in filter_cars(cars, engines, "V8", True, "RWD", 3000).collect()] == [1]
    assert [r.id_car for r in filter_cars(cars, engines, "V8", True, "RWD", 3000, min_weight=2000,
                                          max_weight=2000).collect()] == [1]
    assert filter_cars(cars, engines, None, True, "RWD", 3000).count() == 0
    assert {r.id_car for r in filter_cars(cars, engines, "V8 ", True, "rwd", 3000, max_bhp=40000).collect()} == {1, 2}


def test_ids_dense_and_independent_of_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    a = identity.assign_ids(rows.repartition(7), [F.col("k").asc()], 41, "new_id", partitions=5)
    b = identity.assign_ids(rows.repartition(2).orderBy(F.rand(3)), [F.col("k").asc()], 41, "new_id",
                            partitions=3)
    ids_a = {r.k: r.new_id for r in a.collect()}
    ids_b = {r.k: r.new_id for r in b.collect()}
    assert ids_a == ids_b
    assert sorted(ids_a.values()) == list(range(42, 5042))
    assert ids_a[0] == 42 and ids_a[4999] == 5041


def test_typed_scan_refuses_mismatched_files(spark, scratch):
    good = frame(spark, "track", [{"id_track": 1, "track_name": "A"}])
    good.drop("track_length").write.parquet(f"{scratch}/missing")
    good.withColumn("id_track", F.col("id_track").cast("int")).write.parquet(f"{scratch}/retyped")
    with pytest.raises(SchemaMismatch):
        typed_scan(spark, f"{scratch}/missing", "track")
    with pytest.raises(SchemaMismatch):
        typed_scan(spark, f"{scratch}/retyped", "track")


def test_monthly_race_length_splits_at_month_boundaries(spark):
    laps = frame(spark, "lap", [lap(1, when="2024-03-31 23:59:59.999999", ms=100),
                                lap(2, when="2024-04-01 00:00:00", ms=20),
                                lap(3, when="2024-04-30 12:00:00", ms=3, track=2),
                                lap(4, when="2024-04-02 08:00:00", ms=None)])
    tracks = frame(spark, "track", [{"id_track": 1, "track_name": "Apex Ring"},
                                    {"id_track": 2, "track_name": "apex ring "}])
    got = {(r.track_name, r.month.isoformat()): r.length_ms for r in race_length_monthly(laps, tracks).collect()}
    # Both spellings name the same track, so each month sums the laps of both.
    assert got == {("Apex Ring", "2024-03-01"): 100, ("Apex Ring", "2024-04-01"): 23,
                   ("apex ring ", "2024-04-01"): 23}
