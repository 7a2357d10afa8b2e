"""Jobs run again, on other rows, or on tables that have changed underneath."""

import os

import pytest

from pitwall.plans import maintenance, reports
from pitwall.sources.tables import SchemaMismatch, typed_scan
from tests.conftest import data_dir


@pytest.mark.parametrize("job, part", [
    
    (maintenance.driver_registration, "driver"), (maintenance.engine_versioning, "engine")])
def test_a_repeated_run_appends_once(spark, scratch, job, part):
    job(spark, data_dir("sf0.001"), out_dir=scratch)
    rows = spark.read.parquet(f"{scratch}/{part}").count()
    job(spark, data_dir("sf0.001"), out_dir=scratch)
    assert spark.read.parquet(f"{scratch}/{part}").count() == rows > 0


def test_every_file_of_a_table_is_checked(spark, scratch):
    good = spark.read.parquet(os.path.join(data_dir("sf0.001"), "track.parquet"))
    path = os.path.join(scratch, "track.parquet")
    good.write.parquet(path)
    assert typed_scan(spark, path, "track").count() == good.count()
    good.drop("track_length").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        typed_scan(spark, path, "track")


def test_car_search_replaces_its_last_result(spark):
    first = reports.car_search(spark, data_dir("sf0.001"))
    again = reports.car_search(spark, data_dir("sf0.001"), min_weight=99_999)
    folder = lambda df: {os.path.dirname(f) for f in df.inputFiles()}
    assert folder(spark.read.parquet(*folder(again))) == folder(again)
    assert again.count() == 0 and first.schema == again.schema


def test_removal_takes_the_given_drivers(spark, scratch):
    drivers = spark.read.parquet(os.path.join(data_dir("sf0.001"), "driver.parquet"))
    ids = [r.id_driver for r in drivers.limit(3).collect()]
    maintenance.driver_removal(spark, data_dir("sf0.001"), out_dir=scratch, ids=ids)
    left = {r.id_driver for r in spark.read.parquet(f"{scratch}/driver").collect()}
    assert left == {r.id_driver for r in drivers.collect()} - set(ids)
