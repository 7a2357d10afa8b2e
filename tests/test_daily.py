"""The lap store divided by day, and totals kept current from its changes."""

import glob
import os

import pytest

from pitwall.plans import daily
from pitwall.sources.daily import write_days
from tests.rows import frame, lap, ts


@pytest.fixture()
def tables(spark, scratch):
    """Three days of laps, a feed lap on the first and a ruling on the second."""
    feed = {"batch_id": 1, "received_at": ts("2024-05-09 12:00:00"), "id_driver": 1, "id_track": 1, "id_car": 1}
    rows = {
        "track": [{"id_track": 1}], "driver": [{"id_driver": 1}], "car": [{"id_car": 1}],
        "lap": [lap(1), lap(2, when="2024-05-02 10:00:00", ms=80_000, s1=20_000), lap(3, when="2024-05-02 11:00:00"),
                lap(4, when="2024-05-03 10:00:00", info="DSQ")],
        "lap_feed": [feed | {"date_time": ts("2024-05-01 11:00:00"), "laptime": "00:01:20"},
                     feed | {"date_time": ts("2024-05-03 11:00:00"), "laptime": "never"}],
        # The last ruling sets what its lap already has.
        "lap_ruling": [{"seq": i, "id_driver": 1, "start_time": ts(f"2024-05-0{i} 09:00:00"), "end_time": ts(f"2024-05-0{i} 10:30:00"),
                        "has_info": False} for i in (2, 3)]}
    for name, values in rows.items():
        frame(spark, name, values).write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables", f"{scratch}/store"


def stored_files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/day=*/*.parquet")}


def test_only_changed_days_are_rewritten(spark, tables, scratch):
    source, store = tables
    daily.open_days(spark, f"{store}/lap", daily.with_day(spark.read.parquet(f"{source}/lap.parquet")))
    before = stored_files(f"{store}/lap")
    days = {r.day.day: tuple(r)[1:] for r in daily.lap_store_update(spark, source, out_dir=store).collect()}
    assert days == {1: (1, 1, 0, 2, True), 2: (2, 0, 1, 2, True), 3: (1, 0, 0, 1, False)}
    after = stored_files(f"{store}/lap")
    assert {path for path in before if after.get(path) == before[path]} == {p for p in before if "day=2024-05-03" in p} != set()
    assert {(r.id_lap, r.lap_info) for r in spark.read.parquet(f"{store}/lap").collect()} == {
        (1, None), (2, "DSQ"), (3, None), (4, "DSQ"), (5, None)}
    assert not any(r.rewritten for r in daily.lap_store_update(spark, source, out_dir=store).collect())
    assert stored_files(f"{store}/lap") == after


def test_totals_follow_changes_and_broken_runs(spark, tables, monkeypatch):
    source, store = tables
    write, written = daily.write_days, []

    def broken(df, path):
        if written:
            raise OSError("made up: the run ends before the laps are written")
        written.append(write(df, path))
    monkeypatch.setattr(daily, "write_days", broken)
    with pytest.raises(OSError):
        daily.driver_totals_refresh(spark, source, out_dir=store)
    monkeypatch.undo()
    totals = {r.day.day: tuple(r)[3:7] for r in daily.driver_totals_refresh(spark, source, out_dir=store).collect()}
    # The best lap of the second day was disqualified, so the next one is its best.
    assert totals == {1: (2, 170_000, 2, 80_000), 2: (2, 170_000, 1, 90_000), 3: (1, 90_000, 0, None)}
    assert spark.read.parquet(f"{store}/lap").count() == 5
    assert not any(r.changed for r in daily.driver_totals_refresh(spark, source, out_dir=store).collect())


def test_a_day_is_stored_in_order_and_packed_well(spark, scratch):
    laps = frame(spark, "lap", [lap(i, when=f"2024-05-0{i % 2 + 1} 10:00:00") for i in (5, 2, 4, 1, 3, 6)])
    write_days(daily.with_day(laps.coalesce(1)), scratch)
    files = {path: [r.id_lap for r in spark.read.parquet(path).collect()] for path in stored_files(scratch)}
    assert sorted(files.values()) == [[1, 3, 5], [2, 4, 6]]
    assert all(path.endswith(".zstd.parquet") for path in files)
