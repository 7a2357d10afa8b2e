"""Jobs over whole stores: loading under constraints, merging names, range totals and ratings."""

import collections
import os
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from pitwall.functions.sqltext import valid_lap_sql
from pitwall.operators import analytics, constraints, leaderboards, merging, sessions, usage
from pitwall.operators.integrity import FOREIGN_KEYS, UNIQUE_NAMES, integrity_audit
from pitwall.plans import reports, store
from pitwall.sources.schemas import LAP_NATURAL_KEY, PRIMARY_KEYS, SCHEMAS, STORED_TABLES
from pitwall.sources import versions
from pitwall.sources.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql
from tests.rows import frame, lap, ts


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (reports.race_length_per_ruling, analytics.RACE_LENGTH_PER_RULING_SQL), (reports.overlapping_laps, sessions.OVERLAPPING_LAPS_SQL),
    (reports.qualifying_grid, leaderboards.QUALIFYING_GRID_SQL), (store.merge_duplicate_names, merging.MERGE_DUPLICATE_NAMES_SQL),
    (store.lap_sheet, usage.LAP_SHEET_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference_sql(spark, job, sql, dataset):
    assert_matches_sql(job(spark, data_dir(dataset)), sql, data_dir(dataset))


def taken_one_by_one(get) -> dict:
    """What happens to each row if rows are inserted one after the other."""
    broken = collections.defaultdict(set)
    for r in integrity_audit(get).collect():
        if not r.rule.startswith(("unique", "foreign", "primary")):
            broken[r.table_name].add(int(r.row_key))
    loaded, away = {}, {}
    for table in STORED_TABLES:
        key, held, ids = PRIMARY_KEYS[table], set(), set()
        for row in get(table).orderBy(key).collect():
            names = [(c, row[c].rstrip(" ").lower()) for c in UNIQUE_NAMES.get(table, ()) if row[c] is not None]
            if table == "lap":
                names = [tuple(row[c] for c in LAP_NATURAL_KEY)]
            if row[key] in broken[table]:
                away[table, row[key]] = "value"
            elif any(row[c] is not None and row[c] not in loaded[p] for t, c, p in FOREIGN_KEYS if t == table):
                away[table, row[key]] = "reference"
            elif held & set(names):
                away[table, row[key]] = "duplicate"
            else:
                held |= set(names)
                ids.add(row[key])
        loaded[table] = ids
    return away


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_loading_equals_single_inserts(spark, scratch, dataset):
    away = store.load_with_constraints(spark, data_dir(dataset), out_dir=scratch)
    tables = load_tables(spark, data_dir(dataset))
    assert {(r.table_name, r.id): r.reason for r in away.collect()} == taken_one_by_one(tables.__getitem__)
    loaded = {t: spark.read.parquet(f"{scratch}/{t}") for t in STORED_TABLES}
    assert sum(df.count() for df in loaded.values()) + away.count() == sum(tables[t].count() for t in STORED_TABLES)
    assert all(constraints.turned_away(loaded[t], t, loaded.get).isEmpty() for t in STORED_TABLES)
    # Nothing that a database would refuse is left.
    assert integrity_audit(loaded.get).isEmpty()


def test_a_turned_away_row_frees_its_other_key(spark):
    """2 falls to 1's name, so 3 may take 2's flag, which 4 then can't; and so on down the chain."""
    countries = [(1, "Norway", "no.png"), (2, "norway ", "b.png"), (3, "Chile", "B.png "), (4, "chile", "c.png"),
                 (5, "Peru", "c.png"), (6, "Kenya", "no.png"), (7, "Kenya", "k.png")]
    rows = frame(spark, "nationality", [dict(zip(SCHEMAS["nationality"].fieldNames(), c)) for c in countries])
    assert {tuple(r) for r in constraints.turned_away(rows, "nationality", None).collect()} == {
        (2, "duplicate"), (4, "duplicate"), (6, "duplicate")}


def test_merging_again_finds_nothing(spark, scratch):
    merged = store.merge_duplicate_names(spark, data_dir("sf0.01"), out_dir=scratch)
    before = load_tables(spark, data_dir("sf0.01"))
    after = {t: spark.read.parquet(f"{scratch}/{t}") for t in (*merging.NAMES, "lap")}
    assert merging.duplicate_names(after.get).isEmpty() and merged.count() > 0
    assert after["lap"].count() == before.lap.count()
    for child, column, parent in merging.REFERENCES:
        lost = [get(child).join(get(parent), column, "left_anti").where(f"{column} IS NOT NULL").count()
                for get in (before.__getitem__, after.get)]
        assert lost[0] == lost[1]


def test_ranges_of_any_length(spark):
    laps = frame(spark, "lap", [
        lap(1, when="2024-05-01 10:00:00", ms=1), lap(2, when="2024-05-01 11:00:00", ms=10), lap(3, when="2024-05-02 09:00:00", ms=100),
        lap(4, when="2024-05-03 08:00:00", ms=1000), lap(5, when="2024-05-03 09:00:00", ms=None), lap(6, track=2, when="2024-05-02 09:00:00", ms=7)])
    cases = {("1500-01-01", "2500-01-01"): 1111, ("2024-05-01 10:00:00", "2024-05-01 10:00:00"): 1, ("2024-05-01 10:30:00", "2024-05-03"): 110,
             ("2024-05-01 10:00:00.000001", "2024-05-03 08:00:00"): 1110, ("2024-05-03 09:00:00", "2024-05-04"): None, ("2024-06-01", "2024-05-01"): None}
    tracks = frame(spark, "track", [{"id_track": 1, "track_name": "Loop"}, {"id_track": 2, "track_name": "Oval"}])
    asked = spark.createDataFrame([(1, "loop ", ts(a), ts(b)) for a, b in cases], "id_driver long, track_name string, start timestamp_ntz, end timestamp_ntz")
    assert {(r.start, r.end): r.length_ms for r in analytics.race_length(laps, tracks, asked).collect()} == {
        (ts(a), ts(b)): ms for (a, b), ms in cases.items()}


def test_overlaps_reach_back_over_days(spark):
    laps = frame(spark, "lap", [
        lap(1, when="2024-05-01 23:59:59", ms=7_200_001), lap(2, when="2024-05-02 00:10:00", ms=60_000), lap(3, when="2024-05-02 01:59:59.001", ms=1000),
        lap(4, when="2024-05-02 02:00:00.001", ms=1000), lap(5, when="2024-05-02 02:00:00.001", ms=1000), lap(6, driver=2, when="2024-05-02 00:10:00")])
    assert {(r.id_lap, r.busy_until) for r in sessions.overlapping_laps(laps).collect()} == {
        (2, ts("2024-05-02 01:59:59.001")), (5, ts("2024-05-02 02:00:01.001"))}


def test_ratings_equal_a_dense_solution(spark):
    path = os.path.join(data_dir("sf0.001"), "lap.parquet")
    rows = duckdb.sql(f"SELECT id_track, id_driver, id_car, ln(laptime_ms) FROM '{path}' WHERE laptime_ms > 0 AND {valid_lap_sql()}").fetchall()
    effects = {e: i for i, e in enumerate(sorted({(k, r[j]) for r in rows for j, k in enumerate(("track", "driver", "car"))}))}
    a, y = np.zeros((len(rows), len(effects))), np.array([r[3] for r in rows])
    for i, r in enumerate(rows):
        for j, k in enumerate(("track", "driver", "car")):
            a[i, effects[k, r[j]]] = 1
    exact = np.linalg.solve(a.T @ a + np.diag([float(k != "track") for k, _ in effects]), a.T @ y)
    found = {(r.kind, r.id): r for r in reports.pace_ratings(spark, data_dir("sf0.001")).collect()}
    assert found.keys() == effects.keys()
    for effect, i in effects.items():
        assert found[effect].factor == pytest.approx(np.exp(exact[i]), rel=1e-5)
        assert found[effect].laps == a[:, i].sum()


@pytest.fixture()
def small_store(spark, scratch):
    """Drivers 1 (team 1, the team's and country's last) and 2, and one change of every kind."""
    track = {"id_track": 1, "track_name": "Loop", "track_length": Decimal(3)}
    feed = {"batch_id": 1, "received_at": ts("2024-05-02 12:00:00"), "id_track": 1, "id_car": 1, "laptime": "00:01:30"}
    tables = {
        "track": [track], "nationality": [{"id_nationality": 1, "country_name": "Norway", "flag_url": "n"}, {"id_nationality": 2, "country_name": "Peru", "flag_url": "p"}],
        "team": [{"id_team": 1, "team_name": "Ash"}, {"id_team": 2, "team_name": "Elm"}], "manufacturer": [],
        "driver": [{"id_driver": 1, "id_team": 2, "id_nationality": 2, "driver_name": "Kim"}, {"id_driver": 2, "id_team": 1, "id_nationality": 1, "driver_name": "Lou"}],
        "engine": [{"id_engine": 1, "bhp": 100, "engine_type": "V8", "displacement": 2000, "turbo": False}], "car": [{"id_car": 1, "id_engine": 8}],
        "lap": [lap(1, driver=2), lap(2, driver=1)],
        "lap_feed": [feed | {"id_driver": d, "date_time": ts(f"2024-05-02 1{d}:00:00")} for d in (1, 2)],
        "driver_request": [{"seq": 1, "driver_name": "LOU ", "country_name": "Norway", "flag_url": "n", "team_name": "elm"}, {"seq": 2, "driver_name": "kim"}],
        "lap_ruling": [{"seq": 1, "id_driver": d, "start_time": ts("2024-05-01"), "end_time": ts("2024-05-09"), "has_info": False} for d in (1, 2)],
        "engine_change": [{"seq": 1, "id_engine": 1, "set_columns": ["bhp"], "bhp": 200, "modified_at": ts("2024-05-01")}]}
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables", f"{scratch}/store"


def test_all_changes_build_on_each_other(spark, small_store, monkeypatch):
    tables, folder = small_store
    counts = {r.table_name: tuple(r)[1:] for r in store.apply_all_changes(spark, tables, out_dir=folder).collect()}
    # Lou is deleted and registered anew; the feed's lap of the old Lou is refused, but rulings cover the stored one.
    assert counts == {"driver": (2, 1, 1, 0, 2), "team": (2, 1, 0, 0, 1), "nationality": (2, 1, 1, 0, 2), "engine": (1, 0, 1, 0, 2), "lap": (2, 0, 1, 3, 3)}
    version = versions.open_tables(spark, folder, load_tables(spark, tables))
    assert {tuple(r) for r in version.driver.collect()} == {(1, 2, 2, "Kim"), (3, 2, 3, "LOU ")}
    assert {r.id_engine for r in version.engine.collect()} == {1, 9}
    assert {(r.id_lap, r.lap_info) for r in version.lap.collect()} == {(1, "DSQ"), (2, "DSQ"), (3, "DSQ")}

    def broken(*args):
        raise OSError("made up: the run ends before its commit")
    monkeypatch.setattr(store, "commit_tables", broken)
    with pytest.raises(OSError):
        store.apply_all_changes(spark, tables, out_dir=folder, ids=[3])
    assert versions.open_tables(spark, folder, load_tables(spark, tables)).driver.count() == 2
    monkeypatch.undo()
    # The newest driver has no laps, yet the one registered after the deletion gets a new id.
    store.apply_all_changes(spark, tables, out_dir=folder, ids=[3])
    assert {r.id_driver for r in versions.open_tables(spark, folder, load_tables(spark, tables)).driver.collect()} == {1, 4}
