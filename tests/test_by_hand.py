"""Small tables with results worked out by hand."""

from decimal import Decimal

from pitwall.operators import integrity, sessions

from tests.rows import frame, lap, ts


def test_sessions_break_only_after_more_than_thirty_minutes(spark):
    laps = frame(spark, "lap", [
        lap(1, when="2024-05-01 10:00:00", ms=91000),
        lap(2, when="2024-05-01 10:30:00", ms=90000, info="dsq", track=2),
        lap(3, when="2024-05-01 11:00:00.001", ms=92000),
        # Goes on past midnight.
        lap(4, when="2024-05-01 23:50:00", ms=95000, car=2),
        lap(5, when="2024-05-02 00:20:00", ms=94000, car=3),
        lap(6, driver=2, when="2024-05-02 00:10:00", ms=99000)])
    found = sessions.driver_sessions(laps).orderBy("id_driver", "session_no").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, ts("2024-05-01 10:00:00"), ts("2024-05-01 10:30:00"), 2, 2, 1, 181000, 91000),
        (1, 2, ts("2024-05-01 11:00:00.001"), ts("2024-05-01 11:00:00.001"), 1, 1, 1, 92000, 92000),
        (1, 3, ts("2024-05-01 23:50:00"), ts("2024-05-02 00:20:00"), 2, 1, 2, 189000, 94000),
        (2, 1, ts("2024-05-02 00:10:00"), ts("2024-05-02 00:10:00"), 1, 1, 1, 99000, 99000)]


def test_stints_keep_first_and_last_lap_across_midnight(spark):
    laps = frame(spark, "lap", [
        lap(1, when="2024-05-01 23:40:00", ms=93000), lap(2, when="2024-05-01 23:50:00", ms=90000),
        lap(3, when="2024-05-02 00:05:00", ms=None), lap(4, when="2024-05-02 00:05:00", ms=91000, car=2)])
    found = sessions.stint_summary(laps).orderBy("id_car").collect()
    assert [(r.id_car, r.stint_no, r.laps, r.first_ms, r.last_ms, r.fastest_ms) for r in found] == [
        (1, 1, 3, 93000, None, 90000), (2, 1, 1, 91000, 91000, 91000)]


def test_only_faster_laps_are_records(spark):
    laps = frame(spark, "lap", [
        lap(1, when="2024-05-01 10:00:00", ms=95000), lap(2, when="2024-05-01 10:02:00", ms=95000),
        lap(3, when="2024-05-01 10:04:00", ms=94000, s3=34000, s1=30000), lap(4, when="2024-05-01 12:00:00", ms=94000),
        lap(5, when="2024-05-02 09:00:00", ms=93000), lap(6, track=2, when="2024-05-02 09:00:00", ms=99000)])
    # Splits that don't add up would make a lap invalid.
    laps = laps.selectExpr("* EXCEPT (split1_ms, split2_ms, split3_ms)", "laptime_ms - 60000 AS split1_ms",
                           "30000L AS split2_ms", "30000L AS split3_ms")
    found = sessions.track_record_progression(laps).orderBy("id_track", "record_no").collect()
    assert [(r.id_track, r.record_no, r.id_lap, r.improvement_ms) for r in found] == [
        (1, 1, 1, None), (1, 2, 3, 1000), (1, 3, 5, 1000), (2, 1, 6, None)]


def _stored(spark):
    """One sound row everywhere but for the faults that the tests below name."""
    tables = {
        "team": [{"id_team": 1, "team_name": "Ash"}, {"id_team": 2, "team_name": "ASH  "}],
        "nationality": [{"id_nationality": 1, "country_name": "Norway", "flag_url": None}],
        "driver": [{"id_driver": 1, "driver_name": "Kim", "id_team": 9, "id_nationality": None}],
        "manufacturer": [{"id_manufacturer": 1, "manufacturer_name": "m" * 2000}],
        "track": [{"id_track": 1, "track_name": "Loop", "track_length": Decimal(0)}],
        "engine": [{"id_engine": 1, "engine_signature": None, "engine_type": "V8", "bhp": -1, "displacement": 2000,
                    "turbo": False}],
        "car": [{"id_car": 1, "car_name": "Fox", "id_manufacturer": 1, "id_engine": 1, "curb_weight": 900,
                 "drivetrain": "4WD"}],
        "lap": [lap(1, driver=7), lap(1, info="XYZ", when="2024-05-01 11:00:00", abs_setting=0),
                lap(2, when="2024-05-01 12:00:00", ms=None, tc=300), lap(3, car=5, when="2024-05-01 12:00:00"),
                lap(4, car=5, when="2024-05-01 12:00:00", info="dnf ")]}
    return {name: frame(spark, name, rows) for name, rows in tables.items()}.get


def test_every_kind_of_violation_is_found(spark):
    assert {tuple(r) for r in integrity.integrity_audit(_stored(spark)).collect()} == {
        ("team", "unique:team_name", "1"), ("team", "unique:team_name", "2"),
        ("nationality", "not_null:flag_url", "1"), ("driver", "foreign_key:id_team", "1"),
        ("manufacturer", "length:manufacturer_name", "1"), ("track", "check:track_length", "1"),
        ("engine", "check:bhp", "1"), ("car", "check:drivetrain", "1"),
        ("lap", "primary_key", "1"), ("lap", "foreign_key:id_driver", "1"), ("lap", "check:lap_info", "1"),
        ("lap", "check:abs_setting", "1"), ("lap", "not_null:laptime_ms", "2"),
        ("lap", "length:traction_control_setting", "2"), ("lap", "foreign_key:id_car", "3"),
        ("lap", "foreign_key:id_car", "4"), ("lap", "length:lap_info", "4"), ("lap", "unique:lap", "3"), ("lap", "unique:lap", "4")}
