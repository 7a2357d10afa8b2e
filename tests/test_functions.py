"""Clock text, clock parsing, time gaps, shares and name keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.functions.clock import clock_text, ms_between, parse_clock
from pitwall.functions.numeric import hundredths_share
from pitwall.functions.text import name_key, status_key


@pytest.mark.parametrize("text,expected", [
    ("00:01:30.1239999", 90123), ("00:01:30.5", 90500), ("00:01:30", 90000), ("23:59:59.999", 86399999),
    ("24:00:00", None), ("abc", None), ("", None), ("00:01:30,5", None), (" 00:01:30", None),
    ("00:01:30.12345678", None), ("00:00:60", None), ("00:60:00", None), ("00:01:30.", None),
    ("0:01:30", None), ("00:01:30\n", None), (None, None),
])
def test_parse_clock(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_clock("t")).head()[0]
    assert got == expected


@pytest.mark.parametrize("ms,expected", [
    (1500, "00:00:01:500"), (-1500, "23:59:58:500"), (1, "00:00:00:000"), (86399999, "00:00:00:000"),
    (180005, "00:03:00:007"), (90000000, "01:00:00:000"), (2, "00:00:00:003"), (0, "00:00:00:000"),
    (None, None),
])
def test_clock_text_wraps_and_ticks(spark, ms, expected):
    got = spark.createDataFrame([(ms,)], "ms bigint").select(clock_text("ms")).head()[0]
    assert got == expected


def test_gap_counts_millisecond_boundaries(spark):
    rows = [(dt.datetime(2024, 1, 1, 12, 0, 0, 1100), dt.datetime(2024, 1, 1, 12, 0, 0, 900)),
            (dt.datetime(2024, 1, 1, 12, 0, 1, 500000), dt.datetime(2024, 1, 1, 12, 0, 0)),
            (dt.datetime(2024, 1, 1, 12, 0, 0), dt.datetime(2024, 1, 1, 12, 0, 1, 500000)),
            (None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(ms_between("a", "b")).collect()]
    assert got == [1, 1500, -1500, None]


@pytest.mark.parametrize("part,total,expected", [
    (1, 3, "33.33"), (2, 3, "66.67"), (0, 3, "0.00"), (201, 20000, "1.01"), (1, 8, "12.50"), (3, 3, "100.00"),
])
def test_share_rounds_half_up(spark, part, total, expected):
    df = spark.createDataFrame([(part, total)], "p bigint, t bigint")
    assert str(df.select(hundredths_share(F.col("p"), F.col("t"))).head()[0]) == expected


def test_keys_ignore_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Apex",), ("apex  ",), (" apex",), ("q1 ",)], "s string")
    assert [r[0] for r in df.select(name_key("s")).collect()] == ["apex", "apex", " apex", "q1"]
    assert [r[0] for r in df.select(status_key("s")).collect()] == ["APEX", "APEX", " APEX", "Q1"]


def test_gaps_ignore_the_session_time_zone(spark):
    # 2024-03-10 02:30 does not exist in Los Angeles; a zone-less gap must not care.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 1500), dt.datetime(2024, 3, 9, 2, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(ms_between("a", "b")).head()[0] == 86_400_001
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
