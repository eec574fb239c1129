"""Calendar labels, hour parsing, weekday checks and name folding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spotline.functions.labels import (advertiser_key, hour_of_day, in_zone, iso_year, nfkc_fold, week_no, week_year,
                                       weekday_agrees)


def test_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),), (dt.date(2023, 1, 1),),
                                (dt.date(2022, 12, 26),)], "d date")
    got = [tuple(r) for r in df.select(week_year(F.col("d")), week_no(F.col("d")), iso_year(F.col("d"))).collect()]
    assert got == [(2021, 53, 2020), (2024, 1, 2025), (2023, 52, 2022), (2022, 52, 2022)]


def test_hour_texts(spark):
    cases = {"07:00": 7, "7": 7, "7:00 AM": 7, "07:00:00": 7, " 23 ": 23, "12 AM": None, "12:00 AM": 0,
             "12:00 pm": 12, "11:00 PM": 23, "24": None, "13:00 PM": None, "7:30": None, "abc": None, None: None,
             "0": 0, "7:00:00": None}
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r[0]: r[1] for r in df.select("h", hour_of_day(F.col("h"))).collect()}
    assert got == cases


def test_weekday_labels(spark):
    df = spark.createDataFrame([("Monday", dt.date(2023, 1, 2)), (" mon ", dt.date(2023, 1, 2)),
                                ("MONDAY", dt.date(2023, 1, 2)), ("Tue", dt.date(2023, 1, 2)),
                                ("Mo", dt.date(2023, 1, 2))], "l string, d date")
    got = [r[0] for r in df.select(weekday_agrees(F.col("l"), F.col("d"))).collect()]
    assert got == [True, True, True, False, False]


def test_name_folding(spark):
    # Made-up advertiser spellings: composed/decomposed accents, blanks, case.
    df = spark.createDataFrame([("Café  Co ",), ("café co",), (None,), ("ＡBC",)], "a string")
    got = [tuple(r) for r in df.select(advertiser_key(F.col("a")), nfkc_fold(F.col("a"))).collect()]
    assert got == [("café co", "café  co"), ("café co", "café co"), (None, None),
                   ("ａbc", "abc")]


def test_wall_clock_in_a_zone(spark):
    row = spark.sql("select timestamp '2023-07-01 12:00:00Z' as july, timestamp '2023-01-01 12:00:00Z' as january")
    for session_zone in ("UTC", "Asia/Tokyo"):
        old = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            got = row.select(*(in_zone(F.col(c), z).alias(f"{c}{i}") for c in ("july", "january")
                               for i, z in enumerate(("EST", "America/New_York")))).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", old)
        assert [t.hour for t in got] == [7, 8, 7, 7]
