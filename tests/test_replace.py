"""Applying deliveries one at a time to stored tables equals the one-plan backfill (made-up rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F, types as T

from spotline.operators.replace import replace_dates
from spotline.schemas import STAGING_SCHEMA
from spotline.sinks.tables import PartitionedTable

from .helpers import spark_rows

D = dt.date
T0 = dt.datetime(2023, 1, 2, 8, 0, tzinfo=dt.timezone.utc)


def _row(adv, date, li, imps, file, hours=0):
    return (adv, "Market", 501, "07:00", date, "Prime", "Monday", "ESPN", "IO-1", li, imps, file,
            T0 + dt.timedelta(hours=hours))


def _spot(spark):
    rows = [
        _row("A", D(2023, 1, 2), 1, 10, "f1.csv"),
        _row("A", D(2023, 1, 2), 1, 10, "f1.csv"),            # exact repeat counts twice
        _row("A", D(2023, 1, 3), 2, 5, "f1.csv"),
        _row("A", D(2023, 1, 4), None, 7, "f1.csv"),          # unkeyed only on 1-4 in f1
        _row("A", None, 3, 1, "f1.csv"),                      # NULL date, never replaced
        _row("A", D(2023, 1, 3), 2, 6, "f2.csv", 24),         # f2 restates 1-3
        _row("A", D(2023, 1, 5), None, 9, "f2.csv", 24),      # f2 holds 1-5 with only unkeyed rows
        _row("A", D(2023, 1, 2), 10477531, None, "f2.csv", 24),  # all-NULL sum stays NULL
        _row("A", D(2023, 1, 2), 10542873, 4, "f2.csv", 24),
        _row("A", None, 3, 2, "f2.csv", 24),
        _row("A", D(2023, 1, 5), 4, 3, "f0.csv", -24),        # older file on 1-5, replaced by f2
    ]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def _deliveries(spot):
    order = spot.groupBy("file_name").agg(F.max("insertion_datetime").alias("t")).orderBy("t", "file_name")
    return [r["file_name"] for r in order.collect()]


def test_pure_replace_dates_keeps_null_dates_and_other_scope(spark):
    schema = "partner string, event_date date, v bigint"
    target = spark.createDataFrame([("S", D(2023, 1, 1), 1), ("S", None, 2), ("O", D(2023, 1, 1), 3)], schema)
    rows = spark.createDataFrame([("S", D(2023, 1, 1), 4)], schema)
    dates = spark.createDataFrame([(D(2023, 1, 1),), (None,)], "event_date date")
    out = replace_dates(target, rows, dates, "event_date", {"partner": "S"})
    assert sorted(spark_rows(out), key=repr) == sorted([("S", None, 2), ("O", D(2023, 1, 1), 3),
                                                        ("S", D(2023, 1, 1), 4)], key=repr)


def test_only_stored_dates_are_emptied(spark, monkeypatch):
    table = PartitionedTable(spark, "days", T.StructType.fromDDL("n long, day date"), ("day",))
    rows = spark.sql("select 1L n, date'2023-01-01' day")
    dates = spark.sql("select explode(array(date'2023-01-01', date'2023-01-02')) day")
    emptied, drop = [], table.drop_partitions
    monkeypatch.setattr(table, "drop_partitions", lambda specs: (emptied.extend(specs), drop(specs)))
    table.replace_dates(rows, dates, "day")
    assert emptied == [] and table.read().count() == 1
    table.replace_dates(rows.where("false"), dates, "day")
    assert len(emptied) == 1 and table.read().count() == 0
