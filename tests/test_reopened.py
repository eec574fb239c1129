"""Stored tables and streams that a later session takes up again."""

import datetime as dt
import os

from pyspark.sql import functions as F

from spotline.jobs import batch
from spotline.schemas import FACT_SCHEMA, STAGING_SCHEMA
from spotline.sinks.tables import PartitionedTable
from spotline.sources import csv_feed


def _delivery(spark, name, day, impressions):
    """One made-up staged row."""
    given = {"file_name": F.lit(name), "date": F.lit(day), "impressions": F.lit(impressions)}
    return spark.range(1).select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA))


def _land(rows, folder, name, age_days, tmp_path):
    rows.coalesce(1).write.parquet(str(tmp_path / f"out-{name}"))
    part = next((tmp_path / f"out-{name}").glob("part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}.parquet")
    os.link(part, target)
    at = dt.datetime.now().timestamp() - 86400 * age_days
    os.utime(target, (at, at))


def test_reopened_table_keeps_its_history(spark, tmp_path):
    place = str(tmp_path / "fact")
    for day, total in ((dt.date(2023, 1, 1), 1), (dt.date(2023, 1, 2), 2), (None, 3)):
        table = PartitionedTable(spark, "fact", STAGING_SCHEMA, ("date",), place)
        table.overwrite_partitions(_delivery(spark, "a", day, 5))
        assert table.read().count() == total
    assert PartitionedTable(spark, "fact", STAGING_SCHEMA, ("date",), place).read().where("date is null").count() == 1


def test_second_append_doubles_the_rows(spark, small_dir, tmp_path):
    open_fact = lambda: PartitionedTable(spark, "fact", FACT_SCHEMA, (), str(tmp_path / "fact"))
    once = batch.fact_append(spark, small_dir, table=open_fact()).count()
    assert batch.fact_append(spark, small_dir, table=open_fact()).count() == 2 * once


def test_commas_split_outside_quotes_and_integers_have_no_line_end(spark):
    row = spark.createDataFrame([('ab"c,d"e,f,,"x ""y"", z"',)], "r string").select(csv_feed.split_fields(F.col("r")))
    assert row.first()[0] == ['ab"c,d"e', "f", "", '"x ""y"", z"']
    ends = spark.createDataFrame([("5",), ("5\r",), ("5\n",)], "v string")
    assert [r[0] for r in ends.select(F.col("v").rlike(csv_feed._INTEGER)).collect()] == [True, False, False]
