"""Deliveries that bring too few rows for a date do not replace it (made-up rows)."""

from __future__ import annotations

import datetime as dt
import random

from spotline.jobs import batch
from spotline.plans import facts, guard
from spotline.schemas import STAGING_SCHEMA
from spotline.sinks.tables import PartitionedTable

from .helpers import spark_rows


def brute_force(rows, min_share):
    loaded = {}
    for r in rows:
        loaded[r.file_name] = max(loaded.get(r.file_name, r.insertion_datetime), r.insertion_datetime)
    fact, held, judged = [r for r in rows if r.date is None], [], []
    for name in sorted(loaded, key=lambda f: (loaded[f], f)):
        mine = [r for r in rows if r.file_name == name]
        for day in {r.date for r in mine} - {None}:
            new, old = [r for r in mine if r.date == day], [r for r in fact if r.date == day]
            judged.append((name, day, len(old), len(new), len(new) >= min_share * len(old)))
            if judged[-1][-1]:
                fact = [r for r in fact if r.date != day] + new
            else:
                held += new
    return sorted(judged), fact, held


def test_matches_applying_one_by_one(spark, tmp_path):
    draw = random.Random(3)
    rows = []
    for n in range(7):
        for day in draw.sample(range(4), 3):
            when = dt.date(2023, 1, 1 + day) if day else None
            rows += [("A", "M", 1, "7", when, "P", "D", "N", "IO", draw.choice([None, 5]), 3, f"f{n}.csv",
                      dt.datetime(2023, 2, 1 + n // 2))] * draw.choice([1, 4, 9])
    staged = spark.createDataFrame(rows, STAGING_SCHEMA)
    staged.write.parquet(str(tmp_path / "spot_impressions.parquet"))
    for share in (0.5, 0.0):
        fact, held = (PartitionedTable(spark, n, STAGING_SCHEMA, ("date",), str(tmp_path / f"{n}{share}")) for n in ("fact", "held"))
        got = batch.guarded_refresh(spark, str(tmp_path), share, fact, held)
        judged, kept, stray = brute_force(staged.collect(), share)
        assert sorted(map(tuple, got.collect())) == judged
        assert spark_rows(fact.read()) == spark_rows(spark.createDataFrame(kept, STAGING_SCHEMA))
        assert spark_rows(held.read()) == spark_rows(spark.createDataFrame(stray, STAGING_SCHEMA))
    assert spark_rows(fact.read()) == spark_rows(facts.fact_refresh_passthrough(staged))


def test_first_delivery_of_a_date_is_accepted(spark, small_dir):
    got = batch.guarded_refresh(spark, small_dir)
    assert got.where("fact_rows = 0 and not accepted").count() == 0 and got.where("not accepted").count() > 0


def test_staged_rows_are_not_shuffled_to_learn_their_fate(spark, small_dir):
    spot = spark.read.parquet(f"{small_dir}/spot_impressions.parquet")
    for rows in guard.guarded_rows(spot, guard.judged_dates(spot).checkpoint()):
        rows.count()
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
