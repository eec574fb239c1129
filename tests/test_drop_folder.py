"""The fact from part files: cuts, landing order, restarts and repeated batches make no difference."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from spotline.schemas import FEED_COLUMNS, FEED_SCHEMA
from spotline.session import conf_override
from spotline.sinks.tables import PartitionedTable
from spotline.streaming.drop_folder import PartFileFact, refresh_from_drop_folder

from .helpers import spark_rows

HEADER = ",".join(FEED_COLUMNS)
OTHER_HEADER = "Impressions,DATE,advertiser,edi_order_number"


def _row(name: str, day: str, key: str = "11", imps: int = 5) -> str:
    return f"{name},Metro,501,7,{day},Prime,Monday,ESPN,IO-1,{key},{imps}"


# Made-up part files: (path, lines).  Delivery 02 restates 2 January; 01 has a later part for it all the same.
PARTS = [
    ("preprocessing/01/a_1.csv", [HEADER, _row("A", "2023-01-01"), _row("A", "2023-01-02"), _row("A", "")]),
    ("preprocessing/01/a_2.csv", [HEADER, _row("A", "2023-01-01"), _row("late", "2023-01-02"), _row("bad", "x")]),
    ("preprocessing/02/sub/b_1.csv", [HEADER, _row("B", "2023-01-02", key=""), '"B', _row('2"', "2023-01-03")]),
    ("preprocessing/02/b_2.csv", [OTHER_HEADER, "7,2023-01-02,B,12", "8,,B,12", ""]),
    ("preprocessing/loose.csv", [HEADER, _row("L", "2023-01-03"), _row("L", "2023-01-04")]),
    ("preprocessing/02/notes.txt", ["no delivery"]),
    ("elsewhere/03/c.csv", [HEADER, _row("C", "2023-01-01")]),
]
WANT = sorted([
    ("A", date(2023, 1, 1), 11, 5, "01"), ("A", date(2023, 1, 1), 11, 5, "01"), ("A", None, 11, 5, "01"),
    ("B", date(2023, 1, 2), None, 5, "02"), ("B", date(2023, 1, 2), 12, 7, "02"), ("B", None, 12, 8, "02"),
    ("B\n2", date(2023, 1, 3), 11, 5, "02"), ("L", date(2023, 1, 4), 11, 5, "")], key=str)


def _land(root, parts):
    for path, lines in parts:
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines))


def _rows(fact):
    return sorted(map(tuple, fact.select("advertiser", "date", "edi_order_number", "impressions", "delivery").collect()),
                  key=str)


@pytest.mark.parametrize("waves", [[[0, 2, 5], [1, 3, 4, 6], []], [[3, 4], [6, 2], [1, 0, 5]], [range(7)]])
def test_waves_in_any_order_give_the_same_fact(spark, waves):
    place = tempfile.mkdtemp(prefix="waves-")
    os.makedirs(f"{place}/drop")
    for wave in waves:
        _land(f"{place}/drop", [PARTS[i] for i in wave])
        fact = refresh_from_drop_folder(spark, f"{place}/drop", checkpoint=f"{place}/progress")
    assert _rows(fact) == WANT
    log = PartFileFact(spark, f"{place}/progress-fact").log.read()
    assert [tuple(r)[:3] for r in log.collect()] == [("IO-1", date(2023, 1, 2), "b_1.csv")]


def test_waves_add_up_in_a_session_that_overwrites_whole_tables_by_default(spark):
    place = tempfile.mkdtemp(prefix="waves-")
    with conf_override(spark, spark__sql__sources__partitionOverwriteMode="static"):
        for wave in (PARTS[:3], PARTS[3:]):
            _land(f"{place}/drop", wave)
            fact = refresh_from_drop_folder(spark, f"{place}/drop", checkpoint=f"{place}/progress")
    assert _rows(fact) == WANT


def test_a_stopped_run_changes_nothing_until_it_is_repeated(spark, monkeypatch):
    def rows(delivery, imps):
        # One made-up row that holds little but its date and impressions.
        values = {c: None for c in FEED_COLUMNS} | {"date": date(2023, 1, 1), "impressions": imps}
        return spark.createDataFrame([tuple(values.values())], FEED_SCHEMA).withColumns({
            "file_name": F.lit("f.csv"), "delivery": F.lit(delivery),
            "insertion_datetime": F.lit(datetime(2023, 2, 1, tzinfo=timezone.utc))})

    fact = PartFileFact(spark)
    fact.add(rows("01", 1), "run-0")
    before = spark_rows(fact.read())
    with monkeypatch.context() as broken:
        broken.setattr(fact.held, "put", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            fact.add(rows("02", 2), "run-1")
    assert spark_rows(fact.read()) == before
    fact.add(rows("02", 2), "run-1")
    fact.add(rows("02", 2), "run-1")
    assert [(r["impressions"], r["delivery"]) for r in fact.read().collect()] == [(2, "02")]
    assert fact.log.read().count() == 2


def test_stored_rows_come_without_the_plan_that_parsed_them(spark, monkeypatch):
    plans = []
    write = PartitionedTable.overwrite_partitions

    def noted(table, rows):
        plans.append(rows._jdf.queryExecution().toString())
        write(table, rows)

    monkeypatch.setattr(PartitionedTable, "overwrite_partitions", noted)
    place = tempfile.mkdtemp(prefix="waves-")
    _land(f"{place}/drop", PARTS)
    assert _rows(refresh_from_drop_folder(spark, f"{place}/drop", checkpoint=f"{place}/progress")) == WANT
    assert len(plans) == 3 and not any("regexp_extract_all" in plan for plan in plans)
