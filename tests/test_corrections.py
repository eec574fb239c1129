"""Lists of ID corrections, recovered IDs and month ends, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from spotline.jobs import batch
from spotline.operators.corrections import correct_stored, resolve_corrections
from spotline.plans import analytics, facts
from spotline.schemas import STAGING_SCHEMA
from spotline.sinks.tables import PartitionedTable

from .helpers import spark_rows

D = dt.date


def staged(spark, *rows):
    """Made-up staged rows from (date, insertion order, line item, impressions, file, load time)."""
    return spark.createDataFrame([("A", "Metro", 501, "7", day, "P", "D", "ESPN", order, item, imps, file, loaded)
                                  for day, order, item, imps, file, loaded in rows], STAGING_SCHEMA)


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "old_id long, new_id long")


def test_chains_are_followed_to_the_end_in_any_order(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 7), (100, 7), (200, 300)]
    want = {**{i: 40 for i in range(1, 40)}, 100: 40, 200: 300}
    for rows in (links, links[::-1]):
        assert {r.old_id: r.final_id for r in resolve_corrections(pairs(spark, *rows)).collect()} == want


@pytest.mark.parametrize("rows", [[(1, 1)], [(1, 2), (2, 3), (3, 1), (9, 8)], [(5, 1), (1, 2), (2, 1)], [(1, 2), (1, 3)]])
def test_circles_and_contradictions_are_refused(spark, rows):
    with pytest.raises(ValueError):
        resolve_corrections(pairs(spark, *rows))


def test_refused_list_stops_the_job(spark, small_dir):
    with pytest.raises(ValueError):
        batch.correct_line_item_ids(spark, small_dir, pairs(spark, (1, 2), (2, 1)))


def test_recovered_ids(spark):
    t = dt.datetime(2023, 2, 1)
    rows = staged(spark, *[(None, "one", None, n, "f", t) for n in range(50)], (D(2023, 1, 1), "one", 10477531, 1, "f", t),
                  (D(2023, 1, 1), "two", None, 2, "f", t), (D(2023, 1, 1), "two", 7, 2, "f", t), (None, None, None, 3, "f", t),
                  (None, None, 5, 3, "f", t), (None, "One", None, 4, "f", t), (None, "other", None, 4, "f", t))
    lines = spark.createDataFrame([("one", 10542873), ("two", 8), ("other", 6), ("other", 6)],
                                  "insertion_order string, edi_order_number long")
    got = facts.recovered_rows(rows, lines)
    found = {(r.insertion_order, r.edi_order_number, r.candidates) for r in got.collect()}
    assert found == {("one", 10542873, 1), ("two", None, 2), (None, None, 0), ("One", None, 0), ("other", 6, 1)}
    assert got.count() == 54


def test_months_as_closed_and_as_of_today(spark):
    on_time, late = (dt.datetime(2023, 2, day, hour, tzinfo=dt.timezone.utc) for day, hour in ((9, 23), (10, 0)))
    day = D(2023, 1, 31)
    rows = staged(spark, (day, "IO", 1, 10, "a", on_time), (day, "IO", 1, 10, "a", on_time), (day, "IO", 2, None, "a", on_time),
                  (day, "IO", 1, 7, "b", late), (day, "IO", 3, 4, "b", late), (D(2023, 1, 30), "IO", 4, 6, "b", late),
                  (D(2023, 2, 1), "IO", 1, 3, "b", late), (D(2023, 1, 29), "IO", 5, 2, "a", on_time),
                  (D(2023, 1, 29), "IO", None, 2, "b", late), (None, "IO", 1, 9, "a", on_time))
    got = {(r.month.month, r.edi_order_number): (r.closed_imps, r.current_imps, r.adjustment)
           for r in analytics.month_close_adjustments(rows).collect()}
    assert got == {(1, 1): (20, 7, -13), (1, 2): (0, 0, 0), (1, 3): (0, 4, 4), (1, 4): (0, 6, 6), (1, 5): (2, 0, -2),
                   (2, 1): (3, 3, 0)}


def test_corrected_partitions_are_written_where_they_are_read(spark, monkeypatch):
    fact = PartitionedTable(spark, "fact", STAGING_SCHEMA, ("date",))
    loaded = dt.datetime(2023, 2, 1)
    fact.append(staged(spark, *[(day, "IO", item, item, "f", loaded) for day in (D(2023, 1, 1), D(2023, 1, 2), None)
                                for item in (1, 5, None, 5)]))
    plans = []
    aligned = PartitionedTable._aligned

    def noted(table, *args):
        plans.append(aligned(table, *args))
        return plans[-1]

    monkeypatch.setattr(PartitionedTable, "_aligned", noted)
    correct_stored(fact, "edi_order_number", resolve_corrections(pairs(spark, (1, 2))))
    assert len(plans) == 1 and "Rebalance" not in plans[0]._jdf.queryExecution().analyzed().toString()
    got = [(r["date"], r["edi_order_number"], r["impressions"]) for r in fact.read().collect()]
    want = [(day, new, old) for day in (D(2023, 1, 1), D(2023, 1, 2), None) for old, new in ((1, 2), (5, 5), (None, None), (5, 5))]
    assert sorted(got, key=repr) == sorted(want, key=repr)
