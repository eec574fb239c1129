"""Runnable batch jobs: each takes a session and the folder holding the tables.

Every job reads the Parquet tables it needs (``<tables_dir>/<name>.parquet``),
builds one DataFrame plan and returns it.  Jobs that maintain a stored table
write it under the cluster's shared folder (``spark.checkpoint.dir``),
partitioned as the table requires, and return what was stored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.corrections import correct_stored, corrections_by_order, resolve_corrections
from ..operators.current import current_rows, date_owners, delivered_dates, rows_in_use
from ..operators.replace import remap_value
from ..operators.sizing import release_sides
from ..plans import analytics, audits, checks, facts, guard, runs, totals
from ..schemas import (CORRECT_LINE_ITEM, DAG_ID, FACT_SCHEMA, PARTNER, STAGING_SCHEMA, WRONG_LINE_ITEM)
from ..session import fresh_location, shared_root
from ..sinks.tables import PartitionedTable
from ..sources import tables as src
from .upkeep import Store

# Fixed run clock and run ID used when a job is run without its own run context.
DEFAULT_RUN_TIME = datetime(2023, 7, 5, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_RUN_ID = "manual__2023-07-05T00:00:00+00:00"


def _spot(spark, d):
    return src.spot_impressions(spark, d)


# -- reports over the current rows ----------------------------------------------

def weekly_market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_market_totals(_spot(spark, tables_dir))


def market_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.market_week_over_week(_spot(spark, tables_dir))


def line_item_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.line_item_cumulative(_spot(spark, tables_dir))


def top_line_items_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_line_items_by_market(_spot(spark, tables_dir))


def daypart_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daypart_mix(_spot(spark, tables_dir))


def advertiser_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.advertiser_daily_totals(_spot(spark, tables_dir))


def insertion_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.insertion_order_totals(_spot(spark, tables_dir))


def line_item_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.line_item_summary(_spot(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_profile(_spot(spark, tables_dir))


def approx_distinct_line_items_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_line_items_by_market(_spot(spark, tables_dir))


def approx_impression_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_impression_quantiles(_spot(spark, tables_dir))


def remap_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.remap_collisions(_spot(spark, tables_dir))


def delivery_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.delivery_streaks(_spot(spark, tables_dir))


def approx_top_advertisers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_top_advertisers(_spot(spark, tables_dir))


def network_share_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.network_share_by_market(_spot(spark, tables_dir), src.network_map(spark, tables_dir))


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.feed_reconciliation(_spot(spark, tables_dir), src.order_line_impressions(spark, tables_dir))


def unkeyed_impressions_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unkeyed_impressions_by_order(_spot(spark, tables_dir))


def booking_flight_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.booking_flight_delivery(current_rows(_spot(spark, tables_dir)), src.placement_dim(spark, tables_dir))


# -- reconciliation ----------------------------------------------------------------

def delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.delivery_check(_spot(spark, tables_dir), src.placement_dim(spark, tables_dir))


def expected_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.expected_placements(_spot(spark, tables_dir), src.placement_dim(spark, tables_dir))


def unbooked_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unbooked_line_items(_spot(spark, tables_dir), src.placement_dim(spark, tables_dir))


# -- audits ------------------------------------------------------------------------

def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.delivery_summary(_spot(spark, tables_dir))


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_feed_rows(_spot(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_rows(_spot(spark, tables_dir))


def weekday_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.weekday_mismatch(_spot(spark, tables_dir))


def hour_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.hour_normalization(_spot(spark, tables_dir))


def negative_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.negative_impressions(_spot(spark, tables_dir))


def unknown_market_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unknown_market_codes(_spot(spark, tables_dir), src.market_codes(spark, tables_dir))


def duplicate_market_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_market_codes(src.market_codes(spark, tables_dir))


def market_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.market_name_variants(_spot(spark, tables_dir))


def unmapped_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unmapped_networks(_spot(spark, tables_dir), src.network_map(spark, tables_dir))


def ambiguous_network_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ambiguous_network_mappings(src.network_map(spark, tables_dir))


def advertiser_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.advertiser_name_variants(_spot(spark, tables_dir))


def iso_week_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.iso_week_labels(_spot(spark, tables_dir))


def date_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.date_coverage_gaps(_spot(spark, tables_dir))


def restated_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.restated_dates(_spot(spark, tables_dir))


def restatement_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.restatement_deltas(_spot(spark, tables_dir))


def line_item_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.line_item_attribute_conflicts(_spot(spark, tables_dir))


def effective_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.effective_runs(src.load_runs(spark, tables_dir))


def failed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.failed_loads(_spot(spark, tables_dir), src.load_runs(spark, tables_dir))


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.reloaded_files(src.load_runs(spark, tables_dir), _spot(spark, tables_dir))


# -- stored tables -------------------------------------------------------------------

def _store_totals(spark, name, schema, rows, dates, partner, remap=False):
    table = PartitionedTable(spark, name, schema, ("partner", "event_date"))
    old, new = str(WRONG_LINE_ITEM), str(CORRECT_LINE_ITEM)
    if remap:
        # The correction never re-sums, so fixing the new rows before they are
        # written equals fixing them after; the rewrite below then touches only
        # older partitions that still hold the wrong ID.
        rows = rows.withColumn("line_item_id", remap_value("line_item_id", old, new))
    table.replace_dates(rows, dates, "event_date", scope={"partner": partner})
    if remap:
        table.rewrite_where((F.col("partner") == partner) & (F.col("line_item_id") == old),
                            lambda df: df.withColumn("line_item_id", remap_value("line_item_id", old, new)))
    release_sides()
    return table.read()


def _spot_dates(spot: DataFrame) -> DataFrame:
    return spot.select(F.col("date").alias("event_date"))


def line_item_daily(spark: SparkSession, tables_dir: str, partner: str = PARTNER) -> DataFrame:
    spot = _spot(spark, tables_dir)
    return _store_totals(spark, "line_item_daily", totals.LINE_ITEM_DAILY_SCHEMA,
                         totals.line_item_daily(spot, partner), _spot_dates(spot), partner)


def line_item_daily_remapped(spark: SparkSession, tables_dir: str, partner: str = PARTNER) -> DataFrame:
    spot = _spot(spark, tables_dir)
    return _store_totals(spark, "line_item_daily", totals.LINE_ITEM_DAILY_SCHEMA,
                         totals.line_item_daily(spot, partner), _spot_dates(spot), partner, remap=True)


def dma_daily(spark: SparkSession, tables_dir: str, partner: str = PARTNER) -> DataFrame:
    spot = _spot(spark, tables_dir)
    rows = totals.dma_daily(spot, src.market_codes(spark, tables_dir), partner)
    return _store_totals(spark, "dma_daily", totals.DMA_DAILY_SCHEMA, rows, _spot_dates(spot), partner)


def dma_daily_remapped(spark: SparkSession, tables_dir: str, partner: str = PARTNER) -> DataFrame:
    spot = _spot(spark, tables_dir)
    rows = totals.dma_daily(spot, src.market_codes(spark, tables_dir), partner)
    return _store_totals(spark, "dma_daily", totals.DMA_DAILY_SCHEMA, rows, _spot_dates(spot), partner, remap=True)


def network_daily(spark: SparkSession, tables_dir: str, partner: str = PARTNER) -> DataFrame:
    spot = _spot(spark, tables_dir)
    rows = totals.network_daily(spot, src.network_map(spark, tables_dir), partner)
    # Only dates that produced totals are replaced.
    return _store_totals(spark, "network_daily", totals.NETWORK_DAILY_SCHEMA, rows,
                         rows.select("event_date"), partner)


def fact_append(spark: SparkSession, tables_dir: str, run_time: datetime = DEFAULT_RUN_TIME,
                table: PartitionedTable | None = None) -> DataFrame:
    table = table or PartitionedTable(spark, "fact", FACT_SCHEMA, ())
    table.append(facts.fact_append(_spot(spark, tables_dir), run_time))
    release_sides()
    return table.read()


def fact_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    spot, lr = _spot(spark, tables_dir), src.load_runs(spark, tables_dir)
    # The new rows are written already corrected (the fix does not re-sum, so
    # order does not matter); the rewrite then covers only older partitions.
    fixed = facts.fact_refresh(spot, lr, remap=True)
    table = PartitionedTable(spark, "fact", FACT_SCHEMA, ("date",))
    table.replace_dates(fixed, None, "date")
    # The ID correction rewrites only the date partitions that still hold the wrong ID.
    table.rewrite_where(F.col("edi_order_number") == WRONG_LINE_ITEM,
                        lambda df: df.withColumn("edi_order_number",
                                                 remap_value("edi_order_number", WRONG_LINE_ITEM,
                                                             CORRECT_LINE_ITEM).cast("bigint")))
    release_sides()
    return table.read()


def fact_refresh_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    spot = _spot(spark, tables_dir)
    rows = facts.fact_refresh_passthrough(spot)
    table = PartitionedTable(spark, "staged_fact", STAGING_SCHEMA, ("date",))
    table.replace_dates(rows, None, "date")
    release_sides()
    return table.read()


def unkeyed_log(spark: SparkSession, tables_dir: str, log: PartitionedTable | None = None) -> DataFrame:
    log = log or PartitionedTable(spark, "unkeyed_log", facts.UNKEYED_LOG_SCHEMA, ())
    log.append(facts.unkeyed_log(_spot(spark, tables_dir), src.load_runs(spark, tables_dir)))
    release_sides()
    return log.read()


def unkeyed_log_scan_time(spark: SparkSession, tables_dir: str, log: PartitionedTable | None = None) -> DataFrame:
    log = log or PartitionedTable(spark, "unkeyed_log", facts.UNKEYED_LOG_SCHEMA, ())
    log.append(facts.unkeyed_log_scan_time(_spot(spark, tables_dir)))
    release_sides()
    return log.read()


def line_item_fact_refresh(spark: SparkSession, tables_dir: str, run_time: datetime = DEFAULT_RUN_TIME,
                           dag_id: str = DAG_ID, dag_run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    lines = src.order_line_impressions(spark, tables_dir)
    rows = facts.line_item_fact_refresh(lines, run_time, dag_id, dag_run_id)
    table = PartitionedTable(spark, "line_item_fact", facts.LINE_ITEM_FACT_SCHEMA, ("date",))
    table.replace_dates(rows, None, "date")
    release_sides()
    return table.read()


def line_item_fact_refresh_by_run(spark: SparkSession, tables_dir: str,
                                  table: PartitionedTable | None = None) -> DataFrame:
    """Replace the dates of the second feed's loaded files in the line-item fact, with each file's own run."""
    rows = facts.line_item_fact_by_run(src.order_line_impressions(spark, tables_dir), src.line_feed_runs(spark, tables_dir))
    table = table or PartitionedTable(spark, "line_item_fact", facts.LINE_ITEM_FACT_SCHEMA, ("date",))
    table.replace_dates(rows, None, "date")
    release_sides()
    return table.read()


def recover_unkeyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.recovered_rows(_spot(spark, tables_dir), src.order_line_impressions(spark, tables_dir))


def month_close_adjustments(spark: SparkSession, tables_dir: str, close_day: int = 10) -> DataFrame:
    return analytics.month_close_adjustments(_spot(spark, tables_dir), close_day)


def guarded_refresh(spark: SparkSession, tables_dir: str, min_share: float = 0.5, fact: PartitionedTable | None = None,
                    held: PartitionedTable | None = None) -> DataFrame:
    """Store the fact without letting a few stray rows replace a date; what is held back is stored beside it.

    Returns the decision on every delivery and date.
    """
    spot = _spot(spark, tables_dir)
    shared_root(spark)
    judged = guard.judged_dates(spot, min_share).checkpoint()
    current, stray = guard.guarded_rows(spot, judged)
    fact = fact or PartitionedTable(spark, "staged_fact", STAGING_SCHEMA, ("date",))
    held = held or PartitionedTable(spark, "held_rows", STAGING_SCHEMA, ("date",))
    fact.replace_dates(current, None, "date")
    held.replace_dates(stray, None, "date")
    release_sides()
    return judged


def correct_line_item_ids(spark: SparkSession, tables_dir: str, corrections: DataFrame | None = None,
                          partner: str = PARTNER) -> DataFrame:
    """Apply a list of ID corrections (old_id, new_id) to the stored fact and the partner's totals.

    The list is checked before anything is written.  Without one, IDs that
    share an insertion order are corrected (see ``corrections_by_order``).
    Returns the fact.
    """
    spot = _spot(spark, tables_dir)
    resolved = resolve_corrections(corrections or corrections_by_order(spot))
    fact = PartitionedTable(spark, "staged_fact", STAGING_SCHEMA, ("date",))
    fact.append(spot)
    correct_stored(fact, "edi_order_number", resolved)
    for name, schema, rows in (
            ("line_item_daily", totals.LINE_ITEM_DAILY_SCHEMA, totals.line_item_daily(spot, partner)),
            ("dma_daily", totals.DMA_DAILY_SCHEMA, totals.dma_daily(spot, src.market_codes(spark, tables_dir), partner))):
        table = PartitionedTable(spark, name, schema, ("partner", "event_date"))
        table.append(rows)
        correct_stored(table, "line_item_id", resolved, {"partner": partner})
    release_sides()
    return fact.read()


def fact_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.fact_lineage_summary(_spot(spark, tables_dir), src.load_runs(spark, tables_dir))


def daily_refresh_run(spark: SparkSession, tables_dir: str, partner: str = PARTNER) -> DataFrame:
    """Bring the warehouse up to the newest delivery, then run the daily refresh for it.

    Every earlier delivery is applied in one backfill plan; the newest
    delivery (latest load time, then greatest name) is then applied by the
    daily refresh run, as the scheduler would.  Returns the run's report.
    """
    from .refresh import Warehouse, refresh_run
    from ..schemas import RunContext

    spot = _spot(spark, tables_dir)
    lr = src.load_runs(spark, tables_dir)
    shared_root(spark)
    days = delivered_dates(spot).checkpoint()
    last = (days.groupBy("file_name").agg(F.max("insertion_datetime").alias("t"))
            .orderBy(F.desc("t"), F.desc("file_name")).first())
    is_earlier = F.col("file_name") != last["file_name"]
    before = days.where(is_earlier)
    # Later deliveries replaced most of the earlier rows; what is left fills all targets.
    earlier = rows_in_use(spot.where(is_earlier), [
        date_owners(before), date_owners(before.where("edi_order_number is not null")),
        date_owners(facts.applied_rows(before, lr), ("started_at", "file_name"))]).persist(StorageLevel.MEMORY_AND_DISK)
    wh = Warehouse.create(spark)
    # The targets are new, so there are no dates to replace.
    wh.fact.append(facts.fact_refresh(earlier, lr, remap=False))
    wh.line_item_daily.append(totals.line_item_daily_remapped(earlier, partner))
    wh.dma_daily.append(totals.dma_daily_remapped(earlier, src.market_codes(spark, tables_dir), partner))
    wh.network_daily.append(totals.network_daily(earlier, src.network_map(spark, tables_dir), partner))
    earlier.unpersist()
    ok = facts.successful_loads(lr).where(F.col("file_name") == last["file_name"]).first()
    run = RunContext(run_time=ok["started_at"] if ok else last["t"], dag_id=ok["dag_id"] if ok else DAG_ID,
                     dag_run_id=ok["run_id"] if ok else None)
    staging = spot.where(F.col("file_name") == last["file_name"])
    return refresh_run(spark, wh, staging, src.market_codes(spark, tables_dir), src.network_map(spark, tables_dir),
                       src.placement_dim(spark, tables_dir), run, partner)


def totals_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.totals_consistency(_spot(spark, tables_dir), src.market_codes(spark, tables_dir),
                                        src.network_map(spark, tables_dir))


def withdraw_delivery(spark: SparkSession, tables_dir: str, file_name: str | None = None,
                      location: str | None = None) -> DataFrame:
    """The fact after a delivery, by default the one applied last, was taken back out of a store.

    The store at ``location`` is first brought up to date with the staged
    deliveries; without a location a new one is made.
    """
    spot = _spot(spark, tables_dir)
    store = Store(spark, location or fresh_location(spark, "store"), src.market_codes(spark, tables_dir),
                  src.network_map(spark, tables_dir))
    store.catch_up(spot)
    store.withdraw(spot, file_name)
    return store.read("fact")
