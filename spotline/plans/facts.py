"""The impression fact, the line-item fact and the unkeyed-row log.

* ``fact_append`` -- append-only load of staging with one load time.
* ``fact_refresh`` -- each successfully loaded delivery replaces the dates it
  holds, rows carry the run's lineage, then the wrong line item ID is fixed.
* ``fact_refresh_passthrough`` -- the same replacement with staged rows as-is.
* ``unkeyed_log`` / ``unkeyed_log_scan_time`` -- rows without a line item ID.
* ``line_item_fact_refresh`` -- the second feed summed per line item and day.

Backfills over many deliveries are computed in one plan from the ownership
rule in :mod:`spotline.operators.current`; the stored tables are written with
:class:`spotline.sinks.tables.PartitionedTable`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F, types as T

from ..operators.current import current_rows
from ..operators.replace import remap_value
from ..operators.sizing import sized_broadcast
from ..schemas import CORRECT_LINE_ITEM, FEED_COLUMNS, WRONG_LINE_ITEM


def fact_append(staging: DataFrame, run_time: datetime, dag_id: str | None = None,
                dag_run_id: str | None = None, file_name: str | None = None) -> DataFrame:
    """Rows one append-only load adds: the 11 feed columns plus the load time.

    Lineage columns the load does not set stay NULL.  A rerun adds them again.
    """
    return staging.select(*FEED_COLUMNS,
                          F.lit(run_time).cast("timestamp").alias("bq_insertion_time"),
                          F.lit(dag_id).cast("string").alias("dag_id"),
                          F.lit(dag_run_id).cast("string").alias("dag_run_id"),
                          F.lit(file_name).cast("string").alias("file_name"))


def successful_loads(load_runs: DataFrame) -> DataFrame:
    """Per file with a 'success' attempt: its latest success attempt (by start, then attempt ID).

    Columns: file_name, started_at, dag_id, run_id.  One row per file, so a
    file loaded twice is applied once, at its latest successful load.
    """
    ok = load_runs.where(F.col("state") == "success")
    latest = F.max_by(F.struct("started_at", "dag_id", "run_id"), F.struct("started_at", "attempt_id"))
    return (ok.groupBy("file_name").agg(latest.alias("_a"))
            .select("file_name", F.col("_a.started_at").alias("started_at"),
                    F.col("_a.dag_id").alias("dag_id"), F.col("_a.run_id").alias("run_id")))


def applied_rows(spot: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Staged rows of successfully loaded files, with their run's start time, job and run ID."""
    runs = sized_broadcast(successful_loads(load_runs))
    return spot.join(runs, "file_name", "inner")


def with_lineage(rows: DataFrame, time_col: str = "started_at", dag_col: str = "dag_id",
                 run_col: str = "run_id") -> DataFrame:
    return rows.select(*FEED_COLUMNS, F.col(time_col).cast("timestamp").alias("bq_insertion_time"),
                       F.col(dag_col).alias("dag_id"), F.col(run_col).alias("dag_run_id"), "file_name")


def fact_refresh(spot: DataFrame, load_runs: DataFrame, old_id: int = WRONG_LINE_ITEM,
                 new_id: int = CORRECT_LINE_ITEM, remap: bool = True) -> DataFrame:
    """The fact after applying every successfully loaded delivery in run order.

    For each date, the rows of the last applied delivery holding it; NULL-date
    rows of every applied delivery; lineage from the delivery's latest
    successful run; then the ID correction over all rows (no re-summing).
    """
    rows = applied_rows(spot, load_runs)
    owned = current_rows(rows, order_cols=("started_at", "file_name"), keep_null_dates=True)
    fact = with_lineage(owned)
    if not remap:
        return fact
    return fact.withColumn("edi_order_number", remap_value("edi_order_number", old_id, new_id).cast("bigint"))


def fact_refresh_batch(batch: DataFrame, started_at: datetime, dag_id: str | None, dag_run_id: str | None,
                       file_name_col: str = "file_name") -> DataFrame:
    """Lineage-stamped rows of one delivery, ready to replace its dates in the fact."""
    return batch.select(*FEED_COLUMNS, F.lit(started_at).cast("timestamp").alias("bq_insertion_time"),
                        F.lit(dag_id).cast("string").alias("dag_id"),
                        F.lit(dag_run_id).cast("string").alias("dag_run_id"),
                        F.col(file_name_col).alias("file_name"))


def fact_refresh_passthrough(spot: DataFrame) -> DataFrame:
    """The target after each staged delivery replaced its dates with its rows unchanged."""
    return current_rows(spot, keep_null_dates=True).select(*FEED_COLUMNS, "file_name", "insertion_datetime")


def unkeyed_entries(rows: DataFrame, time_col: str) -> DataFrame:
    """Distinct (insertion order, date, file, stamp) of rows with no line item ID; NULLs are values."""
    return (rows.where(F.col("edi_order_number").isNull())
            .select("insertion_order", F.col("date").alias("event_date"), "file_name",
                    F.col(time_col).cast("timestamp").alias("log_time"))
            .distinct())


def unkeyed_log(spot: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Log rows appended by each successful load run, stamped with the run's start time."""
    return unkeyed_entries(applied_rows(spot, load_runs), "started_at")


def unkeyed_log_scan_time(staging: DataFrame) -> DataFrame:
    """Log rows for staging, stamped with (and keyed by) each file's scan time."""
    return unkeyed_entries(staging, "insertion_datetime")


def line_item_fact_refresh(order_lines: DataFrame, run_time: datetime, dag_id: str | None,
                           dag_run_id: str | None) -> DataFrame:
    """Line-item fact after each file of the second feed replaced its dates (files in name order).

    Each file's rows are summed per (advertiser, date, insertion order, line
    item); NULLs form groups, unkeyed groups stay.
    """
    owned = current_rows(order_lines, order_cols=("file_name",), keep_null_dates=True)
    return line_item_fact_rows(owned, run_time, dag_id, dag_run_id)


def line_item_fact_rows(rows: DataFrame, run_time: datetime, dag_id: str | None,
                        dag_run_id: str | None) -> DataFrame:
    """Rows of the second feed summed per file, advertiser, date, insertion order and line item, with lineage.

    Applied to one delivery this is what the delivery writes into the
    line-item fact; NULL keys form their own groups.
    """
    sums = (rows.groupBy("file_name", "advertiser", "date", "insertion_order", "edi_order_number")
            .agg(F.sum("impressions").alias("impressions")))
    return sums.select("advertiser", "date", "insertion_order", "edi_order_number",
                       F.col("impressions").cast("bigint"),
                       F.lit(run_time).cast("timestamp").alias("bq_insertion_time"),
                       F.lit(dag_id).cast("string").alias("dag_id"),
                       F.lit(dag_run_id).cast("string").alias("dag_run_id"), "file_name")


def line_item_fact_by_run(order_lines: DataFrame, line_feed_runs: DataFrame) -> DataFrame:
    """Line-item fact after each successfully loaded file of the second feed replaced its dates, in load order.

    Each file's groups carry the start time, job and run ID of its latest
    successful load; files without one are not applied.
    """
    runs = sized_broadcast(successful_loads(line_feed_runs))
    loaded = order_lines.join(runs.select("file_name", "started_at"), "file_name")
    owned = current_rows(loaded, order_cols=("started_at", "file_name"), keep_null_dates=True)
    sums = (owned.groupBy("file_name", "advertiser", "date", "insertion_order", "edi_order_number")
            .agg(F.sum("impressions").cast("bigint").alias("impressions")))
    return sums.join(runs, "file_name").select(
        "advertiser", "date", "insertion_order", "edi_order_number", "impressions",
        F.col("started_at").alias("bq_insertion_time"), "dag_id", F.col("run_id").alias("dag_run_id"), "file_name")


def recovered_rows(spot: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Rows without a line item ID, with the only ID that their insertion order has in either feed.

    ``candidates`` says how many different IDs the order has; unless it is one
    the ID stays NULL.  The wrong line item ID counts as its correction.
    Orders are summed up first, so the rows of one large order are never
    brought together.
    """
    both = spot.select("insertion_order", "edi_order_number").unionByName(
        order_lines.select("insertion_order", "edi_order_number"))
    known = (both.where("insertion_order is not null and edi_order_number is not null")
             .withColumn("edi_order_number", remap_value("edi_order_number", WRONG_LINE_ITEM, CORRECT_LINE_ITEM).cast("bigint"))
             .distinct().groupBy("insertion_order")
             .agg(F.count("*").alias("candidates"), F.min("edi_order_number").alias("only")))
    rows = spot.where("edi_order_number is null").join(sized_broadcast(known), "insertion_order", "left")
    return (rows.withColumns({"edi_order_number": F.when(F.col("candidates") == 1, F.col("only")),
                              "candidates": F.coalesce("candidates", F.lit(0)).cast("bigint")})
            .select(*FEED_COLUMNS, "file_name", "insertion_datetime", "candidates"))


def fact_lineage_summary(spot: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per applied delivery: rows and dates it still owns in the fact, and its NULL-date rows."""
    runs = successful_loads(load_runs)
    rows = applied_rows(spot, load_runs)
    owned = current_rows(rows, order_cols=("started_at", "file_name"), keep_null_dates=True)
    per = (owned.groupBy("file_name")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("dates"),
                F.count(F.when(F.col("date").isNull(), 1)).alias("null_date_rows")))
    applied = runs.join(rows.select("file_name").distinct(), "file_name", "left_semi")
    out = applied.join(per, "file_name", "left")
    return out.select("file_name", F.col("run_id").alias("dag_run_id"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("rows", "dates", "null_date_rows")])



LINE_ITEM_FACT_SCHEMA = T.StructType([
    T.StructField("advertiser", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("insertion_order", T.StringType()), T.StructField("edi_order_number", T.LongType()),
    T.StructField("impressions", T.LongType()), T.StructField("bq_insertion_time", T.TimestampType()),
    T.StructField("dag_id", T.StringType()), T.StructField("dag_run_id", T.StringType()),
    T.StructField("file_name", T.StringType())])
UNKEYED_LOG_SCHEMA = T.StructType([
    T.StructField("insertion_order", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("file_name", T.StringType()), T.StructField("log_time", T.TimestampType())])
