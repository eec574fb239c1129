"""Loading delivery CSV files from a drop folder into staging, and the daily job.

* ``stage_tolerant_csv`` appends the convertible rows of every ``.csv`` under
  a prefix, bound by header name, and writes skipped rows to a quarantine
  table beside staging.
* ``stage_strict_csv`` replaces staging with one file read by position, or
  fails and leaves staging as it was.
* ``daily_load`` is the scheduled job: strict stage, then append staging to
  the fact with a load time; a failed stage appends nothing, and the job is
  retried once.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, types as T

from ..plans import facts
from ..schemas import FACT_SCHEMA, FEED_SCHEMA, STAGING_SCHEMA
from ..sinks.tables import PartitionedTable
from ..sources import csv_feed

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("column", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType())])


def staging_table(spark: SparkSession, location: str | None = None) -> PartitionedTable:
    """The tolerant-load staging table: feed columns, file name and scan time."""
    return PartitionedTable(spark, "staging", STAGING_SCHEMA, (), location)


def strict_staging_table(spark: SparkSession, location: str | None = None) -> PartitionedTable:
    """The strict-load staging table: the 11 declared feed columns."""
    return PartitionedTable(spark, "strict_staging", FEED_SCHEMA, (), location)


def fact_table(spark: SparkSession, location: str | None = None) -> PartitionedTable:
    return PartitionedTable(spark, "fact", FACT_SCHEMA, (), location)


def quarantine_table(spark: SparkSession, location: str | None = None) -> PartitionedTable:
    return PartitionedTable(spark, "quarantine", QUARANTINE_SCHEMA, (), location)


def stage_tolerant_csv(spark: SparkSession, drop_folder: str, scan_time: datetime,
                       prefix: str = csv_feed.DEFAULT_PREFIX, staging: PartitionedTable | None = None,
                       quarantine: PartitionedTable | None = None) -> DataFrame:
    """Append every convertible row under ``prefix`` to staging; skipped rows go to quarantine.

    Returns the staging table after the append.
    """
    staging = staging or staging_table(spark)
    lines = csv_feed.landed_lines(spark, drop_folder).persist()
    try:
        staging.append(csv_feed.stage_tolerant(lines, scan_time, prefix))
        if quarantine is not None:
            quarantine.append(csv_feed.quarantine(lines, prefix))
    finally:
        lines.unpersist()
    return staging.read()


def quarantine_bad_rows(spark: SparkSession, drop_folder: str, prefix: str = csv_feed.DEFAULT_PREFIX,
                        quarantine: PartitionedTable | None = None) -> DataFrame:
    """Write the rows the tolerant load skips to the quarantine table and return them."""
    quarantine = quarantine or quarantine_table(spark)
    quarantine.append(csv_feed.quarantine(csv_feed.landed_lines(spark, drop_folder), prefix))
    return quarantine.read()


def stage_strict_csv(spark: SparkSession, drop_folder: str, path: str,
                     staging: PartitionedTable | None = None) -> DataFrame:
    """Truncate and load staging with one file read by position.

    Raises :class:`spotline.sources.csv_feed.StrictLoadError` before writing
    anything when any row is bad, so staging keeps its old contents.
    """
    staging = staging or strict_staging_table(spark)
    rows = csv_feed.stage_strict(csv_feed.landed_lines(spark, drop_folder), path)
    staging.overwrite(rows)
    return staging.read()


def daily_load(spark: SparkSession, drop_folder: str, path: str, run_time: datetime,
               staging: PartitionedTable | None = None, fact: PartitionedTable | None = None,
               retries: int = 1, retry_delay_s: float = 0.0) -> DataFrame:
    """Strict stage of ``path``, then append staging to the fact with load time ``run_time``.

    Returns the rows this run appended.  When staging fails nothing is
    appended; after any failure of either step the whole job is tried again,
    ``1 + retries`` times in all, before the error is raised.
    """
    staging = staging or strict_staging_table(spark)
    fact = fact or fact_table(spark)
    for attempt in range(retries + 1):
        try:
            staged = stage_strict_csv(spark, drop_folder, path, staging)
            appended = facts.fact_append(staged, run_time).checkpoint(eager=True)
            fact.append(appended)  # the last step, and a failed append leaves no rows
            return appended
        except Exception:
            if attempt == retries:
                raise
            time.sleep(retry_delay_s)
