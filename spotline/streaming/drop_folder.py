"""The fact straight from a drop folder where deliveries arrive in part files.

A delivery is a folder; its parts land at different times, perhaps between the
parts of other deliveries.  On each date the delivery with the greatest name
counts, with the rows of all its parts.

Each run of new files adds its rows to partitions of its own and then enters
the dates and deliveries that they hold in a small list.  Rows that aren't in
the list don't count yet, so a stop between the two steps leaves the fact as it
was, and the repeated run writes the same partitions again.  No stored row is
ever rewritten.  Rows of a displaced delivery stay in storage; readers skip
their partitions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.sizing import sized_broadcast
from ..plans import facts
from ..schemas import FEED_COLUMNS, FEED_SCHEMA
from ..session import fresh_location, shared_root
from ..sinks.keyed import KeyedLog
from ..sinks.tables import PartitionedTable
from ..sources import csv_feed
from .deliveries import new_csv_lines, run_batches

DELIVERY = T.StructField("delivery", T.StringType())
RUN = T.StructField("added_by", T.StringType())
DATE = FEED_SCHEMA["date"]


class PartFileFact:
    """The fact and its unkeyed log below ``location``; a folder that holds them already is taken up again."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        at = (location or fresh_location(spark, "part-file-fact")).rstrip("/")
        self.rows = PartitionedTable(spark, "delivery_parts", T.StructType([*FEED_SCHEMA.fields, DELIVERY, RUN]),
                                     ("date", "added_by"), f"{at}/rows")
        self.held = KeyedLog(spark, "held_dates", T.StructType([DATE, DELIVERY, RUN]), f"{at}/held_dates")
        self.log = KeyedLog(spark, "unkeyed_log", facts.UNKEYED_LOG_SCHEMA, f"{at}/unkeyed_log")

    def add(self, rows: DataFrame, run: str) -> None:
        """Add rows (feed columns, file_name, insertion_datetime, delivery) under the name of the run that brought them.

        Dated rows older than what the fact holds for their date are logged but not stored.
        The rows are written to the shared folder first: the long plan that parses them would
        otherwise be part of each plan below, several times, and fill the driver's memory.
        """
        shared_root(rows.sparkSession)
        rows = rows.checkpoint()
        both = rows.select("date", "delivery").distinct().unionByName(self.held.read().select("date", "delivery"))
        current = rows.join(sized_broadcast(newest_deliveries(both)), ["date", "delivery"], "left_semi")
        kept = current.unionByName(rows.where("date is null")).withColumn("added_by", F.lit(run))
        self.rows.overwrite_partitions(kept)
        self.log.put(facts.unkeyed_log_scan_time(rows), run)
        self.held.put(kept.select("date", "delivery", "added_by").distinct(), run)

    def read(self) -> DataFrame:
        """Feed columns and delivery: each date's rows of its newest delivery, and all rows without a date."""
        held, rows = self.held.read(), self.rows.read()
        current = held.join(newest_deliveries(held), ["date", "delivery"], "left_semi").select("date", "added_by")
        undated = held.where("date is null").select("added_by").distinct()
        dated = rows.join(sized_broadcast(current), ["date", "added_by"], "left_semi")
        return (dated.unionByName(rows.where("date is null").join(sized_broadcast(undated), "added_by", "left_semi"))
                .select(*FEED_COLUMNS, "delivery"))


def newest_deliveries(held: DataFrame) -> DataFrame:
    """For each date the delivery with the greatest name in plain text order."""
    return held.where("date is not null").groupBy("date").agg(F.max("delivery").alias("delivery"))


def refresh_from_drop_folder(spark: SparkSession, drop_folder: str, prefix: str = csv_feed.DEFAULT_PREFIX,
                             checkpoint: str | None = None, fact: PartFileFact | None = None,
                             max_files_per_batch: int = 200) -> DataFrame:
    """Bring the fact up to date with the .csv files that landed under ``prefix`` since the last run.

    Files are parsed, bound by header and skipped as in the tolerant load, each
    once, also across restarts with the same ``checkpoint``; the fact is then
    kept beside it unless one is given.  How a delivery is cut into files and
    which of them lands first makes no difference.
    """
    fact = fact or PartFileFact(spark, checkpoint and f"{checkpoint.rstrip('/')}-fact")

    def handle(batch: DataFrame, run: str) -> None:
        started = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        path = F.col("file_path")
        rows = csv_feed.tolerant_rows(csv_feed.numbered_lines(batch, drop_folder.rstrip("/")), prefix)
        fact.add(rows.select(*FEED_COLUMNS, csv_feed.base_name(path).alias("file_name"),
                             started.alias("insertion_datetime"),
                             csv_feed.delivery_folder(path, prefix).alias("delivery")), run)

    run_batches(new_csv_lines(spark, drop_folder, max_files_per_batch), handle,
                checkpoint or fresh_location(spark, "drop-folder-checkpoint"))
    return fact.read()
