"""One full daily refresh run for a delivery.

Given the staged rows of one delivery and the run context, the run:

1. replaces the delivery's dates in the fact, stamps lineage, and corrects the
   partner's wrong line item ID in the partitions that hold it;
2. appends the delivery's unkeyed (insertion order, date, file) to the log;
3. replaces the partner's daily totals by line item, by market (both then ID
   corrected) and by canonical network (only dates that produced totals);
4. reconciles the delivery against bookings and appends the findings.

The three totals read staging, not the fact, so they do not depend on step 1.
Appends run last, because they are the only writes a rerun repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.replace import remap_value
from ..operators.sizing import release_sides
from ..plans import checks, facts, totals
from ..schemas import DEFAULT_REMAP, FACT_SCHEMA, PARTNER, Remap, RunContext
from ..sinks.tables import PartitionedTable

FINDINGS_SCHEMA = T.StructType([
    T.StructField("dag_run_id", T.StringType()), T.StructField("check", T.StringType()),
    T.StructField("error_count", T.LongType()), T.StructField("description", T.StringType())])


@dataclass
class Warehouse:
    """The stored targets a refresh run maintains."""

    fact: PartitionedTable
    unkeyed_log: PartitionedTable
    line_item_daily: PartitionedTable
    dma_daily: PartitionedTable
    network_daily: PartitionedTable
    findings: PartitionedTable

    @classmethod
    def create(cls, spark: SparkSession) -> "Warehouse":
        return cls(
            fact=PartitionedTable(spark, "fact", FACT_SCHEMA, ("date",)),
            unkeyed_log=PartitionedTable(spark, "unkeyed_log", facts.UNKEYED_LOG_SCHEMA, ()),
            line_item_daily=PartitionedTable(spark, "line_item_daily", totals.LINE_ITEM_DAILY_SCHEMA,
                                             ("partner", "event_date")),
            dma_daily=PartitionedTable(spark, "dma_daily", totals.DMA_DAILY_SCHEMA, ("partner", "event_date")),
            network_daily=PartitionedTable(spark, "network_daily", totals.NETWORK_DAILY_SCHEMA,
                                           ("partner", "event_date")),
            findings=PartitionedTable(spark, "delivery_findings", FINDINGS_SCHEMA, ()),
        )


def _fixed_string_id(rows: DataFrame, remap: Remap) -> DataFrame:
    """New totals rows (all of one partner) with the wrong ID corrected."""
    return rows.withColumn("line_item_id", remap_value("line_item_id", str(remap.old), str(remap.new)))


def _fix_string_id(table: PartitionedTable, partner: str, remap: Remap) -> None:
    old, new = str(remap.old), str(remap.new)
    table.rewrite_where((F.col("partner") == partner) & (F.col("line_item_id") == old),
                        lambda df: df.withColumn("line_item_id", remap_value("line_item_id", old, new,
                                                                             F.col("partner") == partner)))


def refresh_run(spark: SparkSession, wh: Warehouse, staging: DataFrame, market_codes: DataFrame,
                network_map: DataFrame, placements: DataFrame, run: RunContext, partner: str = PARTNER,
                remap: Remap = DEFAULT_REMAP) -> DataFrame:
    """Apply one delivery to every target; return a per-step report (step, rows written)."""
    staging = staging.persist()
    report = []
    try:
        dates = staging.select("date")
        event_dates = staging.select(F.col("date").alias("event_date"))

        # Each target gets its new rows already corrected: the fix never re-sums,
        # so this equals fixing after the insert, and the rewrite that follows
        # touches only older partitions that still hold the wrong ID.
        fact_rows = facts.fact_refresh_batch(staging, run.run_time, run.dag_id, run.dag_run_id)
        fact_rows = fact_rows.withColumn("edi_order_number", remap_value("edi_order_number", remap.old,
                                                                         remap.new).cast("bigint"))
        wh.fact.replace_dates(fact_rows, dates, "date")
        wh.fact.rewrite_where(F.col("edi_order_number") == remap.old,
                              lambda df: df.withColumn("edi_order_number",
                                                       remap_value("edi_order_number", remap.old,
                                                                   remap.new).cast("bigint")))
        report.append(("fact", staging.count()))

        li = _fixed_string_id(totals.line_item_daily_rows(staging, partner), remap).persist()
        wh.line_item_daily.replace_dates(li, event_dates, "event_date", {"partner": partner})
        _fix_string_id(wh.line_item_daily, partner, remap)
        report.append(("line_item_daily", li.count()))

        dma = _fixed_string_id(totals.dma_daily_rows(staging, market_codes, partner), remap).persist()
        wh.dma_daily.replace_dates(dma, event_dates, "event_date", {"partner": partner})
        _fix_string_id(wh.dma_daily, partner, remap)
        report.append(("dma_daily", dma.count()))

        net = totals.network_daily_rows(staging, network_map, partner).persist()
        wh.network_daily.replace_dates(net, net.select("event_date"), "event_date", {"partner": partner})
        report.append(("network_daily", net.count()))

        found = checks.delivery_check(staging, placements).persist()
        wh.findings.append(found.select(F.lit(run.dag_run_id).cast("string").alias("dag_run_id"), "*"))
        report.append(("delivery_check", found.count()))

        log_rows = facts.unkeyed_entries(staging.withColumn("_run_time", F.lit(run.run_time).cast("timestamp")),
                                         "_run_time").persist()
        wh.unkeyed_log.append(log_rows)
        report.append(("unkeyed_log", log_rows.count()))
        for df in (li, dma, net, found, log_rows):
            df.unpersist()
    finally:
        staging.unpersist()
        release_sides()
    return spark.createDataFrame(report, "step string, rows bigint")
