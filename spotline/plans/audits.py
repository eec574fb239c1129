"""Data-quality audits of the staged feed, the lookups and the load history.

Each audit is one aggregation (plus at most a broadcast join to a small
lookup); none collects rows to the driver.  Audits over raw staging read
every file; those over the delivered state use the current rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from ..functions.labels import (advertiser_key, hour_of_day, iso_year, nfkc_fold, utc_date, week_no, week_year,
                               weekday_agrees)
from ..operators.lookups import network_pairs
from ..operators.sizing import sized_broadcast
from ..schemas import STAGING_COLUMNS

def _keyed():
    return F.col("edi_order_number").isNotNull()


def delivery_summary(spot: DataFrame) -> DataFrame:
    """Per delivery file: rows, keyed/unkeyed/NULL-date rows, impressions, date range, load time."""
    return (spot.groupBy("file_name")
            .agg(F.max("insertion_datetime").alias("insertion_datetime"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count("edi_order_number").alias("keyed_rows"),
                 F.count(F.when(~_keyed(), 1)).alias("unkeyed_rows"),
                 F.count(F.when(F.col("date").isNull(), 1)).alias("null_date_rows"),
                 F.sum("impressions").alias("impressions"),
                 F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                 F.count_distinct("date").alias("n_dates"))
            .select("file_name", "insertion_datetime",
                    *[F.col(c).cast("bigint").alias(c) for c in ("rows", "keyed_rows", "unkeyed_rows",
                                                                  "null_date_rows", "impressions")],
                    "min_date", "max_date", F.col("n_dates").cast("bigint")))


def duplicate_feed_rows(spot: DataFrame) -> DataFrame:
    """Groups of staged rows identical in every column (NULL equals NULL) that occur twice or more.

    Digests are counted first, so whole rows are grouped only where a digest repeats.
    """
    digest = F.xxhash64(*STAGING_COLUMNS)
    repeated = sized_broadcast(spot.groupBy(digest.alias("_digest")).count().where("count > 1").select("_digest"))
    spot = spot.join(repeated, digest == F.col("_digest"), "left_semi")
    return (spot.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select(*STAGING_COLUMNS, F.col("copies").cast("bigint")))


def late_rows(spot: DataFrame, lateness_days: int = 14) -> DataFrame:
    """Rows dated more than ``lateness_days`` before their file's load date (UTC), per file and date."""
    load_day = utc_date(F.col("insertion_datetime"))
    late = spot.where(F.col("date") < F.date_sub(load_day, lateness_days))
    return (late.groupBy("file_name", "date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.sum("impressions").cast("bigint").alias("impressions")))


def weekday_mismatch(spot: DataFrame) -> DataFrame:
    """Rows whose weekday label is neither the date's English weekday nor its three-letter form."""
    rows = spot.where(F.col("date").isNotNull() & F.col("day_of_week").isNotNull())
    bad = rows.where(~weekday_agrees(F.col("day_of_week"), F.col("date")))
    return bad.groupBy("file_name", "date", "day_of_week").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def hour_normalization(spot: DataFrame) -> DataFrame:
    """Every distinct hour text with its hour of day (or NULL) and row count."""
    per = spot.groupBy("hour").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return per.select("hour", hour_of_day(F.col("hour")).alias("hour_of_day"), "rows")


def negative_impressions(spot: DataFrame) -> DataFrame:
    """Rows with negative impressions (adjustments), per file, line item and date."""
    return (spot.where(F.col("impressions") < 0)
            .groupBy("file_name", "edi_order_number", "date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.sum("impressions").cast("bigint").alias("impressions")))


def unknown_market_codes(spot: DataFrame, market_codes: DataFrame) -> DataFrame:
    """Delivered market codes (NULL included) that the lookup does not list."""
    per = (spot.groupBy("dma_code")
           .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(_keyed(), 1)).alias("keyed_rows"),
                F.sum("impressions").alias("impressions")))
    known = sized_broadcast(market_codes.select(F.col("nielsen_dmaid").alias("_k")).distinct())
    out = per.join(known, per["dma_code"] == known["_k"], "left_anti")
    return out.select("dma_code", *[F.col(c).cast("bigint").alias(c) for c in ("rows", "keyed_rows", "impressions")])


def duplicate_market_codes(market_codes: DataFrame) -> DataFrame:
    """Lookup codes listed more than once, with every name they carry."""
    return (market_codes.groupBy("nielsen_dmaid")
            .agg(F.sort_array(F.collect_list("dma_name")).alias("names"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2).select("nielsen_dmaid", "names", F.col("n").cast("bigint")))


def market_name_variants(spot: DataFrame) -> DataFrame:
    """Market codes delivered under two or more exact spellings of the market name."""
    rows = spot.where(F.col("dma_code").isNotNull() & F.col("dma").isNotNull())
    per = rows.groupBy("dma_code", "dma").agg(F.count(F.lit(1)).alias("_n"))
    return (per.groupBy("dma_code")
            .agg(F.sort_array(F.collect_list("dma")).alias("spellings"), F.sum("_n").cast("bigint").alias("rows"))
            .where(F.size("spellings") >= 2))


def unmapped_networks(spot: DataFrame, network_map: DataFrame) -> DataFrame:
    """Delivered network names (NULL included) with no non-NULL canonical mapping."""
    per = (spot.groupBy("network")
           .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.sum(F.when(_keyed(), F.col("impressions"))).cast("bigint").alias("impressions")))
    mapped = sized_broadcast(network_map.where(F.col("objective_name").isNotNull())
                             .select(F.col("spectrum_name").alias("_s")).distinct())
    return per.join(mapped, per["network"] == mapped["_s"], "left_anti")


def ambiguous_network_mappings(network_map: DataFrame) -> DataFrame:
    """Feed network names mapped to two or more distinct canonical names."""
    pairs = network_pairs(network_map).where(F.col("objective_name").isNotNull())
    return (pairs.groupBy("spectrum_name").agg(F.sort_array(F.collect_list("objective_name")).alias("objective_names"))
            .where(F.size("objective_names") >= 2))


def advertiser_name_variants(spot: DataFrame) -> DataFrame:
    """Advertiser keys (NFC, trimmed, single-spaced, lower-case) delivered under several raw spellings."""
    per = (spot.where(F.col("advertiser").isNotNull()).groupBy("advertiser")
           .agg(F.count(F.lit(1)).alias("_n")))
    keyed = per.withColumn("advertiser_key", advertiser_key(F.col("advertiser")))
    return (keyed.groupBy("advertiser_key")
            .agg(F.sort_array(F.collect_list("advertiser")).alias("spellings"),
                 F.sum("_n").cast("bigint").alias("rows"))
            .where(F.size("spellings") >= 2))


def iso_week_labels(spot: DataFrame) -> DataFrame:
    """Each delivered date with calendar year, ISO week, and ISO week-numbering year."""
    d = spot.where(F.col("date").isNotNull()).select("date").distinct()
    return d.select("date", week_year(F.col("date")).alias("week_year"), week_no(F.col("date")).alias("week_no"),
                    iso_year(F.col("date")).alias("iso_year"))


def date_coverage_gaps(spot: DataFrame, first_day: _dt.date = _dt.date(2022, 12, 26),
                       last_day: _dt.date = _dt.date(2023, 7, 2)) -> DataFrame:
    """Days of the span with no rows ('missing') or only unkeyed rows ('unkeyed_only')."""
    spark = spot.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("date"))
    per = (spot.where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
           .groupBy("date").agg(F.count("edi_order_number").alias("_keyed")))
    j = days.join(per, "date", "left")
    kind = F.when(F.col("_keyed").isNull(), F.lit("missing")).when(F.col("_keyed") == 0, F.lit("unkeyed_only"))
    return j.select("date", kind.alias("kind")).where(F.col("kind").isNotNull())


def restated_dates(spot: DataFrame) -> DataFrame:
    """Dates delivered by two or more files, their files and the file whose rows are current."""
    per = (spot.where(F.col("date").isNotNull()).groupBy("date", "file_name")
           .agg(F.count(F.lit(1)).alias("_n"), F.max("insertion_datetime").alias("_t")))
    order = F.struct("_t", "file_name")
    return (per.groupBy("date")
            .agg(F.sort_array(F.collect_list("file_name")).alias("files"),
                 F.max_by(F.struct("file_name", "_n"), order).alias("_cur"))
            .where(F.size("files") >= 2)
            .select("date", "files", F.col("_cur.file_name").alias("current_file"),
                    F.col("_cur._n").cast("bigint").alias("current_rows")))


def restatement_deltas(spot: DataFrame) -> DataFrame:
    """Per restated date and line item: impressions in the first and in the current file, and the change."""
    dated = spot.where(F.col("date").isNotNull())
    files = dated.groupBy("date", "file_name").agg(F.max("insertion_datetime").alias("_t"))
    ends = (files.groupBy("date")
            .agg(F.count(F.lit(1)).alias("_files"),
                 F.min_by("file_name", F.struct("_t", "file_name")).alias("_first"),
                 F.max_by("file_name", F.struct("_t", "file_name")).alias("_current"))
            .where(F.col("_files") >= 2))
    sums = (dated.where(_keyed()).groupBy("date", "file_name", "edi_order_number")
            .agg(F.sum("impressions").alias("_imps")))
    j = sums.join(ends, "date", "inner").where((F.col("file_name") == F.col("_first"))
                                                | (F.col("file_name") == F.col("_current")))
    first = F.sum(F.when(F.col("file_name") == F.col("_first"), F.coalesce(F.col("_imps"), F.lit(0))))
    cur = F.sum(F.when(F.col("file_name") == F.col("_current"), F.coalesce(F.col("_imps"), F.lit(0))))
    out = j.groupBy("date", "edi_order_number").agg(F.coalesce(first, F.lit(0)).cast("bigint").alias("first_imps"),
                                                    F.coalesce(cur, F.lit(0)).cast("bigint").alias("current_imps"))
    return out.withColumn("delta", (F.col("current_imps") - F.col("first_imps")).cast("bigint"))


def line_item_attribute_conflicts(spot: DataFrame) -> DataFrame:
    """Line items delivered under more than one insertion order or folded advertiser name."""
    keyed = spot.where(_keyed())
    # Fold only the distinct (line item, advertiser) texts, not every row.
    adv = keyed.where(F.col("advertiser").isNotNull()).select("edi_order_number", "advertiser").distinct()
    folded = (adv.withColumn("_f", nfkc_fold(F.col("advertiser")))
              .groupBy("edi_order_number")
              .agg(F.count(F.lit(1)).alias("advertisers"), F.count_distinct("_f").alias("advertisers_folded")))
    per = (keyed.groupBy("edi_order_number")
           .agg(F.count_distinct("insertion_order").alias("orders"), F.count(F.lit(1)).alias("rows"),
                F.sum("impressions").alias("impressions")))
    j = per.join(folded, "edi_order_number", "left")
    out = j.select("edi_order_number", F.col("orders").cast("bigint"),
                   F.coalesce(F.col("advertisers"), F.lit(0)).cast("bigint").alias("advertisers"),
                   F.coalesce(F.col("advertisers_folded"), F.lit(0)).cast("bigint").alias("advertisers_folded"),
                   F.col("rows").cast("bigint"), F.col("impressions").cast("bigint"))
    return out.where((F.col("orders") > 1) | (F.col("advertisers_folded") > 1))
