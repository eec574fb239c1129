"""Reports over the current delivered rows.

"Current rows" are, for every non-null date, the rows of the delivery that
owns that date (latest load time, then greatest file name) -- what the fact
holds after all deliveries are applied.  Every report aggregates before any
join or window, so shuffles carry partial sums rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.labels import advertiser_key, hour_of_day, iso_year, week_no, week_year
from ..operators.current import current_rows
from ..operators.lookups import map_network, network_pairs
from ..operators.sizing import sized_broadcast
from ..schemas import CORRECT_LINE_ITEM, WRONG_LINE_ITEM


def _keyed_current(spot: DataFrame) -> DataFrame:
    return current_rows(spot).where(F.col("edi_order_number").isNotNull())


def _sum0(col: str = "impressions"):
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def weekly_market_totals(spot: DataFrame) -> DataFrame:
    """Impressions and distinct line items per market code and (calendar year, ISO week)."""
    rows = _keyed_current(spot)
    return (rows.groupBy(week_year(F.col("date")).alias("week_year"), week_no(F.col("date")).alias("week_no"),
                         "dma_code")
            .agg(F.sum("impressions").alias("impressions"),
                 F.countDistinct("edi_order_number").alias("line_items")))


def market_week_over_week(spot: DataFrame) -> DataFrame:
    """Per market code and ISO week: impressions, the previous ISO week's value and the change."""
    rows = _keyed_current(spot).where(F.col("dma_code").isNotNull())
    monday = F.date_sub(F.col("date"), F.weekday(F.col("date")))
    weekly = rows.groupBy("dma_code", monday.alias("week_start")).agg(_sum0().alias("impressions"))
    w = Window.partitionBy("dma_code").orderBy("week_start")
    prev_start = F.lag("week_start").over(w)
    prev_value = F.lag("impressions").over(w)
    out = (weekly.withColumn("prev_impressions",
                             F.when(prev_start == F.date_sub(F.col("week_start"), 7), prev_value))
           .withColumn("change", F.col("impressions") - F.col("prev_impressions")))
    return out.select("dma_code", iso_year(F.col("week_start")).alias("iso_year"),
                      week_no(F.col("week_start")).alias("iso_week"), "impressions",
                      F.col("prev_impressions").cast("bigint"), F.col("change").cast("bigint"))


def line_item_cumulative(spot: DataFrame) -> DataFrame:
    """Daily impressions per line item and the running total up to each date."""
    daily = _keyed_current(spot).groupBy("edi_order_number", "date").agg(_sum0().alias("daily"))
    w = Window.partitionBy("edi_order_number").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("daily").over(w).cast("bigint"))


def top_line_items_by_market(spot: DataFrame, k: int = 5) -> DataFrame:
    """The k line items with the most impressions per market code (ties: smaller ID first)."""
    per = (_keyed_current(spot).where(F.col("dma_code").isNotNull())
           .groupBy("dma_code", "edi_order_number").agg(_sum0().alias("impressions")))
    w = Window.partitionBy("dma_code").orderBy(F.desc("impressions"), F.asc("edi_order_number"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dma_code", F.col("rank").cast("int"), "edi_order_number", "impressions"))


def daypart_mix(spot: DataFrame) -> DataFrame:
    """Each line item's impressions by (trimmed, lower-cased) daypart and its share of the line item."""
    per = (_keyed_current(spot).groupBy("edi_order_number", F.lower(F.trim("daypart")).alias("daypart"))
           .agg(_sum0().alias("impressions")))
    total = F.sum("impressions").over(Window.partitionBy("edi_order_number"))
    return per.withColumn("share", F.when(total != 0, F.col("impressions") / total).cast("double"))


def advertiser_daily_totals(spot: DataFrame) -> DataFrame:
    """Daily impressions and rows per advertiser, names unified across case, blank and Unicode variants."""
    pre = (current_rows(spot).groupBy("advertiser", "date")
           .agg(F.sum("impressions").alias("impressions"), F.count(F.lit(1)).alias("rows")))
    keyed = pre.withColumn("advertiser_key", advertiser_key(F.col("advertiser")))
    return (keyed.groupBy("advertiser_key", "date")
            .agg(F.sum("impressions").cast("bigint").alias("impressions"),
                 F.sum("rows").cast("bigint").alias("rows")))


def insertion_order_totals(spot: DataFrame) -> DataFrame:
    """Per insertion order: distinct line items, impressions and first/last delivered date."""
    return (current_rows(spot).groupBy("insertion_order")
            .agg(F.countDistinct("edi_order_number").alias("line_items"),
                 F.sum("impressions").alias("impressions"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def line_item_summary(spot: DataFrame) -> DataFrame:
    """Per line item: delivery span, active days, markets, networks and impressions.

    Rows are summed per day, market and network first, as each distinct count multiplies what it reads.
    """
    sums = (_keyed_current(spot).groupBy("edi_order_number", "date", "dma_code", "network")
            .agg(F.sum("impressions").alias("impressions")))
    return (sums.groupBy("edi_order_number")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.countDistinct("date").alias("active_days"),
                 F.countDistinct("dma_code").alias("markets"),
                 F.countDistinct("network").alias("networks"),
                 F.sum("impressions").alias("impressions")))


def hourly_profile(spot: DataFrame) -> DataFrame:
    """Impressions and rows by hour of day, reading every delivered hour format."""
    pre = (current_rows(spot).groupBy("hour")
           .agg(F.sum("impressions").alias("impressions"), F.count(F.lit(1)).alias("rows")))
    return (pre.groupBy(hour_of_day(F.col("hour")).alias("hour_of_day"))
            .agg(F.sum("impressions").cast("bigint").alias("impressions"),
                 F.sum("rows").cast("bigint").alias("rows")))


def approx_distinct_line_items_by_market(spot: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct line items per market code and ISO week.

    The sketch keeps exact lists for small counts and has ~0.8% relative
    error at lg_config_k=14; sketches are mergeable for roll-ups.
    """
    rows = _keyed_current(spot).where(F.col("dma_code").isNotNull())
    return (rows.groupBy("dma_code", iso_year(F.col("date")).alias("iso_year"),
                         week_no(F.col("date")).alias("iso_week"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("edi_order_number", lg_config_k))
                 .cast("bigint").alias("line_items")))


def approx_impression_quantiles(spot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of row impressions per normalised network."""
    rows = current_rows(spot).where(F.col("impressions").isNotNull())
    q = F.percentile_approx("impressions", [0.5, 0.95], accuracy)
    return (rows.groupBy(F.upper(F.trim("network")).alias("network"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("network", "rows", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p95")))


def remap_collisions(spot: DataFrame, old_id: int = WRONG_LINE_ITEM, new_id: int = CORRECT_LINE_ITEM) -> DataFrame:
    """Dates whose current rows hold the wrong ID, its correction, or both."""
    rows = current_rows(spot).where(F.col("edi_order_number").isin(old_id, new_id))
    is_old = F.col("edi_order_number") == old_id
    is_new = F.col("edi_order_number") == new_id
    out = rows.groupBy("date").agg(
        F.count(F.when(is_old, 1)).alias("old_rows"), F.count(F.when(is_new, 1)).alias("new_rows"),
        F.sum(F.when(is_old, F.col("impressions"))).alias("old_imps"),
        F.sum(F.when(is_new, F.col("impressions"))).alias("new_imps"))
    return out.withColumn("collision", (F.col("old_rows") > 0) & (F.col("new_rows") > 0))


def delivery_streaks(spot: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days on which each line item delivered positive impressions."""
    daily = (_keyed_current(spot).groupBy("edi_order_number", "date")
             .agg(_sum0().alias("imps")).where(F.col("imps") > 0))
    seq = F.row_number().over(Window.partitionBy("edi_order_number").orderBy("date"))
    islands = daily.withColumn("_grp", F.date_sub(F.col("date"), seq))
    return (islands.groupBy("edi_order_number", "_grp")
            .agg(F.min("date").alias("streak_start"), F.max("date").alias("streak_end"),
                 F.sum("imps").cast("bigint").alias("impressions"))
            .select("edi_order_number", "streak_start", "streak_end",
                    (F.datediff("streak_end", "streak_start") + 1).cast("bigint").alias("days"), "impressions"))


def approx_top_advertisers(spot: DataFrame, k: int = 10) -> DataFrame:
    """Top-k advertisers (exact text) by impressions per ISO week.

    Computed from exact per-(week, advertiser) partial sums, which are far
    fewer than rows; the result is exact, well inside the allowed error.
    """
    rows = current_rows(spot).where(F.col("advertiser").isNotNull())
    per = (rows.groupBy(iso_year(F.col("date")).alias("iso_year"), week_no(F.col("date")).alias("iso_week"),
                        "advertiser").agg(_sum0().alias("est_impressions")))
    w = Window.partitionBy("iso_year", "iso_week").orderBy(F.desc("est_impressions"), F.asc("advertiser"))
    return (per.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
            .select("iso_year", "iso_week", "rank", "advertiser", "est_impressions"))


def network_share_by_market(spot: DataFrame, network_map: DataFrame) -> DataFrame:
    """Each canonical network's share of a market's keyed impressions (names mapping twice count twice)."""
    rows = _keyed_current(spot).where(F.col("dma_code").isNotNull())
    pre = rows.groupBy("dma_code", "network").agg(F.sum("impressions").alias("imps"))
    market = pre.groupBy(F.col("dma_code").alias("_m")).agg(_sum0("imps").alias("_total"))
    mapped = (map_network(pre, network_map).groupBy("dma_code", "network")
              .agg(_sum0("imps").alias("impressions")))
    joined = mapped.join(market, mapped["dma_code"] == market["_m"], "inner")
    return joined.select("dma_code", "network", "impressions",
                         F.when(F.col("_total") != 0, F.col("impressions") / F.col("_total"))
                         .cast("double").alias("share"))


def feed_reconciliation(spot: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Daily line item impressions of the market feed against the line item feed."""
    a = (_keyed_current(spot).groupBy("edi_order_number", "date").agg(_sum0().alias("spot_imps")))
    lines = current_rows(order_lines, order_cols=("file_name",)).where(F.col("edi_order_number").isNotNull())
    b = lines.groupBy("edi_order_number", "date").agg(_sum0().alias("line_imps"))
    j = a.join(b, ["edi_order_number", "date"], "full_outer")
    return j.select("edi_order_number", "date", "spot_imps", "line_imps",
                    (F.col("spot_imps") - F.col("line_imps")).alias("diff"))


def unkeyed_impressions_by_order(spot: DataFrame) -> DataFrame:
    """Current impressions with no line item ID, per insertion order and day."""
    rows = current_rows(spot).where(F.col("edi_order_number").isNull())
    return (rows.groupBy("insertion_order", "date")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("impressions").alias("impressions"),
                 F.countDistinct("dma_code").alias("markets")))


def totals_consistency(spot: DataFrame, market_codes: DataFrame, network_map: DataFrame) -> DataFrame:
    """Per line item and day, where the market and network totals disagree with the line item total.

    Over the current keyed rows, the market total counts a group once per
    lookup row of its code (once when the code is unknown) and the network
    total once per distinct canonical name of its feed name (once when
    unmapped), as the maintained totals do.  Only disagreeing days are
    listed; the excess columns say how much each lookup inflated the day.
    """
    rows = _keyed_current(spot)
    codes = sized_broadcast(market_codes.groupBy(F.col("nielsen_dmaid").alias("_code"))
                            .agg(F.count(F.lit(1)).alias("_copies")))
    names = sized_broadcast(network_pairs(network_map).groupBy(F.col("spectrum_name").alias("_name"))
                            .agg(F.count(F.lit(1)).alias("_names")))
    by_code = (rows.groupBy("edi_order_number", "date", "dma_code").agg(F.sum("impressions").alias("_i"))
               .join(codes, F.col("dma_code") == F.col("_code"), "left")
               .groupBy("edi_order_number", "date")
               .agg(F.sum(F.coalesce(F.col("_i"), F.lit(0)) * F.coalesce(F.col("_copies"), F.lit(1)))
                    .alias("market_imps"),
                    F.sum(F.coalesce(F.col("_i"), F.lit(0))).alias("line_item_imps")))
    by_name = (rows.groupBy("edi_order_number", "date", "network").agg(F.sum("impressions").alias("_i"))
               .join(names, F.col("network") == F.col("_name"), "left")
               .groupBy("edi_order_number", "date")
               .agg(F.sum(F.coalesce(F.col("_i"), F.lit(0)) * F.coalesce(F.col("_names"), F.lit(1)))
                    .alias("network_imps")))
    j = by_code.join(by_name, ["edi_order_number", "date"], "inner")
    out = j.select("edi_order_number", "date", F.col("line_item_imps").cast("bigint"),
                   F.col("market_imps").cast("bigint"), F.col("network_imps").cast("bigint"),
                   (F.col("market_imps") - F.col("line_item_imps")).cast("bigint").alias("market_excess"),
                   (F.col("network_imps") - F.col("line_item_imps")).cast("bigint").alias("network_excess"))
    return out.where((F.col("market_excess") != 0) | (F.col("network_excess") != 0))


def month_close_adjustments(spot: DataFrame, close_day: int = 10) -> DataFrame:
    """Impressions per month and line item as of the month's close, and what later deliveries made of them.

    A month closes at 00:00 UTC on ``close_day`` of the next month.  For each
    date the delivery that is current today and the one that was current at the
    close are found in one pass; their rows are then summed side by side.
    """
    month = F.trunc("date", "MM")
    closes = F.unix_date(F.date_add(F.add_months(month, 1), close_day - 1)) * F.lit(86_400_000_000)
    delivery = F.struct("insertion_datetime", "file_name")
    owners = (spot.where("date is not null").select("date", "file_name", "insertion_datetime").distinct()
              .groupBy("date").agg(F.max(delivery)["file_name"].alias("_current"),
                                   F.max(F.when(F.unix_micros("insertion_datetime") < closes, delivery))["file_name"]
                                   .alias("_closed")))
    rows = (spot.where("edi_order_number is not null").join(sized_broadcast(owners), "date")
            .where("file_name = _current or file_name = _closed"))
    sums = (rows.groupBy(month.alias("month"), "edi_order_number")
            .agg(*(F.coalesce(F.sum(F.when(F.col("file_name") == F.col(f"_{which}"), F.col("impressions"))), F.lit(0))
                   .cast("bigint").alias(f"{which}_imps") for which in ("closed", "current"))))
    return sums.withColumn("adjustment", F.col("current_imps") - F.col("closed_imps"))
