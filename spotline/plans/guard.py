"""Replacement of dates only by deliveries that bring enough rows for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..operators.sizing import sized_broadcast

def judged_dates(spot: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Per delivery and date: rows in the fact just before, rows delivered, and whether they are accepted.

    Deliveries come in order of their latest load time, then file name.  One is
    accepted for a date if it brings at least ``min_share`` of the rows that the
    fact holds for it.  What the fact holds depends on all earlier decisions, so
    each date's few row counts are gone through in order.
    """
    loaded = spot.groupBy("file_name").agg(F.max("insertion_datetime").alias("loaded"))
    counts = (spot.where("date is not null").groupBy("file_name", "date").agg(F.count("*").alias("n"))
              .join(loaded, "file_name"))
    in_order = counts.groupBy("date").agg(F.sort_array(F.collect_list(F.struct("loaded", "file_name", "n"))).alias("all"))
    start = F.struct(F.lit(0).cast("bigint").alias("held"),
                     F.array().cast("array<struct<file_name:string,fact_rows:bigint,delivered_rows:bigint,accepted:boolean>>")
                     .alias("judged"))

    def judge(so_far, delivery):
        enough = delivery["n"] >= min_share * so_far["held"]
        entry = F.struct(delivery["file_name"].alias("file_name"), so_far["held"].alias("fact_rows"),
                         delivery["n"].alias("delivered_rows"), enough.alias("accepted"))
        return F.struct(F.when(enough, delivery["n"]).otherwise(so_far["held"]).alias("held"),
                        F.concat(so_far["judged"], F.array(entry)).alias("judged"))

    return (in_order.select("date", F.explode(F.aggregate("all", start, judge)["judged"]).alias("j"))
            .select("j.file_name", "date", "j.fact_rows", "j.delivered_rows", "j.accepted"))


def guarded_rows(spot: DataFrame, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact after all deliveries, and the rows that were held back.

    ``judged`` comes from :func:`judged_dates`.  Rows without a date are always
    in the fact; rows that a later accepted delivery replaced are in neither.
    """
    loaded = spot.groupBy("file_name").agg(F.max("insertion_datetime").alias("loaded"))
    last = (judged.where("accepted").join(loaded, "file_name").groupBy("date")
            .agg(F.max(F.struct("loaded", "file_name"))["file_name"].alias("file_name")))
    fate = (judged.join(last.withColumn("_last", F.lit(True)), ["date", "file_name"], "left")
            .select("date", "file_name", "_last", (~F.col("accepted")).alias("_held")))
    # One row per delivery and date: a lookup, so that the staged rows stay where they are.
    rows = spot.join(sized_broadcast(fate), ["date", "file_name"], "left")
    return (rows.where("_last or date is null").select(*spot.columns), rows.where("_held").select(*spot.columns))
