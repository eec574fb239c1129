"""Which delivery owns each date, and the rows that are current.

A delivery replaces every date it holds.  Applying deliveries one after the
other in load order therefore leaves, for each non-null date, exactly the rows
of the last delivery holding that date; rows with a NULL date are never
replaced, so every delivery's NULL-date rows remain.  This closed form lets a
backfill over any number of deliveries run as one aggregation plus one
broadcast semi join instead of one job per delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from .sizing import sized_broadcast


def date_owners(rows: DataFrame, order_cols: tuple[str, ...] = ("insertion_datetime", "file_name"),
                date_col: str = "date", file_col: str = "file_name") -> DataFrame:
    """One row per non-null date: the file that is applied last among files holding it.

    Files are ordered by ``order_cols`` ascending; the greatest wins.  The
    aggregation is partial per task, so only (date, file) pairs are shuffled.
    """
    keys = [date_col, file_col] + [c for c in order_cols if c not in (date_col, file_col)]
    per_file = rows.where(F.col(date_col).isNotNull()).select(*keys).distinct()
    order = F.struct(*[F.col(c) for c in order_cols])
    return per_file.groupBy(date_col).agg(F.max_by(F.col(file_col), order).alias(file_col))


def delivered_dates(staged: DataFrame) -> DataFrame:
    """What each file of ``staged`` brings for each date: rows (n), impressions (imps) and one of its line item IDs.

    The ID is NULL only if no row has one.  This is a few rows for each file, and the owners of dates,
    also those among rows with an ID, can be found in it instead of in the staged rows.
    """
    return staged.groupBy("date", "file_name", "insertion_datetime").agg(
        F.max("edi_order_number").alias("edi_order_number"), F.count("*").alias("n"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("imps"))


def current_rows(rows: DataFrame, order_cols: tuple[str, ...] = ("insertion_datetime", "file_name"),
                 date_col: str = "date", file_col: str = "file_name",
                 keep_null_dates: bool = False) -> DataFrame:
    """Rows of the owning file for each non-null date (plus NULL-date rows if asked).

    The owner map holds one row per distinct date, so it is broadcast after a
    size check and the fact side is read once and never shuffled for this step.
    """
    owners = sized_broadcast(date_owners(rows, order_cols, date_col, file_col))
    if keep_null_dates:
        return owned_or_undated(rows, owners, date_col, file_col)
    return rows.join(owners, [date_col, file_col], "left_semi")


def owned_or_undated(rows: DataFrame, owners: DataFrame, date_col: str = "date", file_col: str = "file_name") -> DataFrame:
    """Rows whose (date, file) is among ``owners``, which holds no pair twice, and all rows without a date, in one pass."""
    owned = rows.join(owners.withColumn("_owned", F.lit(True)), [date_col, file_col], "left")
    return owned.where(F.col("_owned") | F.col(date_col).isNull()).select(*rows.columns)


def rows_in_use(staged: DataFrame, owners: list[DataFrame]) -> DataFrame:
    """Staged rows that any of several lists of date owners leaves current, and those without a date.

    Finding owners among these rows gives the same lists again.
    """
    return owned_or_undated(staged, sized_broadcast(reduce(DataFrame.unionByName, owners).distinct()))


def replayed_rows(rows: DataFrame, order_cols: tuple[str, ...] = ("insertion_datetime", "file_name"),
                  date_col: str = "date", file_col: str = "file_name") -> DataFrame:
    """Final state of replacing dates delivery by delivery: owners' rows plus all NULL-date rows."""
    return current_rows(rows, order_cols, date_col, file_col, keep_null_dates=True)


def is_keyed(col: str = "edi_order_number") -> Column:
    return F.col(col).isNotNull()
