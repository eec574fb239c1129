"""Pure (DataFrame-in, DataFrame-out) forms of the table maintenance steps.

``replace_dates`` is the delete-then-insert a delivery makes: target rows in
scope whose date is one of the batch's dates go, the batch's rows come in.
``remap_ids`` is the one-value ID correction run after each refresh.  The
stored counterparts live in :mod:`spotline.sinks.tables`; the pure forms
define what the stored tables must equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .sizing import sized_broadcast


def replace_dates(target: DataFrame, rows: DataFrame, dates: DataFrame, date_col: str,
                  scope: dict | None = None) -> DataFrame:
    """Drop target rows in ``scope`` whose ``date_col`` is in ``dates``, then add ``rows``.

    ``dates`` is a one-column DataFrame of the batch's dates.  NULL never
    matches (SQL ``IN`` semantics), so NULL-dated target rows always survive.
    The date set is small (days of one delivery) and is broadcast after a size
    check; the target side is not shuffled.
    """
    d = sized_broadcast(dates.where(F.col(date_col).isNotNull()).select(date_col).distinct())
    cols = target.columns
    hit = target.join(d, date_col, "left_semi").select(*cols)
    keep = target.join(d, date_col, "left_anti").select(*cols)
    if scope:
        in_scope = F.lit(True)
        for c, v in scope.items():
            in_scope = in_scope & (F.col(c) == F.lit(v))
        # On the batch's dates, rows outside the scope (e.g. other partners) survive.
        keep = keep.unionByName(hit.where(~F.coalesce(in_scope, F.lit(False))))
    return keep.unionByName(rows.select(*cols))


def remap_value(col: str, old, new, when: Column | None = None) -> Column:
    """``col`` with ``old`` replaced by ``new`` (optionally only where ``when`` holds)."""
    cond = F.col(col) == F.lit(old)
    if when is not None:
        cond = cond & when
    return F.when(cond, F.lit(new)).otherwise(F.col(col))


def remap_ids(df: DataFrame, col: str, old, new, when: Column | None = None) -> DataFrame:
    """Rewrite one ID value in place; rows are not re-aggregated afterwards."""
    return df.withColumn(col, remap_value(col, old, new, when).cast(df.schema[col].dataType))
