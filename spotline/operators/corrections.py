"""Lists of ID corrections: chains resolved, contradictions refused, stored tables rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..schemas import CORRECT_LINE_ITEM, WRONG_LINE_ITEM
from ..session import shared_root
from ..sinks.tables import PartitionedTable
from .sizing import measured_side


def resolve_corrections(corrections: DataFrame) -> DataFrame:
    """(old_id, final_id) for a list of (old_id, new_id) whose corrections may chain.

    Every ID follows its corrections to the end; each pass doubles how far it
    has come.  A list that gives an ID two corrections, or that leads an ID
    back to itself, raises ValueError.
    """
    shared_root(corrections.sparkSession)
    links = corrections.select("old_id", F.col("new_id").alias("final_id")).distinct().checkpoint()
    twice = links.groupBy("old_id").count().where("count > 1").orderBy("old_id").first()
    if twice:
        raise ValueError(f"ID {twice['old_id']} has {twice['count']} different corrections")
    for _ in range(links.count().bit_length() + 1):
        further = links.select(F.col("old_id").alias("final_id"), F.col("final_id").alias("_next"))
        links = (links.join(further, "final_id", "left")
                 .select("old_id", F.coalesce("_next", "final_id").alias("final_id"), F.col("_next").isNotNull().alias("_on"))
                 .checkpoint())
        moving = links.where("_on").select("old_id").first()
        links = links.drop("_on")
        if not moving:
            return links
    raise ValueError(f"the corrections of ID {moving['old_id']} lead into a circle")


def corrections_by_order(rows: DataFrame) -> DataFrame:
    """A list for feeds that bring none: the known wrong ID, and IDs that share an insertion order.

    Of the latter each is corrected to the least of the greater ones.
    """
    pairs = rows.where("insertion_order is not null and edi_order_number is not null").select(
        "insertion_order", F.col("edi_order_number").alias("old_id")).distinct()
    greater = F.expr("lead(old_id) over (partition by insertion_order order by old_id)")
    found = (pairs.withColumn("new_id", greater).where(f"new_id is not null and old_id <> {WRONG_LINE_ITEM}")
             .groupBy("old_id").agg(F.min("new_id").alias("new_id")))
    known = rows.sparkSession.createDataFrame([(WRONG_LINE_ITEM, CORRECT_LINE_ITEM)], "old_id long, new_id long")
    return found.unionByName(known)


def correct_stored(table: PartitionedTable, column: str, resolved: DataFrame, scope: dict | None = None) -> None:
    """Replace listed IDs in a stored table; only partitions that hold one are rewritten, and nothing is summed again."""
    kind = table.schema[column].dataType
    side, in_place = measured_side(resolved.select(F.col("old_id").cast(kind).alias(column),
                                                   F.col("final_id").cast(kind).alias("_final")))

    def within(stored: DataFrame) -> DataFrame:
        for name, value in (scope or {}).items():
            stored = stored.where(F.col(name) == value)
        return stored

    def corrected(stored: DataFrame) -> DataFrame:
        return stored.join(side, column, "left").withColumn(column, F.coalesce("_final", column))

    # A partition lies within the scope or outside it, as the scope names partition columns.
    table.rewrite_holding(lambda stored: within(stored).join(side, column, "left_semi"), corrected, in_place)
