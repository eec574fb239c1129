"""Broadcast a join side only after its size has been measured."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F, types as T

# Largest side we broadcast, in rows and in bytes.  Lookups and per-date maps sit far
# below this; anything larger goes through a shuffle join planned by Catalyst/AQE.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 << 20

_held: list[DataFrame] = []


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                    max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of values, else ``df``.

    The side is persisted (memory and disk; a lost executor recomputes it from
    lineage) and measured, stopping after ``max_rows + 1`` rows; that is the
    size proof, and the side is computed once for both the measure and
    the join.  Beyond the bounds the join shuffles.  Sides stay cached until
    :func:`release_sides` is called, which jobs do once their writes are done.
    """
    side, fits = measured_side(df, max_rows, max_bytes)
    return side


def measured_side(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """As :func:`sized_broadcast`, and whether the side is broadcast, so that the rows joined to it stay in place."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _held.append(kept)
    n, size = kept.limit(max_rows + 1).agg(F.count("*"), F.sum(_row_bytes(kept))).first()
    fits = n <= max_rows and (size or 0) <= max_bytes
    return (F.broadcast(kept) if fits else kept), fits


def _row_bytes(df: DataFrame) -> Column:
    """About the bytes of a row: eight for each column, and the length of texts and nested values."""
    size = F.lit(8 * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, (T.NumericType, T.DatetimeType, T.BooleanType)):
            size = size + F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0))
    return size


def release_sides() -> None:
    """Unpersist every side cached by :func:`sized_broadcast` so far."""
    while _held:
        _held.pop().unpersist()
