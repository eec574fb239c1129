"""Stored, partitioned Parquet tables and the writes the jobs make to them.

A table lives at a folder under the cluster's shared folder and is registered
in the session catalog as an external table, so Spark itself maintains its
partitions.  Three kinds of write are used:

* ``replace_dates`` -- dynamic partition overwrite of the dated rows (only the
  partitions that receive rows are rewritten), an append of NULL-date rows
  (they are never replaced), and an empty static overwrite for dates that the
  batch covers but gives no rows (so an emptied date disappears from storage).
* ``append`` -- plain append, used by the append-only fact and logs.
* ``overwrite`` -- truncate and load, used by staging.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.sizing import sized_broadcast
from ..session import conf_override, fresh_location

#: Partitions that a task writes at a time without sorting its rows; it sorts the rest.
OPEN_FILES = "20"


def _sql_literal(value, dtype: T.DataType) -> str:
    if value is None:
        return "NULL"
    if isinstance(dtype, T.DateType):
        return f"DATE'{value.isoformat()}'"
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return str(int(value))
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


class PartitionedTable:
    """An external Parquet table partitioned by ``partition_cols``.

    ``schema`` lists the data columns in their logical order; the stored table
    keeps partition columns last (Spark's layout), and every write reorders
    and casts to the stored order before binding by position.  A ``location``
    that holds such a table already is opened with all its partitions.
    """

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType,
                 partition_cols: tuple[str, ...], location: str | None = None):
        self.spark = spark
        self.schema = schema
        self.partition_cols = tuple(partition_cols)
        self.location = location or fresh_location(spark, name)
        self.name = f"{name}_{uuid.uuid4().hex[:10]}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(f"`{c}`" for c in self.partition_cols)
        spec = f" PARTITIONED BY ({parts})" if parts else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet{spec} "
                  f"LOCATION '{self.location}'")
        if location and parts:
            folder = spark._jvm.org.apache.hadoop.fs.Path(location)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(folder)
            spark.catalog.recoverPartitions(self.name)
        self._types = {f.name: f.dataType for f in schema.fields}

    # -- reading -------------------------------------------------------------
    @property
    def stored_columns(self) -> list[str]:
        data = [f.name for f in self.schema.fields if f.name not in self.partition_cols]
        return data + list(self.partition_cols)

    def read(self) -> DataFrame:
        """The stored rows, with columns in the logical order."""
        return self.spark.table(self.name).select(*[f.name for f in self.schema.fields])

    # -- writing -------------------------------------------------------------
    def _aligned(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        out = rows.select(*[F.col(c).cast(self._types[c]).alias(c) for c in self.stored_columns])
        if self.partition_cols and rebalance:
            # Rebalance on the partition columns: adaptive execution coalesces small
            # partitions into few files and splits a large one into advisory-size
            # pieces, so one big date never lands in a single task.
            out = out.hint("rebalance", *self.partition_cols)
        return out

    def append(self, rows: DataFrame) -> None:
        self._aligned(rows).write.insertInto(self.name)

    def overwrite(self, rows: DataFrame) -> None:
        """Truncate and load (every partition is replaced)."""
        self._insert_over(rows, "static")

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Dynamic partition overwrite: only partitions that receive rows are rewritten."""
        self._insert_over(rows, "dynamic")

    def _insert_over(self, rows: DataFrame, mode: str, rebalance: bool = True, **conf: str) -> None:
        # The rows of a micro-batch belong to the stream's own session, whose settings count for their write.
        with conf_override(rows.sparkSession, spark__sql__sources__partitionOverwriteMode=mode, **conf):
            self._aligned(rows, rebalance).write.insertInto(self.name, overwrite=True)

    def drop_partitions(self, specs: list[dict]) -> None:
        """Empty each listed partition with a static overwrite that writes no rows.

        Spark removes the partition's files itself; the catalog then no longer
        lists any row for it.
        """
        data_cols = [f for f in self.schema.fields if f.name not in self.partition_cols]
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
        for spec in specs:
            pspec = ", ".join(f"`{c}`={_sql_literal(spec[c], self._types[c])}" for c in self.partition_cols)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({pspec}) SELECT {empty} WHERE false")

    def replace_dates(self, rows: DataFrame, dates: DataFrame | None, date_col: str,
                      scope: dict | None = None, write_undated=None) -> None:
        """Replace, within ``scope`` (fixed partition values such as a partner), every
        partition whose date is in ``dates`` with ``rows``.

        ``rows`` must carry the scope's values.  Dated rows go in by dynamic
        overwrite; NULL-date rows are appended (an ``IN`` test never matches
        NULL, so they are never deleted); dates with no new rows are emptied.
        Only the distinct date list reaches the driver.  ``write_undated``
        replaces the plain append of NULL-date rows (a stream keys them by
        micro-batch so a retry is idempotent).  Without ``dates``, those of
        ``rows`` count; none is emptied then, and the rows are written without
        being cached.
        """
        if dates is None:
            self.overwrite_partitions(rows.where(F.col(date_col).isNotNull()))
            undated = rows.where(F.col(date_col).isNull())
            if not undated.isEmpty():
                (write_undated or self.append)(undated)
            return
        scope = dict(scope or {})
        rows = rows.persist()
        try:
            dated = rows.where(F.col(date_col).isNotNull())
            self.overwrite_partitions(dated)
            # One small job finds the emptied dates and whether NULL-date rows exist.
            filled = dated.select(date_col).distinct()
            emptied = (dates.where(F.col(date_col).isNotNull()).select(date_col).distinct()
                       .join(filled, date_col, "left_anti").select(date_col, F.lit(False).alias("_undated")))
            undated = (rows.where(F.col(date_col).isNull()).limit(1)
                       .select(date_col, F.lit(True).alias("_undated")))
            info = emptied.unionByName(undated).collect()
            if any(r["_undated"] for r in info):
                (write_undated or self.append)(rows.where(F.col(date_col).isNull()))
            specs = [dict(scope, **{date_col: r[date_col]}) for r in info if not r["_undated"]]
            if specs:
                # A date that was never stored has nothing to empty; each drop is a job of its own.
                stored = self.read()
                for column, value in scope.items():
                    stored = stored.where(F.col(column) == value)
                held = {r[0] for r in stored.select(date_col).distinct().collect()}
                self.drop_partitions([spec for spec in specs if spec[date_col] in held])
        finally:
            rows.unpersist()

    def rewrite_where(self, predicate, update) -> None:
        """Rewrite only the partitions holding rows that match ``predicate``.

        ``update`` maps the stored DataFrame to its corrected form, row by row.  The
        affected partitions are found first, then read, updated and overwritten
        dynamically; other partitions are not touched.  A dynamic overwrite writes
        all new files before it replaces the ones it reads.
        """
        self.rewrite_holding(lambda stored: stored.where(predicate), update, in_place=True)

    def rewrite_holding(self, find, update, in_place: bool = False) -> None:
        """As :meth:`rewrite_where`, for the partitions of the rows that ``find`` picks from the stored ones.

        ``in_place`` says that ``update`` leaves each row in the task that read it.  Stored files hold one
        partition each, so a task then writes the few partitions it read, without a shuffle or a sort.
        """
        stored = self.spark.table(self.name)
        hit = find(stored).select(*[F.col(c).alias(f"_hit_{c}") for c in self.partition_cols]).distinct()
        cond = None
        for c in self.partition_cols:
            eq = stored[c].eqNullSafe(hit[f"_hit_{c}"])
            cond = eq if cond is None else cond & eq
        # The partition list is bounded by the table's partitions; broadcast after a size check.
        side = sized_broadcast(hit)
        if side.isEmpty():
            # Nothing to correct (the usual case once new rows arrive corrected).
            return
        affected = update(stored.join(side, cond, "left_semi"))
        if in_place:
            self._insert_over(affected, "dynamic", rebalance=False, spark__sql__maxConcurrentOutputFileWriters=OPEN_FILES)
        else:
            self.overwrite_partitions(affected)

