"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..session import conf_override, fresh_location

#: Rows that Spark hands to Python at once; texts are long, and two tasks or more share an executor.
BATCH_ROWS = 1000
BATCH_BYTES = "4m"

#: Bytes that a task gathers of a Parquet file before it writes them; by default it would hold 128 MB of texts.
ROW_GROUP_BYTES = 16 << 20


def stored(df: DataFrame, name: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    Cuts the lineage, so lost executors cost no recomputation of earlier steps,
    and forgets the partitioning, so a later join shuffles both sides and
    adaptive execution can split a skewed key.  ``batch_rows`` go to Python at
    once while it is computed.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    with conf_override(spark, spark__sql__execution__arrow__maxRecordsPerBatch=str(batch_rows),
                       spark__sql__execution__arrow__maxBytesPerBatch=BATCH_BYTES):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def quoted(name: str) -> Column:
    """The column of that name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_computed(df: DataFrame, value: str, prepare: Callable, fields: dict[str, str],
                  without: tuple[str, ...] = ()) -> DataFrame:
    """Add columns that Python computes from the column ``value``, an Arrow array at a time.

    ``prepare`` runs once a task and returns the function from the array to the
    arrays of the new columns; ``fields`` holds their names and types.  Columns
    of these names are replaced, those in ``without`` left out; the others may
    have any names.
    """
    rest = [f for f in df.schema if f.name not in fields and f.name not in without]
    names = [f"c{i}" for i in range(len(rest) + len(fields))]
    # A column that stays goes to Python once, as it may hold long texts.
    sent = [f.name for f in rest]
    sent += [value] * (value not in sent)
    given = df.select(*(quoted(c).alias(f"c{i}") for i, c in enumerate(sent)))
    at, kept = sent.index(value), len(rest)
    types = [*(f.dataType for f in rest), *(T.DataType.fromDDL(t) for t in fields.values())]

    def run(batches):
        compute = prepare()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *compute(batch.column(at))], names)
        pa.default_memory_pool().release_unused()

    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)])
    return given.mapInArrow(run, schema).toDF(*(f.name for f in rest), *fields)
