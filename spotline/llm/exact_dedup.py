"""Exact deduplication by Grace hashing: partition until a bucket fits a table that compares whole texts."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from .scratch import quoted, stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Distinct text that a task holds before it passes it on.
LOCAL_BYTES = 16 << 20

#: Tasks that share the buckets; beyond that number a task takes several, one after the other.
MOST_TASKS = 10_000

_PRINTS = "id bigint, length bigint, bytes bigint, digest binary"
_COPIES = "bucket int, digest binary, content binary, copies bigint, length bigint, keep_id bigint"
_CLASSES = "digest binary, group_size bigint, keep_id bigint"


class ContentTable:
    """Open-addressing hash table from whole contents to consecutive entry numbers."""

    def __init__(self):
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []

    def entry(self, key: int, content: bytes) -> int:
        """The entry of ``content``, which is added when new; ``key`` is its hash."""
        mask = len(self.slots) - 1
        at = key & mask
        while (e := self.slots[at]) >= 0:
            if self.hashes[e] == key and self.contents[e] == content:
                return e
            at = (at + 1) & mask
        self.slots[at] = e = len(self.contents)
        self.hashes.append(key)
        self.contents.append(content)
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return e

    def _grow(self) -> None:
        mask = 2 * len(self.slots) - 1
        slots = [-1] * (mask + 1)
        for e, key in enumerate(self.hashes):
            at = key & mask
            while slots[at] >= 0:
                at = (at + 1) & mask
            slots[at] = e
        self.slots = slots


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (length, id) rows the one that stays: the longer, then the smaller id, ids before null."""
    return min(a, b, key=lambda r: (-r[0], r[1] is None, r[1] or 0))


def _texts(batch: pa.RecordBatch):
    for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
        text = text or ""
        raw = text.encode()
        yield i, len(text), raw.translate(None, WHITE_SPACE)


def _fingerprints(batches):
    for batch in batches:
        rows = [(i, n, len(c), hashlib.sha256(c).digest()) for i, n, c in _texts(batch)]
        ids, lengths, sizes, digests = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(digests, pa.binary())], ["id", "length", "bytes", "digest"])


def _local_copies(starts: np.ndarray):
    """Join the copies that a task reads, so that a group of any size sends few texts to its bucket."""
    def joined(table, rows):
        keys = np.array([int.from_bytes(r[0][:8], "big") for r in rows], np.uint64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.searchsorted(starts, keys, "right") - 1, pa.int32()),
             pa.array([r[0] for r in rows], pa.binary()), pa.array(table.contents, pa.binary()),
             pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2][0] for r in rows], pa.int64()),
             pa.array([r[2][1] for r in rows], pa.int64())],
            ["bucket", "digest", "content", "copies", "length", "keep_id"])

    def run(batches):
        table, rows, held = ContentTable(), [], 0
        for batch in batches:
            for i, n, content in _texts(batch):
                digest = hashlib.sha256(content).digest()
                e = table.entry(int.from_bytes(digest[:8], "big"), content)
                if e == len(rows):
                    rows.append([digest, 1, (n, i)])
                    held += len(content)
                else:
                    rows[e][1] += 1
                    rows[e][2] = _better(rows[e][2], (n, i))
            if held >= LOCAL_BYTES:
                yield joined(table, rows)
                table, rows, held = ContentTable(), [], 0
        if rows:
            yield joined(table, rows)
    return run


def _bucket_classes(batches):
    """Classes of equal contents, bucket by bucket; the rows of a bucket follow each other."""
    def classes(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2][1] for r in rows], pa.int64())], ["digest", "group_size", "keep_id"])

    table, rows, bucket = ContentTable(), [], None
    for batch in batches:
        for r in batch.to_pylist():
            if r["bucket"] != bucket:
                if rows:
                    yield classes(rows)
                table, rows, bucket = ContentTable(), [], r["bucket"]
            e = table.entry(int.from_bytes(r["digest"][:8], "big"), r["content"])
            if e == len(rows):
                rows.append([r["digest"], r["copies"], (r["length"], r["keep_id"])])
            else:
                rows[e][1] += r["copies"]
                rows[e][2] = _better(rows[e][2], (r["length"], r["keep_id"]))
    if rows:
        yield classes(rows)


def bucket_starts(prints: DataFrame, bucket_bytes: int) -> np.ndarray:
    """Smallest 64-bit key of each bucket, split level by level until its distinct texts fit ``bucket_bytes``.

    The driver holds one number (8 bytes) per bucket.  A bucket with a single text is not
    split further.
    """
    texts = prints.groupBy("digest").agg(F.max("bytes").alias("bytes"))
    key = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("bigint")
    texts = stored(texts.select(key.alias("key"), "bytes"), "text-sizes")
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, math.ceil(math.log2(max(partitions, 2 * total / bucket_bytes))))
    starts = [np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)]
    full = texts
    while bits < 60:
        part = F.shiftrightunsigned("key", 64 - bits)
        large = (full.groupBy(part.alias("part")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
                 .where((F.col("bytes") > bucket_bytes) & (F.col("n") > 1)).select("part"))
        parts = large.toArrow().column("part").to_numpy().astype(np.uint64)
        if not len(parts):
            break
        full = full.join(large.withColumnRenamed("part", "_part"), part == F.col("_part"), "left_semi")
        starts.append((2 * parts + 1) << np.uint64(63 - bits))
        bits += 1
    return np.sort(np.concatenate(starts))


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      bucket_bytes: int = 64 << 20, tasks: int = MOST_TASKS) -> DataFrame:
    """Per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty.  The row with the most code points stays, of these the one
    with the smallest id.  Rows that share an id share the answer; a null id
    stays only where its whole group has none.  An empty table gives no rows.

    Copies are joined within each batch first.  The remaining texts go to
    buckets of the hash, small enough for one task's table; Spark's shuffle
    files hold the buckets, so a lost executor only repeats its own.  Where there
    are more buckets than ``tasks``, each task sorts its rows by bucket, spilling
    them to disk, and then fills one table after the other.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints, _PRINTS), "text-digests")
    starts = bucket_starts(prints, bucket_bytes)
    copies = texts.mapInArrow(_local_copies(starts), _COPIES)
    tasks = min(tasks, len(starts))
    task = F.floor(F.col("bucket").cast("bigint") * tasks / len(starts)).cast("int")
    classes = stored(copies.repartitionById(tasks, task).sortWithinPartitions("bucket")
                     .mapInArrow(_bucket_classes, _CLASSES), "text-classes")
    return prints.join(classes, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns, whatever ids the rows share."""
    groups = stored(equal_text_groups(docs, id_col, text_col).select(quoted(id_col).alias("_id"), "kept", "text_sha256"),
                    "text-groups")
    white = WHITE_SPACE.decode()
    content = F.translate(F.coalesce(quoted(text_col), F.lit("")), white, "")
    rows = docs.withColumn("_sha256", F.sha2(F.encode(content, "UTF-8"), 256))
    same = F.col("_sha256") == F.col("text_sha256")

    def those_in(which: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        return rows.join(which, same & quoted(id_col).cast("bigint").eqNullSafe(F.col("_id")), how)

    kept = those_in(groups.where("not kept"), "left_anti", rows)
    # Rows that share the id that stays as well: rare, so only these are compared again.
    repeated = groups.where("kept").groupBy("_id", "text_sha256").count().where("count > 1").drop("count")
    if not repeated.isEmpty():
        longest = W.partitionBy("_sha256").orderBy(F.length(text_col).desc_nulls_last(), text_col)
        one = those_in(repeated, "left_semi", rows).withColumn("_n", F.row_number().over(longest)).where("_n = 1").drop("_n")
        kept = those_in(repeated, "left_anti", kept).unionByName(one)
    return kept.select(*map(quoted, docs.columns))
