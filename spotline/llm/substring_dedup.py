"""Removal of passages that other documents, or the same one, hold already."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .scratch import stored

#: A sentence with the white space before it.  It ends at ., ! or ?, also the wide ones that no space follows, at a
#: line break or after 12 words, so a long sentence counts as several.
SENTENCE = re.compile(r"\s*+(?:[^\s。！？]*[^\s.!?。！？][^\S\n]+){0,11}(?:[^\s。！？]+[。！？]*|[。！？]+)")
#: Letters of scripts that put no spaces between words: Thai to Lao, Burmese, Khmer, kana and Han.
UNSPACED = re.compile("[\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")

SPAN_SENTENCES = 3
SPAN_WORDS = 10
MIX = np.uint64(0x9E3779B97F4A7C15)


def _runs(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """First sentence of each run, and the one after its last.

    From every sentence a run grows forwards, and to every sentence one grows
    backwards, until it has enough sentences and words.  So each sentence of a
    repeated passage lies in a run that is inside the passage.
    """
    n = len(units)
    size = [max(len(u.split()), 0 if u.isascii() else len(UNSPACED.findall(u))) for u in units]
    total = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
    at = np.arange(n + 1)
    after = np.maximum(at + SPAN_SENTENCES, np.searchsorted(total, total + SPAN_WORDS))
    first = np.minimum(at - SPAN_SENTENCES, np.searchsorted(total, total - SPAN_WORDS, "right") - 1)
    both = np.unique(np.concatenate(((at * (n + 1) + after)[after <= n], (first * (n + 1) + at)[first >= 0])))
    return both // (n + 1), both % (n + 1)


def span_hashes(text: str) -> np.ndarray:
    """Hashes of all runs of sentences, in the order of :func:`_runs`."""
    units = SENTENCE.findall(text, 0, len(text.rstrip()))
    first, after = _runs(units)
    total = np.zeros(len(first), np.uint64)
    if not len(first):
        return total.view(np.int64)
    each = np.fromiter((xxhash.xxh3_64_intdigest(" ".join(u.split())) for u in units), np.uint64, len(units))
    for k in range(int((after - first).max())):
        on = slice(None) if k < SPAN_SENTENCES else np.flatnonzero(first + k < after)
        total[on] = (total[on] ^ (total[on] >> np.uint64(29))) * MIX + each[first[on] + k]
    return total.view(np.int64)


def _spans(batches):
    for batch in batches:
        runs, hashes, again = [], [], []
        for text in batch.column("text").to_pylist():
            span = span_hashes(text or "")
            _, first = np.unique(span, return_index=True)
            runs.append(first.astype(np.int32))
            hashes.append(span[first])
            again.append(np.delete(np.arange(len(span), dtype=np.int32), first))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("key"), pa.array(runs, pa.list_(pa.int32())),
             pa.array(hashes, pa.list_(pa.int64())), pa.array(again, pa.list_(pa.int32()))],
            ["id", "key", "runs", "hashes", "again"])


def _cut(text: str, runs: list[int]) -> tuple[str, list[dict]]:
    """The text without the runs of these numbers, and the removed spans as code point offsets."""
    if not runs:
        return text, []
    bounds = [m.span() for m in SENTENCE.finditer(text, 0, len(text.rstrip()))]
    gone = np.zeros(len(bounds) + 1, bool)
    for first, after in zip(*(ends[runs].tolist() for ends in _runs([text[b:e] for b, e in bounds]))):
        gone[first:after] = True
    kept, removed, at = [], [], 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone)).astype(np.int8)))
    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist()):
        begin, end = bounds[first][0], bounds[after - 1][1]
        kept.append(text[at:begin])
        removed.append({"begin": begin, "end": end})
        at = end
    return "".join([*kept, text[at:]]).lstrip(), removed


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the text without repeated passages and the removed spans.

    Runs of three consecutive sentences, or of more until they have ten words,
    are hashed (64 bits) and joined over the whole table.  Where words are not
    spaced, each letter counts as one.  Of equal runs the first stays:
    the earliest in the text of the smallest id; sentences that any other
    covers are removed.  ``removed`` lists the removed stretches as
    begin and end in code points of the original text.  Rows that share an
    id are one document.  A null text stays null; an empty table gives no rows.
    """
    key = F.xxhash64(id_col, text_col).alias("key")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), key)
    id_type = texts.schema["id"].dataType.simpleString()
    spans = stored(texts.select("id", "text", "key").mapInArrow(
        _spans, f"id {id_type}, key bigint, runs array<int>, hashes array<bigint>, again array<int>"),
        "sentence-spans")
    each = (spans.select("id", "key", F.explode(F.arrays_zip("runs", "hashes")).alias("s"))
            .select("id", "key", F.col("s.hashes").alias("hash"), F.col("s.runs").alias("run")))
    firsts = stored(each.groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("hash", "first"), "repeated-spans")
    again = (each.join(firsts, "hash").where("not id <=> first").select("key", "run")
             .unionByName(spans.select("key", F.explode("again").alias("run")))
             .groupBy("key").agg(F.collect_set("run").alias("runs")))

    def run(batches):
        for batch in batches:
            cut = [(None, []) if t is None else _cut(t, s or [])
                   for t, s in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())]
            spans_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([c[0] for c in cut], pa.string()),
                 pa.array([c[1] for c in cut], spans_type)], ["id", "text", "removed"])

    schema = f"id {id_type}, text string, removed array<struct<begin:int,end:int>>"
    return (texts.join(again, "key", "left").select("id", "text", "runs").mapInArrow(run, schema)
            .select(F.col("id").alias(id_col), F.col("text").alias(text_col), "removed"))
