"""How far the sources of a language differ in their words.

Texts are cut into terms and counted by Arrow's own kernels, batch by batch,
and each task hands on merged partial counts.  Once these meet, every batch of
the merged table is a columnar shard that holds whole terms, so it can compute
its part of all divergences; adding up the parts is all that is left.

All values are whole numbers.  With n occurrences of a term, N of all kept
terms and V kept terms, its smoothed rate in parts of a thousand million is
1 + floor(10^9 (n + 2) / (N + 2 V)); two rates p and q are
floor((p - q)^2 / (p + q)) apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from .scratch import stored

#: Whatever stands between terms: ASCII characters other than letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Partial counts that a task gathers before it merges them.
GATHERED_ROWS = 400_000

GROUP = ["lang", "source"]
COUNTS = ["n", "docs"]


def batch_counts(batch: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, docs) of one batch of documents: occurrences, and documents with the term."""
    words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), pattern=BETWEEN_TERMS)
    terms = pc.list_flatten(words).dictionary_encode()
    in_docs = (pa.table({"doc": pc.list_parent_indices(words), "term": terms.indices})
               .group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")]))
    groups = {c: batch.column(c).dictionary_encode() for c in GROUP}
    docs = in_docs["doc"].combine_chunks()
    found = (pa.table({"term": in_docs["term"], "n": in_docs["count_all"],
                       **{c: groups[c].indices.take(docs) for c in GROUP}})
             .group_by([*GROUP, "term"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")]))
    names = {c: groups[c].dictionary.take(found[c].combine_chunks()) for c in GROUP}
    table = pa.table({**names, "term": terms.dictionary.take(found["term"].combine_chunks()),
                      "n": found["n_sum"], "docs": found["count_all"]})
    return table.filter(pc.not_equal(table["term"], ""))


def _merged(tables: list[pa.Table]) -> pa.Table:
    out = (pa.concat_tables(tables).group_by([*GROUP, "term"], use_threads=False)
           .aggregate([(c, "sum") for c in COUNTS]))
    return out.select([*GROUP, "term", *(f"{c}_sum" for c in COUNTS)]).rename_columns([*GROUP, "term", *COUNTS])


def _partial_counts(batches):
    gathered, rows = [], 0
    for batch in batches:
        gathered.append(batch_counts(batch))
        rows += gathered[-1].num_rows
        if rows >= GATHERED_ROWS:
            gathered = [_merged(gathered)]
            rows = gathered[0].num_rows
            if rows >= GATHERED_ROWS / 2:
                yield from gathered[0].to_batches()
                gathered, rows = [], 0
    if gathered:
        yield from _merged(gathered).to_batches()


def smoothed_rate(n: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """1 + floor(10^9 (n + 2) / (total + 2 kept)), by long division in steps that fit 64 bits."""
    divisor = total + 2 * kept
    whole, rest = np.divmod(n + 2, divisor)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, divisor)
        whole = whole * 1000 + digits
    return whole + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shard_parts(groups: dict, top: int):
    """Task that turns merged terms into parts of the divergences between sources, and candidates for top terms."""

    def run(batches):
        between = {lang: np.zeros((len(g["sources"]),) * 2, np.int64) for lang, g in groups.items()}
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                g, part = groups[lang], batch.filter(pc.equal(langs, lang))
                found = part.column("found")
                n = np.zeros((part.num_rows, len(g["sources"])), np.int64)
                fields = found.flatten()
                n[pc.list_parent_indices(found).to_numpy(),
                  pc.index_in(fields.field("source"), pa.array(g["sources"], fields.field("source").type)).to_numpy()
                  ] = fields.field("n").to_numpy()
                p = smoothed_rate(n, g["totals"], g["kept"])
                for k in range(len(g["sources"]) - 1):
                    between[lang][k, k + 1:] += apart(p[:, k:k + 1], p[:, k + 1:]).sum(0)
                q = smoothed_rate(n.sum(1), int(g["totals"].sum()), g["kept"])
                for k, source in enumerate(g["sources"]):
                    rows = np.flatnonzero((n[:, k] > 0) & (p[:, k] > q))
                    values = apart(p[rows, k], q[rows])
                    if len(rows) > top:  # all that tie with the last place go on
                        best = values >= np.partition(values, -top)[-top]
                        rows, values = rows[best], values[best]
                    yield _part_rows(lang, source, "term", part.column("term").take(pa.array(rows)), values)
        for lang, sums in between.items():
            sources = groups[lang]["sources"]
            for k, source in enumerate(sources):
                yield _part_rows(lang, source, "pair", pa.array(sources, pa.string()), (sums + sums.T)[k])

    return run


def _part_rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    names = [pa.array([v] * len(values), pa.string()) for v in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*names, items.cast(pa.string()), pa.array(values, pa.int64())],
                                      ["lang", "source", "part", "item", "value"])


def source_divergences(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms that set it apart most.

    ``docs`` holds text, lang and source; other columns are ignored and null
    counts as ''.  A language keeps the terms that at least ``min_docs`` of its
    documents hold.  Result: lang, source, part, item, value, rank.  In part
    ``pair`` the item is another source and the value the sum over all kept
    terms (0 if there are none); in part ``term`` it is a kept term that the
    source uses more than its language as a whole, up to rank ``top``.  Equal
    values rank by item.  Repeated rows count as documents of their own; a
    language with one source has no rows, like an empty table.

    Only the list of (lang, source) groups passes through the driver; the
    result holds its square.
    """
    docs = docs.select(*(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    partial = stored(docs.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long"),
                     "partial-terms")
    # Whole terms meet after one shuffle, which both groupings below then share.
    merged = (partial.repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .groupBy("lang", "term").agg(F.sum("docs").alias("docs"),
                                           F.collect_list(F.struct("source", "n")).alias("found")))
    kept = stored(merged.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")

    pairs = docs.select(*GROUP).distinct()
    totals = kept.select("lang", F.explode("found").alias("f")).groupBy("lang", "f.source").agg(F.sum("f.n").alias("n"))
    n_kept = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    groups: dict[str, dict] = {}
    for r in pairs.join(totals, GROUP, "left").orderBy(*GROUP).collect():
        g = groups.setdefault(r["lang"], {"sources": [], "totals": [], "kept": n_kept.get(r["lang"], 0)})
        g["sources"].append(r["source"])
        g["totals"].append(r["n"] or 0)
    for g in groups.values():
        g["totals"] = np.array(g["totals"], np.int64)

    parts = stored(kept.mapInArrow(_shard_parts(groups, top),
                                   "lang string, source string, part string, item string, value long"), "divergences")
    others = pairs.join(pairs.withColumnRenamed("source", "item"), "lang")
    between = (parts.where("part = 'pair'")
               .unionByName(others.select(*GROUP, F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
               .where("source <> item").groupBy(*GROUP, "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = between.withColumn("rank", F.row_number().over(order))
    terms = parts.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.unionByName(terms)
