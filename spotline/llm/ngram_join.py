"""Exact similarity join of documents on the Jaccard coefficient of their word n-grams.

Prefix filtering: put the n-grams of every set in one global order, rare ones
first.  Two sets whose coefficient reaches the threshold then share an n-gram
among the first few of each, their prefixes.  Sets with equal prefix and size
form a group; candidates are found between groups and within those of several sets.

What is asked for is which documents hang together, so pairs inside a large
group of near copies need not all be made.  A first round verifies one likely
partner for each set.  The second, exact round makes the remaining candidates:
only those between sets that the first round left in different components.  Near
copies share most prefixes, so sets compared with the same partner are matched by
what sets them apart from it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, Window as W

from .components import connected_components
from .scratch import quoted, stored

CACHED_WORDS = 100_000
COUNTED_AT_ONCE = 1 << 20
FREQUENT = 1 << 18
FILTER_BITS = 24

_M = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in range(64)]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str | None, width: int, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words, A-Z lower-cased; of the whole text if it has fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(width, len(h))
    n = len(h) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out += h[k:k + n] * _M[k + 1]
    out ^= out >> np.uint64(32)
    out *= _M[1]
    out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def _frequent(width: int):
    def run(batches):
        hashes, sets, size = _WordHashes(), [], 0

        def recurring():
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[n > 1]), pa.array(n[n > 1], pa.int64())], ["token", "n"])

        for batch in batches:
            for text in batch.column("text"):
                sets.append(shingles(text.as_py(), width, hashes))
                size += len(sets[-1])
                if size >= COUNTED_AT_ONCE:
                    yield recurring()
                    sets, size = [], 0
        if sets:
            yield recurring()
    return run


def frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Up to 2^18 shingles that recur most, least frequent first.

    They go last in the global order.  Any order gives right results, so it
    does no harm that shingles are not counted where one task sees them once.
    """
    counts = texts.select("text").mapInArrow(_frequent(width), "token bigint, n bigint")
    top = (counts.groupBy("token").agg(F.sum("n").alias("n")).where("n > 3")
           .orderBy(F.desc("n"), "token").limit(FREQUENT).select("token").toArrow())
    return top.column("token").to_numpy()[::-1].copy()


def _prefixes(width: int, percent: int, frequent):
    def run(batches):
        hashes, last = _WordHashes(), frequent.value
        order = np.argsort(last)
        ordered = last[order]
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                tokens = shingles(text, width, hashes)
                n = len(tokens)
                if n == 0:
                    rows.append((0, None, None, 0, []))
                    continue
                at = np.searchsorted(ordered, tokens)
                at[at == len(ordered)] = 0
                common = ordered[at] == tokens if len(ordered) else np.zeros(n, bool)
                size = n - (percent * n + 99) // 100 + 1
                prefix = tokens[~common][:size]
                if len(prefix) < size:
                    prefix = np.concatenate([prefix, last[np.sort(order[at[common]])][:size - len(prefix)]])
                group = xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=n) - (1 << 63)
                rows.append((n, group, xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63), n - int(common.sum()),
                             prefix))
            n, group, same, rare, prefix = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(group, pa.int64()), pa.array(same, pa.int64()),
                 pa.array(rare, pa.int64()), pa.array(prefix, pa.list_(pa.int64()))],
                ["id", "n", "grp", "same", "rare", "prefix"])
    return run


def _compared(texts: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The ``pairs`` (a, b) of ids with their whole shingle sets: tokens_a, tokens_b and the number ``common`` to both.

    A bit array of fixed size holds the ids that occur, so that only their
    shingles are shuffled; other ids that share a bit drop out in the join.
    """
    pairs = stored(pairs.select("a", "b").distinct(), "pairs")
    ends = pairs.select(F.col("a").alias("id"), "a", "b").unionByName(pairs.select(F.col("b").alias("id"), "a", "b"))
    bit = F.pmod(F.xxhash64("id"), F.lit(1 << FILTER_BITS)).cast("int")
    words = (ends.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1, bit & 7)")).alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    wanted = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        hashes, bits = _WordHashes(), wanted.value
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            at = pa.array(np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1))
            sets = [shingles(t, width, hashes) for t in batch.column("text").take(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "tokens"])

    sets = texts.where("id is not null").select("id", "text", bit.alias("bit")).mapInArrow(run, "id bigint, tokens array<bigint>")
    both = (sets.join(ends, "id").groupBy("a", "b")
            .agg(F.min_by("tokens", "id").alias("x"), F.max_by("tokens", "id").alias("y")))
    return both.select("a", "b", F.when(F.col("a") < F.col("b"), F.col("x")).otherwise(F.col("y")).alias("tokens_a"),
                       F.when(F.col("a") < F.col("b"), F.col("y")).otherwise(F.col("x")).alias("tokens_b"),
                       F.size(F.array_intersect("x", "y")).alias("common"))


def _reaches(percent: int, n_a, n_b, common):
    """Whether the Jaccard coefficient of two sets is at least ``percent`` hundredths."""
    return 100 * common >= percent * (n_a + n_b - common)


def _pairs_around_centres(spokes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) of sets that were compared with the same centre and do not both link with it.

    ``spokes`` holds node, cluster (the centre), n and n_c (sizes of both sets),
    linked, and diff, the shingles that only one of the two sets has.  The sets
    x and y differ in as many shingles as their diffs do.  That bounds from
    below how many shingles the diffs of a linked pair share, and as edits are
    mostly a text's own, few other pairs share any.  The first bound holds for
    x when y does not link with the centre; the second for such a y when x does.
    """
    mixed = spokes.where("not linked").select("cluster").distinct()
    parts = spokes.join(mixed, "cluster", "left_semi").select(
        "cluster", "node", "n", "n_c", "linked", F.size("diff").alias("d"), F.explode("diff").alias("token"))
    often = parts.groupBy("cluster", "token").agg(F.count("*").alias("held")).where("held > 1")
    place = F.row_number().over(W.partitionBy("cluster", "node").orderBy(F.desc("held"), "token"))
    t, rest = 100 + percent, 100 - percent
    kept = stored(parts.join(often, ["cluster", "token"]).withColumn("place", place).select(
        "cluster", "token", "node", "linked",
        (2 * t * F.col("place") > t * F.col("d") + rest * (F.col("n_c") - F.col("n"))).alias("first"),
        (~F.col("linked") & (2 * t * F.col("place") >= t * F.col("d") - rest * (F.col("n_c") + F.col("n")) + 2 * percent))
        .alias("second")).where("first or second"), "differences")
    x = kept.where("first").select("cluster", "token", F.col("node").alias("a"), "linked")
    y = kept.where("not linked").select("cluster", "token", F.col("node").alias("b"), "first", "second")
    return x.join(y, ["cluster", "token"]).where(
        (F.col("linked") & F.col("second")) | (~F.col("linked") & F.col("first") & (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                          percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, n_shingles and component_id.

    Two documents are linked when the shared part of their sets of distinct
    ``width``-word shingles is at least ``percent`` hundredths of the union; a
    text with fewer words is one shingle.  component_id is the smallest id that
    links lead to.  A null, empty or blank text has no shingles and no links,
    and neither has a row with a null id.  Rows that share an id are taken as
    one node; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts, width))
    rows = stored(texts.mapInArrow(_prefixes(width, percent, frequent),
                                   "id bigint, n bigint, grp bigint, same bigint, rare bigint, prefix array<bigint>"), "prefixes")

    # Documents with equal sets are one node, named by the smallest id.
    nodes = stored(rows.where("n > 0 and id is not null").groupBy("same", "grp", "n").agg(F.min("id").alias("node")),
                   "nodes")
    groups = (rows.where("n > 0 and id is not null").groupBy("grp", "n")
              .agg(F.first("prefix").alias("prefix"), F.min("rare").alias("rare"),
                   (F.min("same") < F.max("same")).alias("several"))
              .select("grp", "rare", "several", F.explode("prefix").alias("token")))
    # Of many near copies, the one with the fewest shingles of its own is the likeliest to be close to all others.
    # A group of several sets keeps the shingles that no other group has: its own members may have to meet by them.
    by_token = W.partitionBy("token").orderBy("rare", "grp")
    shared = stored(groups.select("token", "grp", "several", F.first("grp").over(by_token).alias("centre"),
                                  F.lead("grp").over(by_token).alias("next"))
                    .where("several or grp <> centre or next is not null").select("token", "grp", "centre"), "shared-shingles")

    # First round: compare each node with the first node of its group's likeliest partner, or else of its own group.
    leaders = stored(nodes.groupBy("grp").agg(F.min("node").alias("leader"), F.first("n").alias("n")), "leaders")
    partner = (shared.where("grp <> centre").groupBy("grp", "centre").agg(F.count("*").alias("common"))
               .groupBy("grp").agg(F.max_by("centre", "common").alias("centre"), F.max("common").alias("common")))
    centre = leaders.select(F.col("grp").alias("centre"), F.col("leader").alias("b"), F.col("n").alias("n_b"))
    between = (partner.join(leaders, "grp").join(centre, "centre")
               .where((100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
                      & (100 * F.col("common") >= (100 - percent) * F.col("n") / 4)).select("grp", "b"))
    tried = (nodes.join(leaders.select("grp", "leader"), "grp").join(between, "grp", "left")
             .select(F.col("node").alias("a"), F.coalesce("b", "leader").alias("b")).where("a <> b"))
    n_a, n_b, common = F.size("tokens_a"), F.size("tokens_b"), F.col("common")
    # Two sets that link with the same third one have a coefficient of at least 2 * percent - 100 hundredths.
    spokes = stored(_compared(texts, tried, width).where(_reaches(2 * percent - 100, n_a, n_b, common)).select(
        F.col("a").alias("node"), F.col("b").alias("cluster"), n_a.alias("n"), n_b.alias("n_c"),
        _reaches(percent, n_a, n_b, common).alias("linked"),
        F.concat(F.array_except("tokens_a", "tokens_b"), F.array_except("tokens_b", "tokens_a")).alias("diff")), "spokes")
    found = connected_components(spokes.where("linked").select(F.col("node").alias("a"), F.col("cluster").alias("b")))

    # Second round: pairs of nodes in different components, either around the same centre or with a prefix shingle in common.
    around = spokes.groupBy("node").agg(F.min("cluster").alias("cluster"))
    placed = stored(nodes.join(found, "node", "left").join(around, "node", "left").select(
        "grp", "n", "node", F.coalesce("component", "node").alias("component"),
        F.coalesce("cluster", "node").alias("cluster")), "placed")
    part = ["grp", "component", "cluster", "n"]
    spread = stored(shared.select("token", "grp").join(placed.select(part).distinct(), "grp"), "spread")
    usual = (spread.groupBy("token", "component", "cluster").agg(F.count("*").alias("k")).groupBy("token")
             .agg(F.max_by(F.struct("component", "cluster"), F.struct("k", "component", "cluster")).alias("usual"),
                  (F.min("component") < F.max("component")).alias("parts"), (F.min("cluster") < F.max("cluster")).alias("centres"))
             .where("parts and centres").select("token", "usual"))
    mixed = stored(spread.join(usual, "token").select(
        "token", *part, F.count("*").over(W.partitionBy(part)).alias("held"),
        (F.col("component") == F.col("usual.component")).alias("in_usual"),
        (F.col("cluster") == F.col("usual.cluster")).alias("at_usual")), "mixed-shingles")
    # A pair differs in both component and cluster.  So one side is outside the usual ones of the shingle in both
    # respects, or one is outside in the first and the other in the second: only such sides meet in a lane.
    outer = "not in_usual and not at_usual"
    side = lambda s: [F.col(c).alias(f"{c}_{s}") for c in [*part, "held"]]
    lanes = F.when(F.col("at_usual"), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))
    x = mixed.where("not in_usual").select("token", F.explode(lanes).alias("lane"), *side("a"))
    y = mixed.select("token", F.expr("in_usual and not at_usual").alias("lane"), F.expr(outer).alias("outer_b"), *side("b"))
    # Shared shingles beyond the prefixes lie in the rest of one set.
    rest = F.greatest("n_a", "n_b") * percent / 100
    reach = lambda common: (100 + percent) * (common + rest) >= percent * (F.col("n_a") + F.col("n_b"))
    close = x.join(y, ["token", "lane"]).where(
        (F.col("component_a") != F.col("component_b")) & (F.col("cluster_a") != F.col("cluster_b"))
        & (~F.col("outer_b") | (F.col("component_a") < F.col("component_b")))
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & reach(F.least("held_a", "held_b")))
    turned = F.col("component_a") > F.col("component_b")
    ends = [F.when(turned, F.col(f"{c}_{t}")).otherwise(F.col(f"{c}_{s}")).alias(f"{c}_{s}")
            for s, t in ("ab", "ba") for c in part]
    pairs = (close.select(*ends).groupBy(*(f"{c}_{s}" for s in "ab" for c in part))
             .agg(F.count("*").alias("common")).where(reach(F.col("common"))))
    member = lambda s: placed.select(*(F.col(c).alias(f"{c}_{s}") for c in part), F.col("node").alias(s))
    pairs = (pairs.join(member("a"), [f"{c}_a" for c in part]).join(member("b"), [f"{c}_b" for c in part]).select("a", "b")
             .unionByName(_pairs_around_centres(spokes, percent)))
    more = _compared(texts, pairs, width).where(_reaches(percent, n_a, n_b, common)).select("a", "b")
    joined = placed.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = connected_components(joined.unionByName(more))
    member_of = placed.select("node", F.col("grp"), "n").join(nodes.select("node", "same"), "node")
    named = stored(member_of.join(final, "node", "left").select(
        "same", F.coalesce("component", "node").alias("component")), "components")
    return rows.join(named, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their group, with all their columns."""
    gone = near_duplicate_groups(docs, id_col, text_col).where(f"`{id_col}` <> component_id").select(id_col)
    return docs.join(gone, id_col, "left_anti").select(*map(quoted, docs.columns))
