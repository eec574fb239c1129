"""Mixing of sources to target weights over a tree of columns, such as domain, language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F, Window as W

from .scratch import stored

LEVELS = ("domain", "lang", "source")
BUCKET_ROWS = 2000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("bigint")


def text_domain(text: Column) -> Column:
    """``table`` for a text with cells between bars, else ``prose``."""
    return F.when(F.instr(text, " | ") > 0, "table").otherwise("prose")


def leaf_budgets(leaves: DataFrame, levels: tuple[str, ...], budget: float, weights: dict[str, float],
                 temperature: float, epochs: float) -> DataFrame:
    """Add ``budget`` to each leaf of the tree: its share of the total, at most ``epochs`` times its tokens.

    A node's weight is ``weights[path]``, with the path's names joined by ``/``,
    or else its tokens to the power ``temperature``.  Siblings share their
    parent's budget by weight.  What a node can't use goes to its siblings; as
    no node gets more than its subtree can use, only what all siblings leave
    over has gone to the ancestors' siblings.
    """
    named = leaves.withColumn("_cap", F.col("tokens") * float(epochs))
    given = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]) if weights else None
    above = F.lit(float(budget))
    for depth in range(1, len(levels) + 1):
        node, parent = list(levels[:depth]), list(levels[:depth - 1])
        path = F.concat_ws("/", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in node))
        size = F.pow(F.sum("tokens").cast("double"), F.lit(temperature))
        own = (named.groupBy(*node).agg(F.sum("_cap").alias("_room"), size.alias("_size"),
                                        *([F.first("_above").alias("_above")] if depth > 1 else []))
               .withColumn("_w", F.coalesce(F.try_element_at(given, path), "_size") if weights else F.col("_size")))
        own = own.where("_w > 0 and _room > 0")
        up = F.col("_above") if depth > 1 else above
        # Filling in the order of room for weight: the level is where the budget runs out.
        order = W.partitionBy(*parent).orderBy(F.col("_room") / F.col("_w"), *node)
        before = F.coalesce(F.sum("_room").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
        ahead = F.sum("_w").over(order.rowsBetween(W.currentRow, W.unboundedFollowing))
        own = own.withColumn("_level", (up - before) / ahead)
        own = own.withColumn("_level", F.max("_level").over(W.partitionBy(*parent)))
        own = own.withColumn("_share", F.least(F.col("_room"), F.greatest(F.lit(0.0), F.col("_level") * F.col("_w"))))
        side = own.select(*(F.col(c).alias(f"_{c}") for c in node), F.col("_share").alias("_above"))
        on = None
        for c in node:
            on = F.col(c).eqNullSafe(F.col(f"_{c}")) if on is None else on & F.col(c).eqNullSafe(F.col(f"_{c}"))
        named = named.drop("_above").join(side, on, "left").drop(*(f"_{c}" for c in node))
    return named.select(*leaves.columns, F.coalesce("_above", F.lit(0.0)).alias("budget"))


def mix_sources(docs: DataFrame, levels: tuple[str, ...] = LEVELS, weights: dict[str, float] | None = None,
                share: float = 0.8, temperature: float = 0.5, epochs: int = 4, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` chosen for a mixture, with epoch (from 0) and n_tokens, once for each epoch that uses them.

    ``docs`` holds the columns ``levels``, from the root of the tree down; null
    is a name like any other.  The mixture has about ``share`` times all tokens
    (words).  See :func:`leaf_budgets` for the weights.  A leaf whose budget is
    more than its tokens is used whole several times, ``epochs`` at most.  The
    rest of a budget is the beginning of the leaf in an order drawn from
    ``seed``.  Near its end, rows that are too long for what is left are passed
    over, so a leaf misses its budget by less than a usual row.  Rows with equal
    id and text are taken or left together; rows without words stay with epoch 0.

    Rows are never sorted by leaf.  Tokens are summed for slices of the drawn
    order first, and only the slice in which a budget ends is looked at by row.
    """
    new = ("epoch", "n_tokens", "_place", "_slice", "_full", "_start", "_taken")
    rows = docs.drop(*new).withColumn("n_tokens", word_count(F.col(text_col)))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 1)
    light = stored(rows.select(*levels, "n_tokens", place.alias("_place")), "token-counts")
    n = light.count()
    slices = 1 << max(0, math.ceil(math.log2(max(n, 1) / BUCKET_ROWS)))
    cut = F.shiftrightunsigned("_place", 63 - int(math.log2(slices)))
    sums = stored(light.where("n_tokens > 0").groupBy(*levels, cut.alias("_slice"))
                  .agg(F.sum("n_tokens").alias("tokens")), "slice-tokens")
    leaves = sums.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    leaves = stored(leaf_budgets(stored(leaves, "leaves"), levels, share * total, weights or {}, temperature, epochs)
                    .select(*levels, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("_full"),
                            (F.col("budget") % F.col("tokens")).alias("_rest")), "leaf-budgets")

    def on_leaf(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        named = right.select(*(F.col(c).alias(f"_on_{c}") for c in levels), *(c for c in right.columns if c not in levels))
        on = F.col(levels[0]).eqNullSafe(F.col(f"_on_{levels[0]}"))
        for c in levels[1:]:
            on = on & F.col(c).eqNullSafe(F.col(f"_on_{c}"))
        return left.join(named, on, how).drop(*(f"_on_{c}" for c in levels))

    so_far = W.partitionBy(*levels).orderBy("_slice").rowsBetween(W.unboundedPreceding, W.currentRow)
    last = (on_leaf(sums, leaves).withColumn("_before", F.sum("tokens").over(so_far) - F.col("tokens"))
            .where("_before <= _rest and _rest < _before + tokens")
            .select(*levels, F.col("_slice").alias("_last"), "_before", "_rest"))
    # The last slice in drawn order, row by row: each is taken if it fits into what is left then.
    row = F.struct("_place", "tokens")
    ahead = (on_leaf(light.where("n_tokens > 0"), last).where(cut == F.col("_last"))
             .groupBy(*levels, "_place").agg(F.sum("n_tokens").alias("tokens"), F.first("_last").alias("_last"),
                                             F.first(F.col("_rest") - F.col("_before")).alias("_left"))
             .groupBy(*levels).agg(F.sort_array(F.collect_list(row)).alias("_rows"), F.first("_last").alias("_last"),
                                   F.first("_left").cast("double").alias("_left")))
    nothing = F.struct(F.col("_left").alias("left"), F.array().cast("array<bigint>").alias("taken"))
    taken = F.aggregate("_rows", nothing, lambda at, r: F.when(
        r["tokens"] <= at["left"],
        F.struct((at["left"] - r["tokens"]).alias("left"), F.concat(at["taken"], F.array(r["_place"])).alias("taken"))
    ).otherwise(at))
    start = F.shiftleft("_last", 63 - int(math.log2(slices)))
    ends = on_leaf(leaves.select(*levels, "_full"),
                   ahead.select(*levels, start.alias("_start"), taken["taken"].alias("_taken")), "left")
    chosen = on_leaf(rows.withColumn("_place", place), stored(ends, "leaf-ends"), "left")
    # Places before the last slice need no look at the list.
    more = F.when(F.col("_place") < F.col("_start"), 1).when(cut == F.shiftrightunsigned("_start", 63 - int(math.log2(slices))),
                                                             F.array_contains("_taken", F.col("_place")).cast("int"))
    times = F.coalesce("_full", F.lit(0)) + F.coalesce(more, F.lit(0))
    times = F.when(F.col("n_tokens") == 0, 1).otherwise(times)
    return (chosen.withColumn("epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))))
            .drop("_place", "_full", "_start", "_taken"))
