"""Nearest neighbours by inner product with a vantage-point tree per shard.

Vectors get one more component that gives all of them the same length.  The
largest inner product with a query is then the smallest Euclidean distance, for
which the triangle inequality holds.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, Window as W

LEAF = 128
SHARD_ROWS = 4096


class VantageTree:
    """Vantage-point tree over the rows of ``points``, searched for many queries at once."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        centre = rows[0]
        far = np.sqrt(((self.points[rows] - self.points[centre]) ** 2).sum(1))
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        inner, outer = rows[order[:half]], rows[order[half:]]
        return centre, far[order[half - 1]], far[order[half]], self._build(inner), self._build(outer)

    def search(self, queries: np.ndarray, k: int, relax: float) -> np.ndarray:
        """Rows of the ``k`` nearest points of each query, or -1; of equally near ones the first.

        All points have the same length, so that the nearest has the largest inner product.

        A part of the tree is passed over when the triangle inequality, with
        the distance to the k-th best divided by ``relax``, rules it out.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)
        norms, lengths = (self.points ** 2).sum(1), (queries ** 2).sum(1)
        rounding = 1e-12 * (lengths + norms.max(initial=0))

        def first_of_ties(i, d, rows):
            near = np.flatnonzero(d)
            scores = np.array([self.points[r] @ queries[i] for r in rows[near]])
            return near[np.lexsort((rows[near], -scores))[:k]]

        def visit(node, q):
            if not len(q):
                return
            if isinstance(node, np.ndarray):
                d = lengths[q, None] + norms[node] - 2 * queries[q] @ self.points[node].T
                d = np.hstack([best[q], np.maximum(d, 0)])
                rows = np.hstack([found[q], np.broadcast_to(node, (len(q), len(node)))])
                top = np.argpartition(d, k - 1, axis=1)[:, :k]
                last = np.take_along_axis(d, top[:, -1:], 1)
                near = (d <= last + rounding[q, None]) & np.isfinite(d)
                for i in np.flatnonzero(near.sum(1) > k):
                    top[i] = first_of_ties(q[i], near[i], rows[i])
                best[q], found[q] = np.take_along_axis(d, top, 1), np.take_along_axis(rows, top, 1)
                return
            centre, in_to, out_from, inner, outer = node
            d = np.sqrt(((queries[q] - self.points[centre]) ** 2).sum(1))
            near = d <= (in_to + out_from) / 2
            visit(inner, q[near])
            visit(outer, q[~near])
            reach = np.sqrt(best[q].max(1)) / relax
            visit(outer, q[near & (out_from - d <= reach)])
            visit(inner, q[~near & (d - in_to <= reach)])

        visit(self.root, np.arange(len(queries)))
        return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.15,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    ``queries`` has the same columns; a vector with the query's id is no
    candidate.  Vectors that are null, zero, of another length than most or
    hold null or non-finite components take no part.  ``relax`` of 1 makes the
    search exact, larger values prune more.  Scores are inner products of the
    original vectors in double precision; ties go to the smaller id.  Tables
    without vectors give no rows.

    Each shard of some thousand vectors is one task, which builds its tree and
    then streams all queries past it.
    """
    def clean(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col(id_col).cast("bigint").alias("id"), v.alias("v"))
                .where(F.col("id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)))

    points, asked = clean(vectors), clean(queries)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sizes = points.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    size, n, longest = usual or (0, 0, 0.0)
    shards = max(1, math.ceil(n / SHARD_ROWS))
    points = points.where(F.size("v") == size).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = asked.where(F.size("v") == size).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    rows = points.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))

    def matrix(column) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), size)

    def run(batches):
        ids, parts, tree = [], [], None
        for batch in batches:
            is_query = batch.column("asked").to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(is_query, True))
            own = batch.slice(0, cut)
            if cut:
                ids.append(own.column("id").to_numpy())
                parts.append(matrix(own.column("v")))
            own = batch.slice(cut)
            if not own.num_rows or not parts:
                continue
            if tree is None:
                all_ids, plain = np.concatenate(ids), np.concatenate(parts)
                order = np.argsort(all_ids, kind="stable")
                all_ids, plain = all_ids[order], plain[order]
                # Equal vectors are one point, which stands at its smallest id.
                holders = {}
                for row, v in enumerate(plain + 0.0):
                    holders.setdefault(v.tobytes(), []).append(row)
                held = [all_ids[rows].tolist() for rows in holders.values()]
                plain = plain[[rows[0] for rows in holders.values()]]
                extra = np.sqrt(np.maximum(longest ** 2 - (plain ** 2).sum(1), 0))
                tree = VantageTree(np.hstack([plain, extra[:, None]]))
            query_ids, q = own.column("id").to_numpy(), matrix(own.column("v"))
            # One point more, as the query's own vector may be among them.
            found = tree.search(np.hstack([q, np.zeros((len(q), 1))]), k + 1, relax)
            hits = []
            for own_id, rows, v in zip(query_ids.tolist(), found, q):
                near = [(-float(plain[r] @ v), i) for r in rows if r >= 0 for i in held[r][:k + 1] if i != own_id]
                hits.append([{"score": -s, "id": i} for s, i in sorted(near)[:k]])
            hit = pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(hits, hit)], ["query_id", "hits"])

    found = (rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("asked")
             .select("id", "v", "asked").mapInArrow(run, "query_id bigint, hits array<struct<score:double,id:bigint>>"))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.explode("hits").alias("hit"))
            .select("query_id", F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
