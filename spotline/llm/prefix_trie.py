"""Beginnings that conversations share, as a trie of their turns.

A cache of prompts has to read a shared beginning only once; the trie tells
how many conversations share each beginning and how many words that saves.

Conversations are sorted by their turns, and each shard, a stretch of that
order, is written as balanced parentheses: one pair per node, its subtree
between them.  Finding the closing one delimits the subtree, counting opening
ones gives its place in arrays of running totals, and differences of those
totals are the results.  Only the first and the last conversation of a shard
can share nodes with other shards.  The nodes on these two paths, the shard's
spines, are merged at the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .scratch import stored

#: Bytes that stand for a turn in a path.
KEY = 16
#: Nodes of a shard, at which the next conversation begins another.
SHARD_NODES = 500_000
#: Conversation ids that are listed in one row.
LISTED_IDS = 1 << 16
BLOCK = 64
NOTHING = hashlib.sha256().hexdigest()

COLUMNS = {"key": "binary", "parent_key": "binary", "conv_id": "bigint", "depth": "bigint", "parent_conv_id": "bigint",
           "n_convs": "bigint", "n_children": "bigint", "n_leaves": "bigint", "words_read": "bigint",
           "words_once": "bigint", "words": "bigint", "ends_sha256": "string"}


class Parentheses:
    """Balanced parentheses with the least excess of each block, and of pairs of blocks above that."""

    def __init__(self, steps: np.ndarray):
        """``steps`` holds 1 for an opening and -1 for a closing parenthesis."""
        self.excess = np.cumsum(steps, dtype=np.int64)
        self.opened = np.cumsum(steps > 0)
        n_blocks = -(-len(steps) // BLOCK)
        self.width = 1 << max(n_blocks - 1, 0).bit_length()
        high = len(steps) + 1
        self.blocks = np.full((n_blocks, BLOCK), high)
        self.blocks.ravel()[:len(steps)] = self.excess
        self.least = np.full(2 * self.width, high)
        self.least[self.width:self.width + n_blocks] = self.blocks.min(1)
        size = self.width // 2
        while size:
            self.least[size:2 * size] = self.least[2 * size:4 * size].reshape(-1, 2).min(1)
            size //= 2

    def _in_block(self, start: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """First place from ``start`` to the end of its block with at most the wanted excess, else -1."""
        hit = ((self.blocks[start // BLOCK] <= wanted[:, None]) & (np.arange(BLOCK) >= (start % BLOCK)[:, None]))
        return np.where(hit.any(1), start // BLOCK * BLOCK + hit.argmax(1), -1)

    def find_close(self, opening: np.ndarray) -> np.ndarray:
        """The places of the parentheses that close those at ``opening``."""
        out = [self._find_close(part) for part in np.array_split(opening, len(opening) // 10_000 + 1)]
        return np.concatenate(out)

    def _find_close(self, opening: np.ndarray) -> np.ndarray:
        wanted = self.excess[opening] - 1
        place = self._in_block(opening + 1, wanted)
        far = np.flatnonzero(place < 0)
        wanted, node = wanted[far], self.width + (opening[far] + 1) // BLOCK
        while True:  # up, until the blocks next to the right hold the place
            beside = (node % 2 == 0) & (self.least[node | 1] <= wanted)
            if beside.all():
                break
            node = np.where(beside, node, node // 2)
        node += 1
        while (inner := node < self.width).any():  # and down to the first of them that does
            left = 2 * node[inner]
            node[inner] = left + (self.least[left] > wanted[inner])
        place[far] = self._in_block((node - self.width) * BLOCK, wanted)
        return place


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    n = 0
    while a[n:n + KEY] == b[n:n + KEY] and n < len(a):
        n += KEY
    return n // KEY


def spine_keys(path: bytes) -> list[bytes]:
    """A name for each beginning of a path, the empty one first."""
    out = [b""]
    for at in range(0, len(path), KEY):
        out.append(hashlib.sha256(out[-1] + path[at:at + KEY]).digest()[:KEY])
    return out


class Shard:
    """Nodes of a stretch of sorted conversations, in the order in which they open."""

    def __init__(self):
        self.steps, self.words, self.parents = [np.ones(1, np.int8)], [0], [-1]
        self.ends, self.first, self.lists = {}, {}, {}
        self.open_nodes, self.path, self.first_path = [0], None, None

    def add(self, path: bytes, words: list[int], n: int, first: int, ids: str) -> None:
        """Take a conversation path with its number of members, the least of them, and their list.

        The list goes on when the same path comes again.
        """
        if path != self.path:
            common = shared_turns(self.path or b"", path)
            closed, opened = len(self.open_nodes) - 1 - common, len(path) // KEY - common
            self.steps.append(np.repeat(np.array([-1, 1], np.int8), [closed, opened]))
            del self.open_nodes[common + 1:]
            for w in words[common:]:
                self.parents.append(self.open_nodes[-1])
                self.open_nodes.append(len(self.words))
                self.words.append(w)
            self.path = path
            self.first_path = path if self.first_path is None else self.first_path
        node = self.open_nodes[-1]
        self.ends[node] = self.ends.get(node, 0) + n
        self.first[node] = min(first, self.first.get(node, first))
        if node in self.lists:
            ids = "," + ids
        self.lists.setdefault(node, hashlib.sha256()).update(ids.encode())

    def nodes(self) -> pa.RecordBatch:
        """One row per node; those on a spine hold only what other shards cannot hold as well."""
        n = len(self.words)
        tree = Parentheses(np.concatenate([*self.steps, np.full(len(self.open_nodes), -1, np.int8)]))
        opening = np.flatnonzero(np.diff(tree.opened, prepend=0))
        end = tree.opened[tree.find_close(opening)]  # nodes open so far, so the subtree is [node, end)

        def below(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            return total[end] - total[:-1]

        keys: list[bytes | None] = [None] * n
        for node, key in enumerate(spine_keys(self.first_path)):
            keys[node] = key
        for node, key in zip(self.open_nodes, spine_keys(self.path)):
            keys[node] = key
        spine = np.array([k is not None for k in keys])
        words, parents = np.array(self.words, np.int64), np.array(self.parents)
        members = np.zeros(n, np.int64)
        members[list(self.ends)] = list(self.ends.values())
        n_convs = below(members)
        least = [self.first.get(v, 1 << 63) for v in range(n)]
        for v in range(n - 1, 0, -1):
            if least[v] < least[self.parents[v]]:
                least[self.parents[v]] = least[v]
        children = np.bincount(parents[1:][~spine[1:]], minlength=n)
        depth = tree.excess[opening] - 1
        parent_keys = [keys[p] if p >= 0 else None for p in self.parents]
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.binary()), pa.array(parent_keys, pa.binary()), pa.array(least, pa.int64()), pa.array(depth),
            pa.array([None if p < 0 or k is not None else least[p] for p, k in zip(self.parents, parent_keys)], pa.int64()),
            pa.array(n_convs), pa.array(children), pa.array(below((end - np.arange(n) == 1) & ~spine)),
            pa.array(below(n_convs * words)), pa.array(below(words * ~spine)), pa.array(words),
            pa.array([self.lists[v].hexdigest() if v in self.lists else None for v in range(n)], pa.string()),
        ], list(COLUMNS))


def _shards(batches):
    shard = Shard()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "n", "first", "ids"))):
            if len(shard.words) >= SHARD_NODES and shard.path not in (None, row[0]):
                yield shard.nodes()
                shard = Shard()
            shard.add(*row)
    if shard.path is not None:
        yield shard.nodes()


def _finished_spines(batches):
    """Complete the merged nodes of all spines, the deepest first: each adds itself to its parent."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    parent = pc.fill_null(pc.index_in(table["parent_key"], table["key"].combine_chunks()), -1).to_numpy()
    depth, words = table["depth"].to_numpy(), table["words"].to_numpy().copy()
    children, leaves = table["n_children"].to_numpy().copy(), np.zeros(len(table), np.int64)
    order = np.argsort(-depth, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        leaves[nodes] += children[nodes] == 0
        if depth[nodes[0]]:
            np.add.at(children, parent[nodes], 1)
            np.add.at(leaves, parent[nodes], leaves[nodes])
            np.add.at(words, parent[nodes], words[nodes])
    above = table["conv_id"].combine_chunks().take(pa.array(parent, mask=parent < 0))
    done = {"parent_conv_id": above, "n_children": pa.array(children),
            "n_leaves": pa.array(leaves + table["n_leaves"].to_numpy()),
            "words_once": pa.array(words + table["words_once"].to_numpy())}
    yield from pa.table({c: done.get(c, table[c]) for c in COLUMNS}).to_batches()


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, words): each conversation's turns as one binary value, and their numbers of words.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by ``turn``, null first, and where it is equal by a digest
    of role and text, null counting as empty.  Texts become 16 bytes before any
    shuffle.  One conversation has to fit in a task, as some 30 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    listed = (turns.select("conv_id", F.struct("turn", F.unhex(key).alias("key"), words.alias("words")).alias("t"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")))
    return listed.select("conv_id", F.unhex(F.array_join(F.transform("t", lambda t: F.hex(t["key"])), "")).alias("path"),
                         F.transform("t", lambda t: t["words"]).alias("words"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths``, the empty one included.

    Columns: conv_id, the least conversation that begins so; depth, its number
    of turns; parent_conv_id, the conv_id of the beginning one turn shorter;
    n_convs; n_children and n_leaves, the longer beginnings next to it and those
    that nothing continues; saved_tokens, the words that need not be read again
    if every beginning from here on is read once; ends_sha256, the digest of the
    ids, in order, of the conversations that end here.  Conversations without
    turns count for the empty beginning; without conversations there are no rows.

    Equal conversations are one row before they are dealt out, and shards may
    cut through a shared beginning, so neither makes a task larger.
    """
    listed = (paths.groupBy("path", F.floor(F.col("conv_id") / LISTED_IDS).alias("part"))
              .agg(F.any_value("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("first"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    listed = stored(listed, "distinct-conversations")
    in_order = listed.repartitionByRange("path").sortWithinPartitions("path", "part")
    schema = ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
    nodes = stored(in_order.mapInArrow(_shards, schema), "trie-nodes")

    sums = ("n_convs", "n_children", "n_leaves", "words_read", "words_once")
    merged = (nodes.where("key is not null").groupBy("key")
              .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums),
                   *(F.max(c).alias(c) for c in ("parent_key", "depth", "parent_conv_id", "words", "ends_sha256"))))
    # Two paths for half a million nodes: few enough for one task.
    spines = stored(merged.select(*COLUMNS).repartition(1).mapInArrow(_finished_spines, schema), "trie-spines")
    inner = nodes.where("key is null")
    below_spine = (inner.where("parent_key is not null").drop("parent_conv_id")
                   .join(spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"))
    rows = spines.unionByName(inner.where("parent_key is null")).unionByName(below_spine)
    return rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                       (F.col("words_read") - F.col("words_once")).alias("saved_tokens"),
                       F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
