"""Byte-level BPE by dynamic programming over prefixes.

A byte string has one BPE encoding, and so has each of its prefixes.  The
encoding of a prefix is the encoding of a shorter prefix plus one last token,
and a token may follow another only when BPE leaves the two apart.  Storing the
last token of every prefix therefore stores all their encodings: appending
bytes only adds entries, and after an edit the entries before it stay valid.
"""

from __future__ import annotations

import base64
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from .scratch import with_computed

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Bytes that a Python worker spends on pieces it has encoded, and token pairs it remembers; twice as much while it
#: exchanges old ones for new ones.
PIECE_BYTES = 32 << 20
CACHED_PAIRS = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PrefixEncoder:
    """Exact BPE encoding of byte strings from ``ranks``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._begun = {token[:n] for token in ranks for n in range(len(token) + 1)}
        self.longest = max(map(len, ranks), default=1)
        self._apart: dict[int, bool] = {}  # by both tokens in one number
        self._apart_before: dict[int, bool] = {}
        self._halves: dict[int, tuple[int, int] | None] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte.

        (-1, -1) says that merging the token's bytes, the pair of lowest rank
        first, never makes it.
        """
        if token not in self._halves:
            raw, two = self.tokens[token], None
            parts = [raw[i:i + 1] for i in range(len(raw))]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
                if rank == 1 << 60:
                    two = -1, -1
                    break
                if len(parts) == 2:
                    two = self.ranks[parts[0]], self.ranks[parts[1]]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = two
        return self._halves[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens in a row gives these two.

        Undo the merges next to the border, the latest first.  Were the two
        parts that meet there at any time to merge before either of them is
        used up in its own token, the tokens would not come about.  Of equal
        ranks, the merge further left comes first.
        """
        tokens, get = self.tokens, self.ranks.get
        left_used = right_used = 1 << 60
        while True:
            rank = get(tokens[left] + tokens[right])
            if rank is not None and rank < left_used and rank <= right_used:
                return False
            a, b = self.halves(left), self.halves(right)
            if a and (not b or left > right):
                left_used, left = left, a[1]
            elif b:
                right_used, right = right, b[0]
            else:
                return True

    def _fits(self, pair: int) -> bool:
        """Whether the second token of ``pair`` may follow the first, or begin a string if that is -1."""
        ok = self._apart_before.get(pair)
        if ok is None:
            before, token = pair >> 32, pair & 0xFFFFFFFF
            ok = self.halves(token) != (-1, -1) and (before < 0 or self._stay_apart(before, token))
        if len(self._apart) >= CACHED_PAIRS:
            self._apart_before = dict(self._apart)
            self._apart.clear()
        self._apart[pair] = ok
        return ok

    def extend(self, raw: bytes, last: list[int]) -> list[int]:
        """Add to ``last``, the last tokens of the first prefixes of ``raw``, those of the other prefixes."""
        get, begun, apart = self.ranks.get, self._begun, self._apart.get
        first = max(0, len(last) + 1 - self.longest)
        for end in range(len(last) + 1, len(raw) + 1):
            while raw[first:end] not in begun:  # no token that reaches this far or further starts there
                first += 1
            for start in range(first, end):
                token = get(raw[start:end])
                if token is not None:
                    pair = (last[start - 1] if start else -1) << 32 | token
                    fits = apart(pair)
                    if fits or fits is None and self._fits(pair):
                        last.append(token)
                        break
        return last

    def edited(self, old: bytes, last: list[int], new: bytes) -> list[int]:
        """Last tokens of ``new``, reusing those of ``old`` for the beginning that both share."""
        same = 0
        while same < min(len(old), len(new)) and old[same] == new[same]:
            same += 1
        return self.extend(new, last[:same])

    def ids(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def encode(self, raw: bytes) -> list[int]:
        whole = self.ranks.get(raw)
        return [whole] if whole is not None else self.ids(self.extend(raw, []))


class _Pieces(dict):
    """Encodings, as packed 32-bit ids, of the pieces used last.

    When they are full they become the old ones; an old piece that is used
    again returns, the others go the next time.
    """

    def __init__(self, encoder: PrefixEncoder):
        super().__init__()
        self.encoder, self.old, self.size = encoder, {}, 0

    def __missing__(self, piece: str) -> bytes:
        out = self.old.get(piece)
        if out is None:
            out = np.array(self.encoder.encode(piece.encode()), np.int32).tobytes()
        self.size += getsizeof(piece) + getsizeof(out) + 100  # and its place in the table
        if self.size > PIECE_BYTES:
            self.old, self.size = dict(self), 0
            self.clear()
        self[piece] = out
        return out


def _unicode_space(pattern: str) -> str:
    """White space as the Unicode property, which leaves out the separators U+001C to U+001F."""
    return pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")


def encode_text(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "ids",
                pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace ``text_col`` by ``ids_col``, the token ids of the whole text; a null text counts as empty.

    Each match of ``pattern`` is encoded separately, without special tokens.
    A column named like ``ids_col`` is replaced.  The ranks, whose size is the
    vocabulary's, are read on the driver and sent to the tasks.  A Python worker
    keeps its encoder, whose caches are bounded, for its next tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(rank_file)})
    pattern = _unicode_space(pattern)

    def prepare():
        if "pieces" not in shared.value:
            shared.value["pieces"] = _Pieces(PrefixEncoder(shared.value["ranks"]))
        split, piece = regex.compile(pattern).findall, shared.value["pieces"].__getitem__

        def compute(texts):
            packed = [b"".join(map(piece, split(t.as_py() or ""))) for t in texts]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))]

        return compute

    return with_computed(docs, text_col, prepare, {ids_col: "array<int>"}, (text_col,))


def decode_ids(docs: DataFrame, rank_file: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``, the bytes that the token ids stand for; null ids give empty bytes."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def prepare():
        token = {rank: token for token, rank in ranks.value.items()}.__getitem__
        return lambda rows: [pa.array([b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                                       for ids in rows], pa.binary())]

    return with_computed(docs, ids_col, prepare, {out_col: "binary"})


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, in lower-case hex."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
