"""Toxicity by a classifier chain over word cues.

The categories are predicted one after the other.  Each is a logistic
regression on the cues of a text and the probabilities of the earlier
categories; in training these come from models that have not seen the row
(out-of-fold), as they will in use.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .scratch import quoted, stored, with_computed

WORD = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6, 7, 8)
FOLDS = 5
#: A batch of texts has a few hundred different cues for each of them.
TEXTS_AT_ONCE = 200


def cue_counts(text: str | None, known=None) -> Counter:
    """How often each word (with a closing mark) and each beginning of a word occurs in a text.

    ``known`` limits the cues to a set; it is consulted by first letters first.
    """
    out: Counter = Counter()
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        if known is None or word[:4] in known.openings:
            for cue in (word + "$", *(word[:k] for k in STEM_LENGTHS if len(word) >= k)):
                if known is None or cue in known.index:
                    out[cue] += n
    return out


class Cues:
    """The cues a model uses, with their positions."""

    def __init__(self, cues: list[str]):
        self.index = {c: i for i, c in enumerate(cues)}
        self.openings = {c.rstrip("$")[:4] for c in cues}

    def matrix(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.index)), np.float32)
        for i, text in enumerate(texts):
            for cue, n in cue_counts(text, self).items():
                out[i, self.index[cue]] = np.log1p(n)
        return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):  # largest eigenvalue, which bounds the curvature
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v) or 1
    rate = 4 * len(x) / max(float(v @ (x.T @ (x @ v))), 1e-9)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        new = ahead - rate * (x.T @ (_sigmoid(x @ ahead) - y) / len(x) + penalty * ahead)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


@dataclass
class Chain:
    """Fitted chain: one weight vector and one decision threshold per category."""

    categories: tuple[str, ...]
    cues: Cues
    weights: list[np.ndarray]
    thresholds: list[float]

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        x = self.cues.matrix(texts)
        for w in self.weights:
            x = np.hstack([x, _sigmoid(x @ w[:-1] + w[-1])[:, None].astype(np.float32)])
        return x[:, len(self.cues.index):]


def _threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The cut, midway between two predictions, with the best F1 on out-of-fold predictions."""
    order = np.argsort(-p)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + max(y.sum(), 1))
    at = int(np.argmax(f1))
    return float((p[order[at]] + p[order[min(at + 1, len(y) - 1)]]) / 2)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], id_col: str = "doc_id",
              text_col: str = "text", max_rows: int = 10_000, max_cues: int = 600) -> Chain:
    """Train a chain on labelled documents.

    ``labels`` holds ``id_col`` and one 0/1 column per category; rows with a
    null are left out.  At most ``max_rows`` labelled rows, taken by a hash of
    their id, and the ``max_cues`` cues that tell the categories apart best
    are used, which bounds what the driver holds.  Without labelled rows the
    chain gives every text probability 0.5 and rejects none.
    """
    spark = docs.sparkSession
    columns = [F.col(c).cast("int").alias(f"_y{k}") for k, c in enumerate(categories)]
    drawn = (labels.select(F.col(id_col).alias("_id"), *columns).dropna().dropDuplicates(["_id"])
             .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    drawn = spark.createDataFrame(drawn.toArrow())
    rows = stored(docs.select(quoted(id_col).alias("_id"), quoted(text_col).alias("_text"))
                  .join(F.broadcast(drawn), "_id"), "labelled-texts")
    ys = [f"_y{k}" for k in range(len(categories))]

    def counts(batches):
        for batch in batches:
            found = defaultdict(lambda: [0] * (len(ys) + 1))
            labels_of = list(zip(*(batch.column(y).to_pylist() for y in ys)))
            for text, y in zip(batch.column("_text").to_pylist(), labels_of):
                for cue in cue_counts(text):
                    n = found[cue]
                    n[0] += 1
                    for k, v in enumerate(y):
                        n[k + 1] += v
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()),
                 *(pa.array([n[k] for n in found.values()], pa.int64()) for k in range(len(ys) + 1))],
                ["cue", "n", *(f"n{y}" for y in ys)])

    schema = ", ".join(["cue string", "n bigint", *(f"`n{y}` bigint" for y in ys)])
    totals = rows.agg(F.count("*"), *(F.sum(y) for y in ys)).first()
    n_all, n_of = totals[0], [t or 0 for t in totals[1:]]
    if not n_all:
        return Chain(categories, Cues([]), [np.zeros(1 + k, np.float32) for k in range(len(ys))], [1.0] * len(ys))
    found = rows.mapInArrow(counts, schema).groupBy("cue").agg(
        *(F.sum(c).alias(c) for c in ("n", *(f"n{y}" for y in ys))))
    found = stored(found.where("n >= 3"), "cues", TEXTS_AT_ONCE)
    scores = []
    for y, total in zip(ys, n_of):  # chi-squared statistic of the cue and the category
        expected = F.col("n") * (total / n_all)
        scores.append((F.col(f"n{y}") - expected) ** 2 / (expected * (1 - F.col("n") / (n_all + 1.0)) + 1e-3))
    share = -(-max_cues // len(ys))
    best = [r["cue"] for s in scores for r in found.orderBy(s.desc(), "cue").limit(share).collect()]
    cues = Cues(sorted(set(best)))

    def features(batches):
        for batch in batches:
            x = cues.matrix(batch.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array([r.tobytes() for r in x], pa.binary()), *map(batch.column, ys)],
                ["_id", "x", *ys])

    id_type = drawn.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, x binary, " + ", ".join(f"{y} int" for y in ys)
    table = stored(rows.mapInArrow(features, schema), "cue-features", TEXTS_AT_ONCE).toArrow().sort_by("_id")
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.float32).reshape(table.num_rows, len(cues.index))
    fold = np.arange(len(x)) % FOLDS
    weights, thresholds = [], []
    for name in ys:
        y = table.column(name).to_numpy().astype(np.float32)
        held = np.full(len(x), y.mean(), np.float32)
        for k in range(FOLDS):
            if (fold != k).any():
                w = fit_logistic(x[fold != k], y[fold != k])
                held[fold == k] = _sigmoid(x[fold == k] @ w[:-1] + w[-1])
        weights.append(fit_logistic(x, y))
        thresholds.append(_threshold(held, y) if 0 < y.sum() < len(y) else 1.0)
        x = np.hstack([x, held[:, None]])
    return Chain(categories, cues, weights, thresholds)


def classify(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """Add to each row p_<category> and is_<category>, from its whole text; a null text counts as empty.

    Columns of these names are replaced.
    """
    ps = [f"p_{c}" for c in chain.categories]

    def compute(texts):
        out = np.empty((len(texts), len(ps)))
        for at in range(0, len(texts), 1000):
            out[at:at + 1000] = chain.probabilities(texts.slice(at, 1000).to_pylist())
        return map(pa.array, out.T.copy())

    scored = with_computed(docs, text_col, lambda: compute, {p: "double" for p in ps},
                           tuple(f"is_{c}" for c in chain.categories))
    return scored.withColumns({f"is_{c}": F.col(p) > t for c, p, t in zip(chain.categories, ps, chain.thresholds)})


#: Categories in the order of the chain.
CATEGORIES = ("low_quality", "toxic")


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Chain:
    """A chain for low quality, then toxicity, from labels with the columns doc_id, quality and toxic."""
    return fit_chain(docs, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"), CATEGORIES)
