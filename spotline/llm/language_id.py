"""Language of a text from its subwords.

Every run of two to four characters within a word is hashed to a vector; the
average of a text's vectors goes through a linear layer and a softmax.  Both
are trained together by stochastic gradient descent, one document a step.  How
far to trust a prediction is learned from documents kept out of that training,
so that doubtful texts can be rejected.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .scratch import quoted, stored, with_computed
from .toxicity import fit_logistic

BUCKETS = 1 << 16
LONGEST = 4
UNDETERMINED = "und"

#: Characters that are hashed at once; longer texts are summed up piece by piece.
PIECE = 1 << 16


def letter_table() -> np.ndarray:
    """For every code point, packed in bits, whether it belongs to a word: letters and the marks on them."""
    return np.packbits([unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)])


def subword_buckets(text: str, letters: np.ndarray):
    """Buckets of all subwords of a text, in arrays; a word's border counts as a character."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, max(len(codes), 1), PIECE):
        piece = codes[max(start - LONGEST + 1, 0):start + PIECE]
        piece = np.where(letters[piece], piece, 0)
        if not start:
            piece = np.concatenate([[0], piece])
        if start + PIECE >= len(codes):
            piece = np.concatenate([piece, [0]])
        piece = piece.astype(np.uint32)
        inside, key, out = piece > 0, piece, []
        whole = inside[:-1] | inside[1:]
        for n in range(2, LONGEST + 1):
            key = key[:-1] * np.uint32(0x01000193) + piece[n - 1:]
            if n > 2:
                whole = (whole[:-1] if n > 3 else True) & inside[n - 2:-1]
            # Subwords that end in the overlap were counted with the piece before.
            new = max(LONGEST - n, 0) if start else 0
            out.append(((key * np.uint32(0x9E3779B1)) >> np.uint32(16))[new:][whole[new:]])
        yield np.concatenate(out)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max())
    return e / e.sum()


@dataclass
class LanguageModel:
    """Trained vectors and layer, the calibration of its scores, and the score below which to reject."""

    languages: list[str]
    letters: np.ndarray
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray
    trust: np.ndarray
    threshold: float = 0.0

    def evidence(self, logits: np.ndarray, n: int) -> list[float]:
        """What the score depends on: the lead over the second language, alone and by the text's length."""
        lead = float(np.diff(np.sort(logits)[-2:])[0]) if len(logits) > 1 else 1.0
        return [lead, np.log1p(n), lead * np.log1p(n)]

    def logits(self, text: str, letters: np.ndarray) -> tuple[np.ndarray, int]:
        total, n = np.zeros(self.vectors.shape[1], np.float32), 0
        for buckets in subword_buckets(text, letters):
            total += self.vectors[buckets].sum(0)
            n += len(buckets)
        return total / max(n, 1) @ self.layer + self.bias, n

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float]:
        """Language and probability of being right; ``und`` and 0 for a text without letters."""
        if not self.languages or next(filter(str.isalpha, text or ""), None) is None:
            return UNDETERMINED, 0.0
        logits, n = self.logits(text, letters)
        z = float(np.dot(self.evidence(logits, n), self.trust[:-1]) + self.trust[-1])
        return self.languages[int(np.argmax(logits))], float(1 / (1 + np.exp(-np.clip(z, -40, 40))))


def unpacked(letters: np.ndarray) -> np.ndarray:
    return np.unpackbits(letters).astype(bool)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], letters: np.ndarray, size: int = 16,
          epochs: int = 8, rate: float = 1.0, min_accuracy: float = 0.98) -> LanguageModel:
    """Fit a model to (buckets, their counts, language) rows; every fifth row serves the calibration."""
    draw = np.random.default_rng(0)
    model = LanguageModel(languages, letters, draw.uniform(-1, 1, (BUCKETS, size)).astype(np.float32) / size,
                          np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32),
                          np.zeros(4))
    fitted, held = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    shares = [(buckets, (counts / counts.sum()).astype(np.float32)[:, None], y) for buckets, counts, y in fitted]
    step, steps = 0, epochs * len(shares)
    for _ in range(epochs):
        for i in draw.permutation(len(shares)):
            buckets, share, y = shares[i]
            now = np.float32(rate * (1 - step / steps))
            mean = (model.vectors[buckets] * share).sum(0)
            slope = _softmax(mean @ model.layer + model.bias).astype(np.float32)
            slope[y] -= 1
            back = model.layer @ slope
            model.layer -= now * np.outer(mean, slope)
            model.bias -= now * np.float32(0.1) * slope
            model.vectors[buckets] -= now * share * back
            step += 1
    found, right = [], []
    for buckets, counts, y in held:
        logits = (model.vectors[buckets] * (counts / counts.sum())[:, None]).sum(0) @ model.layer + model.bias
        found.append(model.evidence(logits, int(counts.sum())))
        right.append(int(np.argmax(logits)) == y)
    if held:
        x, y = np.array(found, np.float32), np.array(right, np.float32)
        scale = np.maximum(np.abs(x).max(0), 1e-6)
        trust = fit_logistic(x / scale, y, steps=1000)
        model.trust = np.append(trust[:-1] / scale, trust[-1])
        z = x @ model.trust[:-1] + model.trust[-1]
        order = np.argsort(-z)
        good = np.flatnonzero(np.cumsum(y[order]) >= min_accuracy * np.arange(1, len(y) + 1))
        model.threshold = float(1 / (1 + np.exp(-z[order[good[-1]]]))) if len(good) else 1.0
    return model


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  max_rows: int = 6000, max_languages: int = 500) -> LanguageModel:
    """Train on the texts of ``docs`` whose language is known.

    About ``max_rows`` documents are drawn by a hash of their id, as many for
    each language as far as there are, from at most the ``max_languages`` most
    frequent ones; this bounds what the driver holds.  Null languages and texts
    without letters are left out.  Without any rows the model finds nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.xxhash64(quoted(id_col)).alias("id"), quoted(text_col).alias("text"),
                       quoted(lang_col).alias("lang")).where("lang is not null")
    counts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    languages = sorted(r["lang"] for r in counts)
    packed = letter_table()
    if not languages:
        return LanguageModel([], packed, np.zeros((BUCKETS, 1)), np.zeros((1, 0)), np.zeros(0), np.zeros(4))
    rates = spark.createDataFrame(
        [(r["lang"], languages.index(r["lang"]), max_rows / len(languages) / r["count"]) for r in counts],
        "lang string, y int, rate double")
    part = F.pmod("id", F.lit(1 << 30)) / float(1 << 30)
    drawn = docs.join(F.broadcast(rates), "lang").where(part < F.col("rate")).select("id", "y", "text")

    def features(batches):
        letters = unpacked(packed)
        for batch in batches:
            keep, found = [], []
            for i, text in enumerate(batch.column("text")):
                counts = np.zeros(BUCKETS, np.int64)
                for buckets in subword_buckets(text.as_py() or "", letters):
                    counts += np.bincount(buckets, minlength=BUCKETS)
                used = np.flatnonzero(counts)
                if len(used):
                    keep.append(i)
                    found.append((used.astype(np.uint16).tobytes(), counts[used].astype(np.float32).tobytes()))
            rows = batch.select(["id", "y"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *(pa.array([f[k] for f in found], pa.binary()) for k in range(2))],
                ["id", "y", "buckets", "counts"])

    found = stored(drawn.mapInArrow(features, "id long, y int, buckets binary, counts binary"), "subword-counts")
    table = found.toArrow().sort_by("id")
    rows = [(np.frombuffer(b, np.uint16).astype(np.int64), np.frombuffer(c, np.float32), y)
            for b, c, y in zip(*(table.column(c).to_pylist() for c in ("buckets", "counts", "y")))]
    return train(rows, languages, packed)


def detect_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by lang_pred, score and is_reliable, from the whole text.

    ``score`` is the calibrated probability that the language is right, and
    ``is_reliable`` false where it is too low to rely on.  A null text, or one
    without letters, gives ``und``, 0 and false.  Columns of these names are
    replaced; all others and their rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value
        letters = unpacked(model.letters)

        def compute(texts):
            found = [model.predict(t.as_py(), letters) for t in texts]
            sure = [s >= model.threshold and n != UNDETERMINED for n, s in found]
            return (pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64()),
                    pa.array(sure, pa.bool_()))

        return compute

    return with_computed(docs, text_col, prepare,
                         {"lang_pred": "string", "score": "double", "is_reliable": "boolean"}, (text_col,))
