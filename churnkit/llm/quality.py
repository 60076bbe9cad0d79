"""Text quality by positive-unlabelled learning.

Trusted good texts are compared with unlabelled ones, of which an estimated
share (the class prior) is good as well. A small network minimises the
non-negative unbiased risk: the part that estimates the loss on bad texts may
not fall below zero; where it does, the step is taken against it.

Scores use the text alone. Null and empty texts get the score of a text whose
features are all zero.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.sampling import hashed_sample
from churnkit.llm.text import find_words, text_slices
from churnkit.session import ensure_package_on_workers

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n", b"|",
          b"!", b"?", b".", b",;:", b"#*$%&<>@^~+=_/\\", b"\"'()[]{}-"]
_KIND = np.zeros(256, np.uint8)
for _i, _chars in enumerate(_KINDS, 1):
    _KIND[list(_chars)] = _i
FEATURES = len(_KINDS) + 7


def text_features(piece) -> np.ndarray:
    """One row of numbers for each text: shares of kinds of characters, word
    lengths, words repeated at short distance and sizes."""
    n, size = len(piece), np.diff(piece.offsets)
    owner = np.repeat(np.arange(n), size)
    kinds = np.bincount(owner * (len(_KINDS) + 1) + _KIND[piece.data], minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
    words = find_words(piece)
    count, of = words.counts, np.repeat(np.arange(n), words.counts)
    length = (words.end - words.start).astype(np.float64)
    share = lambda per_word: np.bincount(of, per_word, n) / np.maximum(count, 1)
    out = np.empty((n, FEATURES))
    out[:, :len(_KINDS)] = np.sqrt(kinds[:, 1:] / np.maximum(size, 1)[:, None])
    mean = share(length)
    out[:, -7], out[:, -6] = mean / 10, np.sqrt(np.maximum(share(length ** 2) - mean ** 2, 0)) / 10
    for lag in (1, 2, 3):
        same = np.zeros(len(of))
        same[lag:] = (words.hash[lag:] == words.hash[:-lag]) & (of[lag:] == of[:-lag])
        out[:, -6 + lag] = share(same)
    out[:, -2], out[:, -1] = np.log1p(count) / 10, np.log1p(size) / 10
    return out


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""
    mean: np.ndarray
    scale: np.ndarray
    params: list
    prior: float

    def score(self, features):
        a, b, c, d = self.params
        x = ((features - self.mean) / self.scale).clip(-8, 8)
        return 1 / (1 + np.exp(-(np.tanh(x @ a + b) @ c + d)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16,
                            steps: int = 3000, batch: int = 512, rate: float = 0.003, seed: int = 1) -> QualityModel:
    """Minimise prior * E_P[l(z)] + max(0, E_U[l(-z)] - prior * E_P[l(-z)]), l(z) = sigmoid(-z)."""
    random = np.random.RandomState(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (((x - mean) / scale).clip(-8, 8) for x in (positive, unlabelled))
    params = [random.normal(0, 0.3, (p.shape[1], hidden)), np.zeros(hidden), random.normal(0, 0.3, hidden), np.zeros(1)]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in params]
    for step in range(1, steps + 1):
        x = np.vstack([p[random.randint(0, len(p), batch)], u[random.randint(0, len(u), batch)]])
        h = np.tanh(x @ params[0] + params[1])
        s = 1 / (1 + np.exp(-(h @ params[2] + params[3])))
        slope, good = s * (1 - s) / batch, np.arange(2 * batch) < batch
        bad_risk = s[~good].mean() - prior * s[good].mean()
        g_bad = np.where(good, -prior, 1.0) * slope
        g = g_bad - prior * slope * good if bad_risk >= 0 else -g_bad
        back = g[:, None] * params[2] * (1 - h * h)
        grads = [x.T @ back, back.sum(0), h.T @ g, g.sum(keepdims=True)]
        for w, d, (m, v) in zip(params, grads, moments, strict=True):
            m += 0.1 * (d - m)
            v += 0.001 * (d * d - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8) + 1e-5 * w
    return QualityModel(mean, scale, params, prior)


def _features(batches):
    for batch in batches:
        for piece in text_slices(batch.column(1)):
            x = text_features(piece)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(piece.first, len(piece)), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), FEATURES)
                 .cast(pa.list_(pa.float64()))], names=["label", "x"])


def learn_quality(texts: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  sample_rows: int = 20_000) -> QualityModel | None:
    """Fit on about ``sample_rows`` trusted and as many unlabelled texts.

    ``label`` is 1 for trusted texts. The prior is the share of 1 among all
    rows that were judged; None is returned where no row is trusted.
    """
    ensure_package_on_workers(texts.sparkSession)
    judged = texts.filter(F.col(label).isNotNull()).agg(F.avg((F.col(label) == 1).cast("int"))).first()[0]
    if not judged:
        return None
    features = lambda rows: np.array(sorted(
        r.x for r in hashed_sample(rows, key, sample_rows).select(label, text).mapInArrow(_features, "label int, x array<double>")
        .toLocalIterator()))
    return fit_positive_unlabelled(features(texts.filter(F.col(label) == 1)), features(texts), judged)


def score_quality(df: DataFrame, model: QualityModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add each text's score from 0 to 1; without a model all score 0.5."""
    ensure_package_on_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    others = [c for c in df.columns if c != score]
    schema = T.StructType([df.schema[c] for c in others] + [T.StructField(score, T.DoubleType())])

    def judge(batches):
        model = shared.value
        for batch in batches:
            for piece in text_slices(batch.column(len(others))):
                value = model.score(text_features(piece)) if model else np.full(len(piece), 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(piece.first, len(piece)) for i in range(len(others))] + [pa.array(value)],
                    names=schema.names)

    return df.select(*[df[c] for c in others], df[text].alias("_text")).mapInArrow(judge, schema)
