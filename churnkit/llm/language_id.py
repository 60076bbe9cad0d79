"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of the text's bytes;
the strongest answer of each filter in a window feeds a softmax over the
languages of the training rows. A text's languages are averaged over all its
windows, so the whole text counts. Training and scoring are plain numpy.

A text that is null or has no letter is ``und`` with score 0, and so is every
text if there was nothing to learn from.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.sampling import hashed_sample_of_each
from churnkit.llm.text import text_slices
from churnkit.session import ensure_package_on_workers

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Positions of a window at which all filters fit; beyond them they would read the next window.
SPAN = WINDOW - max(WIDTHS) + 1
UNKNOWN = "und"

#: Byte classes: 0 padding, 1-26 letters without case, 27 white space, 28 other ASCII, then one for each further byte.
CLASSES = 157
_CLASS = np.full(256, 28, np.int32)
_CLASS[65:91] = _CLASS[97:123] = np.arange(1, 27)
_CLASS[[9, 10, 11, 12, 13, 32]] = 27
_CLASS[128:] = np.arange(29, CLASSES)


@dataclass
class ByteNetwork:
    """Filter weights by width as (position, byte class, filter), and the softmax layer."""
    languages: list
    filters: list
    bias: np.ndarray
    weights: np.ndarray
    shift: np.ndarray

    def tables(self):
        """Filter answers for pairs of byte classes, so scoring adds two look-ups a byte."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        none = np.zeros((CLASSES, FILTERS), np.float32)
        return (np.hstack([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])]),
                np.hstack([pair(three[2], none), pair(four[2], four[3])]))


def windows_of(piece):
    """All texts of a slice as rows of WINDOW byte classes, and each text's row bounds."""
    size = np.diff(piece.offsets)
    rows = np.concatenate([[0], np.cumsum(-(-size // WINDOW))])
    codes = np.zeros(int(rows[-1]) * WINDOW + 4, np.int32)
    codes[np.arange(len(piece.data)) + np.repeat(rows[:-1] * WINDOW - piece.offsets[:-1], size)] = _CLASS[piece.data]
    return codes, rows


def _softmax(z):
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def language_shares(network: ByteNetwork, tables, codes, batch: int = 64) -> np.ndarray:
    """Softmax output of every window."""
    n = len(codes) // WINDOW
    pairs = codes[:-1] * CLASSES + codes[1:]
    peak = np.empty((n, len(WIDTHS) * FILTERS), np.float32)
    for i in range(0, n, batch):
        a, b = i * WINDOW, min(n, i + batch) * WINDOW
        answer = tables[0].take(pairs[a:b], 0)
        answer[:, FILTERS:] += tables[1].take(pairs[a + 2:b + 2], 0)
        answer.reshape(-1, WINDOW, answer.shape[1])[:, :SPAN].max(1, out=peak[i:i + batch])
    return _softmax(np.maximum(peak + network.bias, 0) @ network.weights + network.shift)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list, steps: int = 500,
                  batch: int = 96, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit by Adam on balanced batches; the gradient of a maximum goes to its position."""
    random = np.random.RandomState(seed)
    k, total = len(languages), len(WIDTHS) * FILTERS
    params = [random.normal(0, 0.1, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [np.zeros(total, np.float32), random.normal(0, 0.2, (total, k)).astype(np.float32), np.zeros(k, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    rows = [np.flatnonzero(labels == i) for i in range(k)]
    for step in range(1, steps + 1):
        y = random.randint(0, k, batch)
        x = windows[[random.choice(rows[i]) for i in y]]
        grads, peaks, places = [np.zeros_like(p) for p in params], [], []
        for w, f in zip(WIDTHS, params, strict=False):
            answer = sum(f[j].take(x[:, j:j + SPAN], 0) for j in range(w))
            at = answer.argmax(1)
            places.append(at)
            peaks.append(np.take_along_axis(answer, at[:, None], 1)[:, 0])
        hidden = np.maximum(np.hstack(peaks) + params[-3], 0)
        error = _softmax(hidden @ params[-2] + params[-1])
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ params[-2].T) * (hidden > 0)
        grads[-1], grads[-2], grads[-3] = error.sum(0), hidden.T @ error, back.sum(0)
        for i, (w, at) in enumerate(zip(WIDTHS, places, strict=True)):
            for j in range(w):
                np.add.at(grads[i][j], (x[np.arange(batch)[:, None], at + j], np.arange(FILTERS)),
                          back[:, i * FILTERS:(i + 1) * FILTERS])
        for p, g, (m, v) in zip(params, grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return ByteNetwork(list(languages), params[:3], *params[3:])


def _sample_windows(batches):
    """Up to four windows of a text, evenly spread over it."""
    for batch in batches:
        for piece in text_slices(batch.column(1)):
            codes, rows = windows_of(piece)
            take = [(i, r) for i, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True))
                    for r in sorted({a + (b - a) * q // 4 for q in range(4)}) if r < b]
            codes = codes[:int(rows[-1]) * WINDOW].reshape(-1, WINDOW).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([piece.first + i for i, _ in take], pa.int64())),
                pa.array([codes[r].tobytes() for _, r in take], pa.binary())], names=["lang", "codes"])


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample_rows: int = 1000) -> ByteNetwork | None:
    """Train on about ``sample_rows`` rows of each language; None if no row has one."""
    ensure_package_on_workers(labelled.sparkSession)
    known = labelled.select(key, lang, text).filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sample = hashed_sample_of_each(known, key, lang, sample_rows)
    rows = sample.select(lang, text).mapInArrow(_sample_windows, "lang string, codes binary").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values(["lang", "codes"])
    languages = sorted(rows["lang"].unique())
    windows = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(-1, WINDOW).astype(np.int32)
    return train_network(windows, rows["lang"].map(languages.index).to_numpy(), languages)


def identify_languages(df: DataFrame, network: ByteNetwork | None, text: str = "text",
                       prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its share to every row."""
    ensure_package_on_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(network)
    others = [c for c in df.columns if c not in (prediction, score)]
    schema = T.StructType([df.schema[c] for c in others]
                          + [T.StructField(prediction, T.StringType()), T.StructField(score, T.DoubleType())])

    def identify(batches):
        network = shared.value
        tables = network.tables() if network else None
        for batch in batches:
            for piece in text_slices(batch.column(len(others))):
                names, best = np.full(len(piece), UNKNOWN, object), np.zeros(len(piece))
                codes, rows = windows_of(piece)
                known = np.flatnonzero(batch.column(len(others) + 1).slice(piece.first, len(piece)).to_numpy(False)
                                       & (np.diff(rows) > 0))
                if network and len(known):
                    sums = np.vstack([np.zeros(len(network.languages)),
                                      np.cumsum(language_shares(network, tables, codes), 0, dtype=np.float64)])
                    share = (sums[rows[known + 1]] - sums[rows[known]]) / np.diff(rows)[known, None]
                    names[known] = np.array(network.languages, object)[share.argmax(1)]
                    best[known] = share.max(1).clip(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(piece.first, len(piece)) for i in range(len(others))]
                    + [pa.array(names, pa.string()), pa.array(best)], names=schema.names)

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return df.select(*[df[c] for c in others], df[text].alias("_text"), letters.alias("_letters")).mapInArrow(identify, schema)
