"""BPE encoding and decoding that encodes every repeated chunk of text once.

A text is cut where its content says so: the rolling hash of each run of
non-space bytes names a chunk, wherever it stands and in whichever document.
Workers keep the ids and the decoded form of the chunks they have met, so most
chunks cost one table look-up instead of a run of the tokenizer.

A cut is only right where the tokenizer would have split too. Each kind of join
(bytes on both sides and the space between) is tested the first time it is met:
both chunks are encoded together and apart. Where the results differ, all texts
of the slice with that join are encoded whole.

Null and empty texts have no ids and decode to an empty text. Ids equal those of
``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or
padding, the decoded text that of ``decode(ids, skip_special_tokens=False)``.
"""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnkit.llm.text import find_words, text_slices
from churnkit.session import ensure_package_on_workers

#: Chunks a worker remembers; it starts afresh beyond that, so memory is bounded.
REMEMBERED_CHUNKS = 1_000_000

_encoders = {}


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, to be sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class ChunkEncoder:
    """Encodes slices of texts with one tokenizer, remembering chunks.

    Decoded texts are made only if ``decode`` is set."""

    def __init__(self, tokenizer_json: str, decode: bool = True):
        # Every core runs a task already; the tokenizer's own threads would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.decoder_joins_by_space = self._joins_by_space()
        self.decodes, self.joins = decode, {}
        self._forget()

    def _forget(self):
        # Hashes of the known chunks in order, and each one's number. Arrays take a tenth of a dict's memory.
        self.known, self.number, self.decoded = np.zeros(0, np.uint64), np.zeros(0, np.int32), []
        self.ids = np.zeros(1 << 16, np.int32)
        self.begin = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _joins_by_space(self) -> bool:
        """Whether decoding a list of ids is decoding each, joined by spaces."""
        ids = self.encode("a bc, d")
        return (self.tokenizer.decoder is None and len(ids) > 1 and self.decode(ids)
                == " ".join(self.decode([i]) for i in ids))

    def encode(self, text: str) -> list:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids) -> str:
        return self.tokenizer.decode(list(ids), skip_special_tokens=False)

    def _learn(self, hashes, texts):
        """Encode new chunks and return their numbers."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        first = len(self.decoded)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + len(texts) > len(self.begin):
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
            self.length = np.concatenate([self.length, np.zeros_like(self.length)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.length[first:first + len(texts)] = lengths
        self.begin[first:first + len(texts)] = self.used + np.cumsum(lengths) - lengths
        self.used += len(flat)
        if self.decodes and self.decoder_joins_by_space:
            self.decoded.extend(x.encode() for x in
                                self.tokenizer.decode_batch(encoded, skip_special_tokens=False))
        else:
            self.decoded.extend([b""] * len(texts))
        numbers = np.arange(first, first + len(texts), dtype=np.int32)
        at = np.searchsorted(self.known, hashes)
        self.known, self.number = np.insert(self.known, at, hashes), np.insert(self.number, at, numbers)
        return numbers

    def _bad_joins(self, data, words):
        """Positions i whose chunks i and i + 1 must be encoded together."""
        same = np.ones(max(len(words.start) - 1, 0), bool)
        heads = words.bounds[1:-1]
        same[heads[(heads > 0) & (heads <= len(same))] - 1] = False
        left = np.flatnonzero(same)
        if not len(left):
            return left
        gap = words.start[left + 1] - words.end[left]
        kind = (data[words.end[left] - 1].astype(np.int64) | data[words.start[left + 1]].astype(np.int64) << 8
                | data[words.end[left]].astype(np.int64) << 16 | np.minimum(gap, 255) << 24)
        kinds, example, which = np.unique(kind, return_index=True, return_inverse=True)
        agree = np.ones(len(kinds), bool)
        for n, (k, i) in enumerate(zip(kinds.tolist(), left[example].tolist(), strict=True)):
            if k not in self.joins:
                a, b, c, d = words.start[i], words.end[i], words.start[i + 1], words.end[i + 1]
                text = [bytes(x).decode() for x in (data[a:b], data[c:d], data[a:d])]
                self.joins[k] = self.encode(text[0]) + self.encode(text[1]) == self.encode(text[2])
            agree[n] = self.joins[k]
        return left[~agree[which]]

    def encode_slice(self, piece):
        """(ids of all texts, per-text bounds in them, decoded texts or None)."""
        words = find_words(piece, lower=False)
        raw = piece.data.tobytes()
        bad = self._bad_joins(piece.data, words)
        edges = piece.offsets.tolist()
        if len(bad) or not self.decoder_joins_by_space and self.decodes:
            return self._whole(raw, edges)
        hashes, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.decoded) > REMEMBERED_CHUNKS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        old = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        number = np.empty(len(hashes), np.int64)
        number[old] = self.number[at[old]]
        new = np.flatnonzero(~old)
        if len(new):
            at = example[new]
            number[new] = self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(
                words.start[at].tolist(), words.end[at].tolist(), strict=True)])
        chunk = number[which]
        length = self.length[chunk]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.begin[chunk] - total[:-1], length) + np.arange(total[-1])]
        texts = None
        if self.decodes:
            b = words.bounds
            if not length.all():  # a chunk without ids adds no text and no space
                b = np.concatenate([[0], np.cumsum(length > 0)])[b]
                chunk = chunk[length > 0]
            parts, b = list(map(self.decoded.__getitem__, chunk.tolist())), b.tolist()
            texts = [b" ".join(parts[i:j]) for i, j in zip(b[:-1], b[1:], strict=True)]
        return ids, total[words.bounds], texts

    def _whole(self, raw, edges):
        """Repair by joining all chunks of a text: nothing is left to disagree."""
        encoded = [self.encode(raw[a:b].decode()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        bounds = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int64)
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(bounds[-1]))
        return flat, bounds, [self.decode(e).encode() for e in encoded] if self.decodes else None


def chunk_encoder(tokenizer_json: str, decode: bool = True) -> ChunkEncoder:
    """The worker's encoder for this tokenizer; tasks of one worker share it."""
    key = hash(tokenizer_json), decode
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(tokenizer_json, decode)
    return _encoders[key]


def encode_texts(df: DataFrame, tokenizer_path: str, text: str = "text",
                 ids: str = "ids", decoded: str | None = "decoded") -> DataFrame:
    """Replace column ``text`` by its token ids and, if named, the decoded text.

    All other columns stay. Rows are encoded where they are; nothing is shuffled.
    """
    ensure_package_on_workers(df.sparkSession)
    tokenizer = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    others = [c for c in df.columns if c not in (text, ids, decoded)]
    fields = [df.schema[c] for c in others] + [T.StructField(ids, T.ArrayType(T.IntegerType(), False))]
    fields += [T.StructField(decoded, T.StringType())] if decoded else []
    names = [f.name for f in fields]

    def encode(batches):
        encoder = chunk_encoder(tokenizer.value, bool(decoded))
        for batch in batches:
            for piece in text_slices(batch.column(len(others))):
                flat, bounds, texts = encoder.encode_slice(piece)
                columns = [batch.column(i).slice(piece.first, len(piece)) for i in range(len(others))]
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)))
                if decoded:
                    columns.append(pa.array(texts, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.select(*[df[c] for c in others], df[text]).mapInArrow(encode, T.StructType(fields))
