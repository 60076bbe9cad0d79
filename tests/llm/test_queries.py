"""Flags and checksums of the corpus queries against plain Python."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnkit.llm import queries
from churnkit.sources.tables import table_path
from tests.llm.test_duplicates import repeats


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    """The text of each document, in key order."""
    rows = spark.read.parquet(table_path(small_dir, "documents")).select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.mark.parametrize("query, folds, out, label",
                         [(queries.document_languages, 5, 0, "lang_pred"), (queries.text_quality, 3, 1, "predicted")])
def test_held_out_documents(spark, small_dir, texts, query, folds, out, label):
    got = {r.doc_id: r for r in query(spark, small_dir).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: remainder(i, folds) == out for i in texts}
    assert all(0 <= r.score <= 1 and r[label] is not None for r in got.values())


def test_token_ids(spark, small_dir, texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    digests = {r.doc_id: tuple(r)[1:] for r in queries.chunked_token_ids(spark, small_dir).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()}
    stored = {r.doc_id: tuple(r)[1:] for r in queries.stored_token_ids(spark, small_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32").collect()}
    expected, in_store, start = {}, {}, 0
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                            sha256(decoded.encode()).hexdigest())
        in_store[doc_id] = start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        start += len(ids) + 1
    assert digests == expected
    assert stored == in_store


def test_repeated_passages(spark, small_dir, texts):
    got = {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, small_dir).collect()}
    assert got == {i: (*counts, sha256(kept).hexdigest()) for i, (*counts, kept) in repeats(texts.items(), 100).items()}


def test_shards(spark, small_dir, texts):
    got = {r.doc_id: r for r in queries.byte_balanced_shards(spark, small_dir).collect()}
    assert {i: (r.size, r.text_crc32) for i, r in got.items()} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert {r.shard for r in got.values()} == set(range(40))
