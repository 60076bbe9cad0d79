"""Token ids and the token store against the tokenizer itself."""

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from churnkit.llm.chunk_bpe import ChunkEncoder, encode_texts
from churnkit.llm.rans import Coder, scale_counts
from churnkit.llm.text import text_slices
from churnkit.llm.token_store import read_token_store, write_token_store
from churnkit.session import new_work_dir
from tests.llm.made_up import documents, frame


def test_ids_and_decoded_texts_equal_the_tokenizer(spark, tokenizer_path):
    rows = documents()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    got = {r.doc_id: r for r in encode_texts(frame(spark, rows), tokenizer_path).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].ids == ids
        assert got[doc_id].decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert got[doc_id].row == "extra"


def test_joins_that_the_tokenizer_does_not_split_are_repaired():
    import pyarrow as pa
    vocab = {c: i for i, c in enumerate("abc ▁")} | {"a▁": 5, "a▁b": 6}
    tokenizer = Tokenizer(models.BPE(vocab, [("a", "▁"), ("a▁", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(split=False, prepend_scheme="never")
    tokenizer.decoder = decoders.Metaspace(prepend_scheme="never")
    encoder = ChunkEncoder(tokenizer.to_str())
    texts = ["a b c", "c c", "", "b a b"]
    piece = next(text_slices(pa.array(texts)))
    ids, bounds, decoded = encoder.encode_slice(piece)
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text).ids
        assert ids[bounds[i]:bounds[i + 1]].tolist() == expected
        assert decoded[i].decode() == tokenizer.decode(expected, skip_special_tokens=False)


def test_token_store_gives_back_all_ids_in_key_order(spark, tokenizer_path):
    rows = documents() + [(None, "no key")]
    path = new_work_dir(spark, "test-store")
    write_token_store(frame(spark, rows), tokenizer_path, path)
    got = sorted(read_token_store(spark, path).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(tokenizer_path), 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        assert (row.key, row.start) == (doc_id, start)
        assert row.ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start += len(row.ids)


def test_empty_token_store(spark, tokenizer_path):
    path = new_work_dir(spark, "test-store")
    write_token_store(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path, path)
    assert read_token_store(spark, path).count() == 0


@pytest.mark.parametrize("n", [1, 2, 255, 257, 70_000])
def test_coder_round_trip(n):
    ids = (np.random.RandomState(n).zipf(1.2, n) % 40_000).astype(np.int32)
    frequencies = scale_counts(np.bincount(ids))
    assert frequencies.sum() == 1 << 20
    coder = Coder(frequencies)
    data = coder.encode(ids)
    assert (coder.decode(data, n) == ids).all()
    if n > 1000:
        assert len(data) < 2 * n
        with pytest.raises(ValueError):
            coder.decode(data + b"\0\0\0\0", n)
