"""Token-id files: all documents' ids in key order, entropy-coded in blocks.

The store is a folder of two Parquet tables. ``frequencies`` holds the shared
table of id frequencies over all documents. Each row of ``blocks`` is one block
that decodes on its own: how many ids lie before it within its part (its
checkpoint), the keys and lengths of its documents, a checksum and the coded
ids. Reading therefore starts at any block and runs in parallel.

Null and empty texts are kept as documents of the end id alone. Rows with equal
keys are ordered by length; a null key comes first.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.chunk_bpe import chunk_encoder, read_tokenizer
from churnkit.llm.rans import Coder, scale_counts
from churnkit.llm.text import text_slices
from churnkit.session import ensure_package_on_workers, new_work_dir

#: Ids in a block; a longer document is a block of its own.
BLOCK_IDS = 1 << 19

_BLOCK = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("n_ids", T.LongType()),
    T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("lengths", T.ArrayType(T.LongType())),
    T.StructField("crc32", T.LongType()), T.StructField("data", T.BinaryType())])


def _tokens(df, tokenizer_path, key, text, end_id):
    """(key, n_ids, ids as little-endian 32- or 16-bit integers)."""
    spark = df.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches):
        encoder = chunk_encoder(tokenizer.value, decode=False)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                ids, bounds, _ = encoder.encode_slice(piece)
                ids = np.insert(ids, bounds[1:], end_id).astype(width)
                bounds = bounds + np.arange(len(bounds))
                data = pa.Array.from_buffers(pa.binary(), len(piece), [
                    None, pa.py_buffer((bounds * ids.itemsize).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(piece)), pa.array(np.diff(bounds)), data],
                    names=["key", "n_ids", "ids"])

    return df.select(F.col(key).cast("long").alias("key"), F.col(text)).mapInArrow(
        encode, "key long, n_ids long, ids binary")


def _as_ids(binary, n_ids):
    data = binary.buffers()[2]
    offsets = np.frombuffer(binary.buffers()[1], np.int32)[binary.offset:binary.offset + len(binary) + 1]
    width = (offsets[-1] - offsets[0]) // max(1, int(n_ids.sum()))
    return np.frombuffer(data, f"<u{width}", int(n_ids.sum()), int(offsets[0])) if len(binary) else np.zeros(0, "<u2")


def _count_ids(batches):
    counts = np.zeros(0, np.int64)
    for batch in batches:
        more = np.bincount(_as_ids(batch.column(1), batch.column(0).to_numpy()))
        if len(more) > len(counts):
            counts, more = more, counts
        counts[:len(more)] += more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])


def write_token_store(df: DataFrame, tokenizer_path: str, path: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 2) -> None:
    """Encode column ``text`` and write the store to the new folder ``path``."""
    spark = df.sparkSession
    ensure_package_on_workers(spark)
    staged = new_work_dir(spark, "token-ids")
    _tokens(df, tokenizer_path, key, text, end_id).write.parquet(staged)
    tokens = spark.read.parquet(staged)
    counts = tokens.select("n_ids", "ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.toPandas().sort_values("id")  # one row for each id of the vocabulary
    dense = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    dense[rows["id"]] = rows["n"]
    frequencies = scale_counts(dense)
    spark.createDataFrame([(frequencies.astype("<u8").tobytes(),)], "frequencies binary").write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def encode(batches):
        from pyspark import TaskContext
        part, coder = TaskContext.get().partitionId(), Coder(shared.value)
        keys, lengths, ids, held, start, block = [], [], [], 0, 0, 0

        def packed():
            flat = np.concatenate(ids).astype(np.int32)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "start": start, "n_ids": len(flat), "keys": keys,
                "lengths": lengths, "crc32": zlib.crc32(flat.astype("<u4").tobytes()),
                "data": coder.encode(flat)}], schema=schema)

        for batch in batches:
            n_ids = batch.column(1).to_numpy()
            flat, bounds = _as_ids(batch.column(2), n_ids), np.concatenate([[0], np.cumsum(n_ids)])
            batch_keys, first = batch.column(0).to_pylist(), 0
            while first < len(n_ids):
                last = int(np.searchsorted(bounds, bounds[first] + BLOCK_IDS - held, "right")) - 1
                last = min(max(last, first + (not held)), len(n_ids))
                keys += batch_keys[first:last]
                lengths += n_ids[first:last].tolist()
                ids.append(flat[bounds[first]:bounds[last]])
                held += int(bounds[last] - bounds[first])
                if last < len(n_ids):
                    yield packed()
                    start, block = start + held, block + 1
                    keys, lengths, ids, held = [], [], [], 0
                first = last
        if held:
            yield packed()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                        ("n_ids", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("crc32", pa.int64()), ("data", pa.binary())])
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (tokens.repartitionByRange(parts, "key").sortWithinPartitions("key", "n_ids")
     .mapInArrow(encode, _BLOCK).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: key, start (ids before it) and its ids.

    Raises an error if a block does not match its checksum.
    """
    ensure_package_on_workers(spark)
    row = spark.read.parquet(f"{path}/frequencies").first()
    shared = spark.sparkContext.broadcast(np.frombuffer(row[0], "<u8"))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect())  # one row for each file
    before = dict(zip([p for p, _ in sizes], np.cumsum([0] + [n for _, n in sizes]).tolist(), strict=False))

    def decode(batches):
        coder = Coder(shared.value)
        for batch in batches:
            for block in batch.to_pylist():
                ids = coder.decode(block["data"], block["n_ids"])
                if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
                    raise ValueError(f"damaged block {block['block']} of part {block['part']}")
                bounds = np.concatenate([[0], np.cumsum(block["lengths"])])
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["keys"], pa.int64()),
                    pa.array(before[block["part"]] + block["start"] + bounds[:-1], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))],
                    names=["key", "start", "ids"])

    return blocks.mapInArrow(decode, "key long, start long, ids array<int>")


def checksum_documents(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of each document of a store; the
    checksum is that of the ids as little-endian 32-bit integers."""
    def digest(batches):
        for batch in batches:
            lists = batch.column(2)
            raw, bounds = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.diff(bounds), pa.int64()),
                pa.array([zlib.crc32(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())],
                names=[key, "start", "n_tokens", "ids_crc32"])

    return tokens.select("key", "start", "ids").mapInArrow(
        digest, f"`{key}` long, start long, n_tokens long, ids_crc32 long")
