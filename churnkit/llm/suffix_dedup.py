"""Removing long repeated passages with a distributed suffix array.

A byte goes if a string of ``length`` bytes around it starts earlier too: in a
document with a smaller key, or earlier in the same one. Matches do not cross
documents, and all are judged on the texts as given.

Every window of ``length`` bytes names the suffix that starts at its smallest
``LEAD``-byte hash. Equal windows name equal suffixes, so it is enough to sort
those: a few for each hundred bytes. Sampled splitters on the leading bytes deal
the suffixes to buckets in byte order. Each bucket is sorted by multikey quicksort,
eight bytes at a time, and compared with its neighbours. What its first and last
group of suffixes can't tell alone is settled by comparing the ends of adjacent
buckets, so a passage that fills many buckets needs no task that sees all of it.

A suffix with unique leading bytes has no repeat. Where the whole stretch of
windows that share a suffix occurs again, all but the first go. Where only part of
it does, its single windows are compared: in one task for up to ``TOGETHER``
stretches, beyond that as suffixes of their own in buckets as before.

Null and empty texts have nothing to remove. Rows with equal keys are ordered by
text. Equality is judged by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.components import with_row_key
from churnkit.llm.text import RollingHash, mix, text_slices
from churnkit.session import ensure_package_on_workers, new_work_dir

#: Leading bytes by which suffixes are ordered, a multiple of eight.
LEAD = 24
#: Stretches that share a suffix are compared in one task up to this many.
TOGETHER = 10_000
#: Text whose suffixes one bucket sorts in memory.
BUCKET_BYTES = 256 << 20

#: What is known of a stretch. The last three wait for the neighbouring buckets.
UNIQUE, REPEAT, PARTLY, PARTLY_MANY, FIRST_GROUP, LAST_GROUP, FIRST_ROW = range(7)

_SUFFIX = "a long, b long, c long, whole long, row long, place long"


def _smallest(values, width):
    """Minimum of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def named_suffixes(piece, length: int):
    """For each stretch of windows of a slice that share a suffix: the text's
    index, the first window's place in the text, how many windows there are, where
    the suffix starts in the slice and the hash of the whole stretch."""
    data, offsets, none = piece.data, piece.offsets, [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)]
    if len(data) < length:
        return none
    rolling = RollingHash(data)
    lead = rolling.of(np.arange(len(data) - LEAD + 1), LEAD)
    bits = np.uint64(len(data).bit_length())
    packed = lead >> bits << bits | np.arange(len(lead), dtype=np.uint64)
    suffix = (_smallest(packed, length - LEAD + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    size = np.diff(offsets)
    windows = np.maximum(size - length + 1, 0)
    of = np.repeat(np.arange(len(piece)), windows)
    if not len(of):
        return none
    start = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows) + offsets[of]
    suffix = suffix[start]
    first = np.flatnonzero(np.r_[True, (suffix[1:] != suffix[:-1]) | (of[1:] != of[:-1])])
    count = np.diff(np.r_[first, len(of)])
    start, suffix, of = start[first], suffix[first], of[first]
    whole = rolling.of(start, count + length - 1) + (suffix - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return of, start - offsets[of], count, suffix, whole


def _suffix_batch(data, suffix, whole, row, at, windows, length):
    """Rows of ``_SUFFIX``: leading bytes as integers in byte order; ``place`` holds
    both the first window and the number of windows."""
    lead = np.lib.stride_tricks.sliding_window_view(data, LEAD)[suffix] if len(suffix) else np.zeros((0, LEAD), np.uint8)
    words = (lead.view(">u8").astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)
    columns = [*words.T, whole.view(np.int64), row, at * length + windows - 1]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                      names=["a", "b", "c", "whole", "row", "place"])


def _list_suffixes(length):
    def suffixes(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for piece in text_slices(batch.column(1)):
                of, at, count, suffix, whole = named_suffixes(piece, length)
                yield _suffix_batch(piece.data, suffix, whole, rows[piece.first + of], at, count, length)
    return suffixes


def _list_windows(length):
    """Every window of the stretches in the last column, as a suffix of its own."""
    def windows(batches):
        for batch in batches:
            rows, spans = batch.column(0).to_numpy(), batch.column(2)
            for piece in text_slices(batch.column(1)):
                of, (_, at, n) = _flat(spans, piece)
                each = np.repeat(np.arange(len(n)), n)
                at = at[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
                start = at + piece.offsets[of[each]]
                yield _suffix_batch(piece.data, start, RollingHash(piece.data).of(start, length),
                                    rows[piece.first + of[each]], at, np.ones(len(at), np.int64), length)
    return windows


def multikey_quicksort(keys):
    """The order that sorts rows by several keys: all rows by the first key, then
    only those that are still tied by the next."""
    order = np.argsort(keys[0])
    tied, run = np.arange(len(order)), np.zeros(len(order), np.int64)
    for key, following in zip(keys, [*keys[1:], None], strict=True):
        values = key[order[tied]]
        new = np.r_[True, (values[1:] != values[:-1]) | (run[1:] != run[:-1])]
        run = np.cumsum(new)
        more = ~(new & np.r_[new[1:], True])
        tied, run = tied[more], run[more]
        if following is None or not len(tied):
            return order
        rows = order[tied]
        order[tied] = rows[np.lexsort((following[rows], run))]


def _compare_bucket(length, together):
    """Sort a bucket's suffixes and say what is known of each stretch. A last row
    describes the bucket's ends: leading bytes, stretch and number of different
    stretches of its first and of its last group, and whether these are one."""
    names = ["bucket", "state", "lead", "row", "at", "windows", "ends"]

    def compare(batches):
        from pyspark import TaskContext
        held = [b for b in batches if len(b)]
        if not held:
            return
        keys = [np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(6)]
        del held
        order = multikey_quicksort(keys)
        a, b, c, whole, row, place = (k[order] for k in keys)
        new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (c[1:] != c[:-1])]
        repeat = ~new & np.r_[False, whole[1:] == whole[:-1]]
        group = np.cumsum(new) - 1
        kinds = np.add.reduceat((~repeat).astype(np.int64), np.flatnonzero(new))
        state = np.select([kinds > together, kinds > 1], [PARTLY_MANY, PARTLY], UNIQUE)
        state[-1], state[0] = LAST_GROUP, FIRST_GROUP
        state = np.where(repeat, REPEAT, state[group]).astype(np.int32)
        state[0] = FIRST_ROW
        lead = mix(mix(mix(a.view(np.uint64)) + b.view(np.uint64)) + c.view(np.uint64)).view(np.int64)
        ends = [lead[0], whole[0], kinds[0], lead[-1], whole[-1], kinds[-1], len(kinds) == 1]
        keep = np.flatnonzero(state != UNIQUE)
        bucket = TaskContext.get().partitionId()
        columns = [np.full(len(keep), bucket, np.int32), state[keep], lead[keep], row[keep],
                   place[keep] // length, (place[keep] % length + 1).astype(np.int32)]
        ends_type = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(keep), ends_type)], names=names)
        yield pa.RecordBatch.from_arrays(
            [pa.array([bucket], pa.int32()), pa.array([UNIQUE], pa.int32()), *[pa.array([0])] * 3, pa.array([0], pa.int32()),
             pa.array([[int(x) for x in ends]], ends_type)], names=names)
    return compare


def settle_ends(ends, together):
    """(bucket, state, settled state) for the stretches that buckets could not judge
    alone, from each bucket's (number, ends) in order."""
    groups, heads = [], []  # a group: its kinds and the (bucket, state) it is known by
    before = None
    for bucket, (lead, whole, kinds, last_lead, last_whole, last_kinds, single) in ends:
        joined = before is not None and before[0] == lead
        repeat = joined and before[1] == whole
        if not joined:
            groups.append([0, []])
        groups[-1][0] += kinds - repeat
        groups[-1][1].append((bucket, FIRST_GROUP))
        if repeat:
            heads.append((bucket, FIRST_ROW, REPEAT))
        else:
            groups[-1][1].append((bucket, FIRST_ROW))
        if not single:
            groups.append([last_kinds, [(bucket, LAST_GROUP)]])
        before = last_lead, last_whole
    judged = [(kinds, at) for kinds, members in groups for at in members]
    return heads + [(*at, PARTLY_MANY if kinds > together else PARTLY if kinds > 1 else UNIQUE) for kinds, at in judged]


def _sort_suffixes(suffixes: DataFrame, buckets: int, length: int, together: int) -> DataFrame:
    """(state, lead, row, at, windows) of all stretches that have a repeat or may have one."""
    spark = suffixes.sparkSession
    path = new_work_dir(spark, "suffix-buckets")
    order = ["a", "b", "c", "whole", "row", "place"]
    (suffixes.repartitionByRange(buckets, *order)
     .mapInArrow(_compare_bucket(length, together), "bucket int, state int, lead long, row long, at long, windows int, ends array<long>")
     .write.parquet(path))
    compared = spark.read.parquet(path)
    ends = sorted(compared.filter("ends is not null").select("bucket", "ends").collect())  # one row for each bucket
    settled = spark.createDataFrame(settle_ends(ends, together), "bucket int, state int, settled int")
    return (compared.filter("ends is null").join(F.broadcast(settled), ["bucket", "state"], "left")  # three for each
            .withColumn("state", F.coalesce("settled", "state")).filter(F.col("state") != UNIQUE)
            .select("state", "lead", "row", "at", "windows"))


def _flat(spans, piece):
    """The text's index of each entry in a slice's lists of structs, and their fields."""
    mine = spans.slice(piece.first, len(piece))
    flat, count = mine.flatten(), mine.value_lengths().fill_null(0).to_numpy()
    fields = [flat.field(i).to_numpy(False) for i in range(flat.type.num_fields)]
    return np.repeat(np.arange(len(piece)), count), fields


def _list_stretches(length):
    """(lead, row, at, windows, bytes) of the stretches in the last column."""
    def stretches(batches):
        for batch in batches:
            rows, spans = batch.column(0).to_numpy(), batch.column(2)
            for piece in text_slices(batch.column(1)):
                of, (lead, at, n) = _flat(spans, piece)
                start, raw = at + piece.offsets[of], piece.data.tobytes()
                texts = [raw[a:b] for a, b in zip(start.tolist(), (start + n + length - 1).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lead), pa.array(rows[piece.first + of]), pa.array(at), pa.array(n, pa.int32()),
                     pa.array(texts, pa.binary())], names=["lead", "row", "at", "windows", "bytes"])
    return stretches


def _repeated_windows(length, at_once=20_000):
    """Of rows sorted by lead: all windows but the first of each content."""
    def compare(table):
        row, at, n = (table.column(i).to_numpy() for i in (1, 2, 3))
        data = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint8)
        of = np.repeat(np.arange(len(n)), n)
        step = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        size = n + length - 1
        h = RollingHash(data).of((np.cumsum(size) - size)[of] + step, length)
        at = at[of] + step
        order = np.lexsort((at, row[of], h))
        h, of, at = h[order], of[order], at[order]
        repeat = np.r_[False, h[1:] == h[:-1]]
        return pa.RecordBatch.from_arrays([pa.array(row[of[repeat]]), pa.array(at[repeat]),
                                           pa.array(np.ones(int(repeat.sum()), np.int32))], names=["row", "at", "windows"])

    def repeated(batches):
        held = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            key = batch.column(0).to_numpy()
            if sum(map(len, held)) >= at_once and key[0] != key[-1]:
                cut = int(np.flatnonzero(key != key[-1])[-1]) + 1
                yield compare(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
                held = [batch.slice(cut)]
        if held:
            yield compare(pa.Table.from_batches(held))
    return repeated


def _cut(length, names, whole_characters):
    """Remove the bytes under the repeated windows of each text."""
    def cut(batches):
        for batch in batches:
            others = len(batch.columns) - 2
            for piece in text_slices(batch.column(others)):
                mine = batch.column(others + 1).slice(piece.first, len(piece))
                flat, count = mine.flatten(), mine.value_lengths().fill_null(0).to_numpy().astype(np.int64)
                at, n = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                start = at + np.repeat(piece.offsets[:-1], count)
                change = np.zeros(len(piece.data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + n + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters and len(gone):
                    head = (piece.data & 0xC0) != 0x80
                    gone = np.logical_and.reduceat(gone, np.flatnonzero(head))[np.cumsum(head) - 1]
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                heads = piece.offsets[:-1][np.diff(piece.offsets) > 0]
                first[heads] = gone[heads]
                total = lambda x: np.diff(np.r_[0, np.cumsum(x)][piece.offsets])
                left = np.r_[0, np.cumsum(~gone)][piece.offsets]
                kept = pa.Array.from_buffers(pa.binary(), len(piece), [
                    None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(piece.data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(piece.first, len(piece)) for i in range(others)]
                    + [pa.array(np.diff(piece.offsets)), pa.array(total(gone).astype(np.int64)),
                       pa.array(total(first).astype(np.int64)), kept], names=names)
    return cut


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100,
                   whole_characters: bool = False) -> DataFrame:
    """Replace ``text`` by ``kept`` (the bytes that stay, as binary) and add
    n_bytes, n_removed and n_spans, the number of removed runs. Other columns stay.

    With ``whole_characters`` a character of which a byte stays does so as a whole."""
    spark = df.sparkSession
    ensure_package_on_workers(spark)
    docs = with_row_key(df, key, text)
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)
    compared = _sort_suffixes(docs.select("_row", text).mapInArrow(_list_suffixes(length), _SUFFIX), buckets, length, TOGETHER)

    def with_stretches(docs, state, how):
        """Texts with their stretches of this state."""
        stretches = (compared.filter(F.col("state") == state).groupBy(F.col("row").alias("_open"))
                     .agg(F.collect_list(F.struct("lead", "at", "windows")).alias("_stretches")))
        # The left join reads the same columns of all documents as the last one, so the texts are shuffled once.
        return (docs.join(stretches, docs["_row"] == stretches["_open"], how)
                .select("_row", text, "_stretches", *[c for c in df.columns if c != text]))

    single = (with_stretches(docs, PARTLY, "left")
              .mapInArrow(_list_stretches(length), "lead long, row long, at long, windows int, bytes binary")
              .repartition("lead").sortWithinPartitions("lead")
              .mapInArrow(_repeated_windows(length), "row long, at long, windows int"))
    repeats = compared.filter(F.col("state") == REPEAT).select("row", "at", "windows").union(single)
    # A stored table has a known size: Spark broadcasts it if small, so that only these texts are shuffled again.
    holders = new_work_dir(spark, "suffix-holders")
    compared.filter(F.col("state") == PARTLY_MANY).select(F.col("row").alias("_holder")).distinct().write.parquet(holders)
    holders = spark.read.parquet(holders)
    if not holders.isEmpty():
        held = docs.join(holders, docs["_row"] == holders["_holder"], "left_semi")
        windows = with_stretches(held, PARTLY_MANY, "inner").mapInArrow(_list_windows(length), _SUFFIX)
        again = _sort_suffixes(windows, buckets, length, TOGETHER)
        repeats = repeats.union(again.filter(F.col("state") == REPEAT).select("row", "at", "windows"))
    spans = (repeats.groupBy(F.col("row").alias("_repeated"))
             .agg(F.collect_list(F.struct("at", "windows")).alias("_spans")))
    others = [c for c in df.columns if c not in (text, "kept", "n_bytes", "n_removed", "n_spans")]
    fields = [df.schema[c] for c in others] + [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    fields.append(T.StructField("kept", T.BinaryType()))
    return (docs.join(spans, docs["_row"] == spans["_repeated"], "left").select(*others, text, "_spans")
            .mapInArrow(_cut(length, [f.name for f in fields], whole_characters), T.StructType(fields)))
