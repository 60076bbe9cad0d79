"""Near duplicates, repeated passages and shards against brute force."""

import random
import re

import numpy as np
import pytest

from churnkit.llm.components import connected_components
from churnkit.llm.ngram_join import keep_first_of_groups, near_duplicates
from churnkit.llm.sharding import assign_shards
from churnkit.llm.suffix_dedup import multikey_quicksort, remove_repeats
from tests.llm.made_up import documents, frame, sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """Smallest position in each row's group, by comparing all pairs."""
    sets, root = [grams(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root, sets


def test_near_duplicates(spark):
    rows = documents()
    root, sets = groups(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i, _ in rows}
    assert len(set(root)) < len(rows) - 10


def test_near_duplicates_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("churnkit.llm.ngram_join.BLOCK", 4)
    rows = documents()
    root, _ = groups(rows)
    got = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: root[i] for i, _ in rows}


def test_one_row_of_each_group_stays_with_repeated_and_missing_keys(spark):
    rows = [(1, t) for _, t in documents(n=10)] + [(None, "no key and a few words more")] * 2
    kept = keep_first_of_groups(frame(spark, rows), "doc_id", "text").collect()
    root, _ = groups(rows)
    assert len(kept) == len(set(root))
    assert kept[0].row == "extra"


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def repeats(rows, length):
    """Bytes under windows that start earlier, by remembering every window."""
    seen, out = set(), {}
    for doc_id, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        runs = sum(i - 1 not in gone for i in gone)
        out[doc_id] = (len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone))
    return out


@pytest.mark.parametrize("length", [100, 30])
def test_repeated_passages(spark, length):
    rows = documents() + [(1000, "ab" * 300), (1001, "é" * 200), (1002, "xé" + "é" * 200)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeats(frame(spark, rows), length=length).collect()}
    assert got == repeats(rows, length)


def test_repeated_passages_keep_whole_characters_and_repeated_rows(spark):
    text = "aé" * 90
    rows = [(1, text), (1, text), (2, "b" + text[1:])]
    got = sorted((r.doc_id, r.kept.decode()) for r in remove_repeats(frame(spark, rows), whole_characters=True).collect())
    assert [doc_id for doc_id, _ in got] == [1, 1, 2]
    assert sum(len(t) > 50 for _, t in got) == 0 and any(t for _, t in got)


def test_shards_are_contiguous_and_balanced(spark):
    rows = documents() + [(None, "no key"), (5, "again"), (5, "again")]
    got = assign_shards(frame(spark, rows), 7).collect()
    assert len(got) == len(rows)
    sizes = [len((t or "").encode()) + 16 for _, t in rows]
    assert sum(r.size for r in got) == sum(sizes)
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r)
    last = -1
    for shard in sorted(by_shard):
        part = sorted(by_shard[shard], key=lambda r: r.slot)
        assert [r.slot for r in part] == list(range(len(part)))
        keys = [-1 if r.doc_id is None else r.doc_id for r in part]
        assert keys == sorted(keys) and keys[0] >= last
        last = keys[-1]
        assert sum(r.size for r in part) <= sum(sizes) / 7 + max(sizes)


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats, lambda df: assign_shards(df, 3)])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_passages_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr("churnkit.llm.suffix_dedup.TOGETHER", 2)
    rows = documents()
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(frame(spark, rows)).collect()}
    assert got == {i: kept for i, (_, _, _, kept) in repeats(rows, 100).items()}


def test_repeated_passages_that_fill_many_buckets(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        rng = random.Random(5)
        shared = sentence(rng, 30)
        rows = [(i, shared if i % 3 else f"{rng.random()} {shared} {rng.random()}") for i in range(90)]
        got = {r.doc_id: bytes(r.kept) for r in remove_repeats(frame(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {i: kept for i, (_, _, _, kept) in repeats(rows, 100).items()}


def test_multikey_quicksort():
    rng = np.random.default_rng(1)
    for n in (1, 2, 1000):
        keys = [rng.integers(0, 4, n) for _ in range(5)]
        rows = np.array(keys).T
        assert rows[multikey_quicksort(keys)].tolist() == sorted(rows.tolist())
