"""Near-duplicate documents by an exact Jaccard join of word n-grams.

A document is the set of its distinct n-grams, in one order for all documents:
rare ones first, those known to be frequent last. Two sets that are similar
enough share an n-gram among the first of both (their prefixes), so documents
meet only in groups that share one. A group is named by its first document;
near copies share most n-grams and so meet in a few groups, not in one for each
n-gram.

In a group the sets, now with their common n-grams first, are stored in a prefix
tree. One depth-first walk counts the overlap with all other sets at once: what was counted down to a node holds for
every set below it, and sets that cannot reach the overlap they need with what
remains are left out below that node. Large groups are split into blocks that
meet in pairs. Only links to the first member leave a group.

Equal sets are joined once. A text with fewer words than an n-gram is one n-gram
of all its words; without words, or null, it has an empty set and no links.
N-grams are compared by 64-bit hashes, of which 48 bits are sent to the groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components, with_row_key
from churnkit.llm.text import find_words, mix, shingle_hashes, text_slices
from churnkit.session import ensure_package_on_workers, new_work_dir, reliable_checkpoint

#: N-grams whose frequency is used for the order; the results don't depend on it.
ORDERED_NGRAMS = 500_000
#: A prefix is longer by one in this many of the set's n-grams than one shared n-gram
#: asks for. The longer it is, the more must be shared in it: texts that have only
#: some passages in common are dropped before their sets are sent anywhere.
EXTRA = 5
#: Texts up to this many (8 bytes each) are picked from the corpus where they are,
#: before they are moved; beyond it all texts are moved to meet their groups.
BROADCAST_ROWS = 4_000_000
#: Sets in a block of a large group.
BLOCK = 1024


def ngram_sets(piece, size: int):
    """Distinct n-gram hashes of every text, ascending, and their bounds."""
    words = find_words(piece)
    h, first = shingle_hashes(words, size)
    n, of = len(piece), np.repeat(np.arange(len(piece)), words.counts)
    of = of[first]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = np.array([np.bitwise_xor.reduce(mix(words.hash[a:b] + np.arange(b - a, dtype=np.uint64) * np.uint64(977)))
                          for a, b in zip(words.bounds[short], words.bounds[short + 1], strict=True)], np.uint64)
        h, of = np.concatenate([h, mix(whole + words.counts[short].astype(np.uint64))]), np.concatenate([of, short])
    order = np.lexsort((h, of))
    h, of = h[order], of[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (of[1:] != of[:-1])
    h, of = h[new], of[new]
    return h, np.searchsorted(of, np.arange(n + 1)), of


def _profile(size):
    def profile(batches):
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                h, bounds, _ = ngram_sets(piece, size)
                sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64) for x in (h, mix(h))]
                a, b = ((s[bounds[1:]] - s[bounds[:-1]]).astype(np.int64) for s in sums)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first, len(piece)),
                                                  pa.array(np.diff(bounds)), pa.array(a), pa.array(b)], names=["row", "n", "a", "b"])
    return profile


def _locally_frequent(size, share):
    """N-grams in at least ``share`` of a batch's texts (and in three)."""
    def count(batches):
        for batch in batches:
            sets = [ngram_sets(piece, size)[0] for piece in text_slices(batch.column(0))]
            if sets:
                h, n = np.unique(np.concatenate(sets), return_counts=True)
                often = n >= max(3, share * len(batch))
                yield pa.RecordBatch.from_arrays([pa.array(h[often].astype(np.int64)), pa.array(n[often])], names=["ngram", "n"])
    return count


def _place(h, of, frequent):
    """Positions that sort each text's n-grams: by rank among the frequent, then by hash."""
    rank = np.zeros(len(h), np.int64)
    if len(frequent[0]):
        at = np.minimum(np.searchsorted(frequent[0], h), len(frequent[0]) - 1)
        rank = np.where(frequent[0][at] == h, frequent[1][at], 0)
    return np.lexsort((h, rank, of))


def _prefixes(size, percent, frequent):
    """The n-grams by which a text is found: as many as any similar text must
    share at least one of, and one in ``EXTRA`` more (see ``_needed``)."""
    def prefixes(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for piece in text_slices(batch.column(1)):
                h, bounds, of = ngram_sets(piece, size)
                n = np.diff(bounds)
                length = np.minimum(n, n - -(-percent * n // 100) + 1 + n // EXTRA)
                order = _place(h, of, frequent.value)
                taken = order[np.arange(len(h)) - bounds[of] < length[of]]
                of = of[taken]
                yield pa.RecordBatch.from_arrays([pa.array(h[taken].astype(np.int64)), pa.array(rows[piece.first + of])],
                                                 names=["ngram", "row"])
    return prefixes


def _needed(percent):
    """How many n-grams of its prefix a set of n must share with others to be
    similar to one: what the shorter prefix of the smallest such set guarantees."""
    return 1 + F.floor(F.floor(F.col("n") * percent / 100) / EXTRA)


def _leaders(batches):
    """For rows sorted by (ngram, row): each row of a shared n-gram with the first one."""
    last, leader, held = None, None, None
    for batch in batches:
        ngram, row = (c.to_numpy() for c in batch.columns)
        if held is not None:
            ngram, row = np.r_[held[0], ngram], np.r_[held[1], row]
        first = np.r_[True, ngram[1:] != ngram[:-1]]
        if ngram[0] == last:  # goes on from the batch before
            first[0] = False
        begin = np.maximum.accumulate(np.where(first, np.arange(len(row)), -1))
        lead = np.where(begin >= 0, row[begin], leader if leader is not None else row[0])
        shared = ~first
        shared[:-1] |= ~first[1:]
        # the last row is decided with the next batch, unless it has company already
        held = None if shared[-1] else (ngram[-1], row[-1])
        last, leader = (None, None) if held is not None else (ngram[-1], lead[-1])
        yield pa.RecordBatch.from_arrays([pa.array(row[shared]), pa.array(lead[shared])], names=["row", "leader"])


def _pack(h):
    """The upper six bytes of each hash: enough to tell the n-grams of a group apart."""
    return h.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(data):
    h = np.zeros((len(data) // 6, 8), np.uint8)
    h[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return h.view("<u8").ravel()


def _spread_sets(size):
    """(group, block, row, side, set) for each block pair in which a text takes part."""
    def spread(batches):
        for batch in batches:
            groups = batch.column(2)
            for piece in text_slices(batch.column(1)):
                h, bounds, _ = ngram_sets(piece, size)
                rows, out = batch.column(0).slice(piece.first, len(piece)).to_pylist(), []
                for i, mine in enumerate(groups.slice(piece.first, len(piece)).to_pylist()):
                    data = _pack(h[bounds[i]:bounds[i + 1]])
                    for g in mine:
                        own = int(mix(np.array([rows[i]], np.int64).astype(np.uint64))[0] % np.uint64(g["blocks"]))
                        out += [(g["leader"], min(own, j) * g["blocks"] + max(own, j), rows[i], own, data) for j in range(g["blocks"])]
                    if len(out) > 2000:
                        yield _set_batch(out)
                        out = []
                if out:
                    yield _set_batch(out)
    return spread


_SET_COLUMNS = ["leader", "pair", "row", "side", "ngrams"]


def _set_batch(rows):
    columns = list(zip(*rows, strict=True))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=_SET_COLUMNS)


def similar_sets(sets: list, percent: int, cells: int = 1 << 24):
    """Pairs (i, j), i < j, whose Jaccard similarity is ``percent`` or more.

    ``cells`` bounds the memory of a walk: sets beyond it are compared in turns.
    """
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    names, token, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(often > 1)
    number = np.full(len(names), len(shared))
    number[shared[np.argsort(-often[shared], kind="stable")]] = np.arange(len(shared))
    token = number[token]
    token = token[np.lexsort((token, of))]  # common n-grams first: the tree branches late
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    paths = [token[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    tree = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i4").tobytes())
    most, found = int(sizes.max(initial=0)), []
    width = max(1, min(len(sets), cells // (len(shared) + most + 2)))
    for c in range(0, len(sets), width):
        columns = np.arange(c, min(c + width, len(sets)))
        has = np.zeros((len(shared) + 1, len(columns)), np.int32)
        inside = (of >= c) & (of < c + width) & (token < len(shared))
        has[token[inside], of[inside] - c] = 1
        overlap = np.zeros((most + 1, len(columns)), np.int32)
        alive = [np.arange(len(columns))] * (most + 1)
        before = np.zeros(0, np.int64)
        for i in tree:
            path, depth = paths[i], 0
            both = min(len(path), len(before))
            differs = np.flatnonzero((path[:both] != before[:both]) | (path[:both] == len(shared)))
            depth = int(differs[0]) if len(differs) else both
            while depth < len(path):
                to, left = min(depth + 32, len(path)), alive[depth]
                steps = np.cumsum(has[path[depth:to]][:, left], 0) + overlap[depth, left]
                overlap[depth + 1:to + 1, left] = steps
                # (100 + p) * overlap >= p * (n + m) must still be in reach for the largest set below
                reach = (100 + percent) * (steps[-1] + most - to) >= percent * (most + sizes[columns[left]])
                for d in range(depth + 1, to):
                    alive[d] = left
                alive[to] = left[reach]
                depth = to
            left = alive[len(path)]
            enough = (100 + percent) * overlap[len(path), left] >= percent * (len(path) + sizes[columns[left]])
            found += [(int(j), i) for j in columns[left[enough]] if j < i]
            before = path
    return found


def _links(percent):
    """Links within each group, as pairs with the first member of what they join."""
    def join(rows):
        root = list(range(len(rows)))

        def find(i):
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        rows.sort(key=lambda r: r[0])
        for i, j in similar_sets([_unpack(r[1]) for r in rows], percent):
            i, j = find(i), find(j)
            root[max(i, j)] = min(i, j)
        return [(rows[i][0], rows[find(i)][0]) for i in range(len(rows)) if find(i) != i]

    def links(batches):
        group, rows, out = None, [], []
        for batch in batches:
            for leader, pair, row, _, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (leader, pair) != group:
                    out += join(rows) if len(rows) > 1 else []
                    group, rows = (leader, pair), []
                rows.append((row, data))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["a", "b"])
                out = []
        out = join(rows) if len(rows) > 1 else []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=["a", "b"])
    return links


def _meetings(docs: DataFrame, first: DataFrame, size: int, percent: int, frequent) -> DataFrame:
    """(row, groups) for the rows that may be similar to another one: the groups
    in which they meet and into how many blocks each is split."""
    met = (docs.mapInArrow(_prefixes(size, percent, frequent), "ngram long, row long")
           .repartition("ngram").sortWithinPartitions("ngram", "row")
           .mapInArrow(_leaders, "row long, leader long")
           .groupBy("row", "leader").agg(F.count("*").alias("shared")))
    met = reliable_checkpoint(met.join(first.select(F.col("first").alias("row"), "n"), "row"))
    able = (met.groupBy("row").agg(F.sum("shared").alias("shared"), F.first("n").alias("n"), F.min("leader").alias("lead"))
            .filter(F.col("shared") >= _needed(percent)))
    # A group joins the first group of its leader, so near copies meet once and not in many groups.
    met = (met.join(able.select("row"), "row")
           .join(able.select(F.col("row").alias("leader"), "lead"), "leader", "left")
           .groupBy("row", "n", F.coalesce("lead", "leader").alias("leader")).agg(F.sum("shared").alias("shared")))
    # Similar texts share at least as many n-grams as needed. If each leaves out groups
    # with less than half of these, a group remains in which both are.
    smallest_first = Window.partitionBy("row").orderBy("shared", F.desc("leader"))
    met = met.withColumn("left_out", F.sum("shared").over(smallest_first)).filter(2 * F.col("left_out") > _needed(percent) - 1)
    by_size = Window.partitionBy("leader").orderBy("n", "row")
    near = ((100 * F.lag("n").over(by_size) >= percent * F.col("n"))
            | (100 * F.col("n") >= percent * F.lead("n").over(by_size)))
    met = (met.select("row", "leader", "n", F.coalesce(near, F.lit(False)).alias("near"))
           .filter("near"))  # others are too short or too long for everyone they meet
    blocks = met.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return met.join(blocks, "leader").groupBy("row").agg(F.collect_list(F.struct("leader", "blocks")).alias("groups"))


def _components(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(row, n_shingles, component) for documents (_row, text)."""
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    profile = new_work_dir(spark, "ngram-sets")
    docs.mapInArrow(_profile(size), "row long, n long, a long, b long").write.parquet(profile)
    profile = spark.read.parquet(profile)
    first = profile.filter("n > 0").groupBy("n", "a", "b").agg(F.min("row").alias("first"))

    counts = (docs.select("text").mapInArrow(_locally_frequent(size, 0.0005), "ngram long, n long")
              .groupBy("ngram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ngram").limit(ORDERED_NGRAMS).toPandas())
    ngrams = counts["ngram"].to_numpy().astype(np.int64).astype(np.uint64)
    by_hash = np.argsort(ngrams)
    frequent = spark.sparkContext.broadcast((ngrams[by_hash], counts["n"].to_numpy().astype(np.int64)[by_hash]))

    groups = reliable_checkpoint(_meetings(docs, first, size, percent, frequent))
    if groups.count() <= BROADCAST_ROWS:
        docs = docs.join(F.broadcast(groups.select(F.col("row").alias("_row"))), "_row", "left_semi")
    links = (docs.join(groups, docs["_row"] == groups["row"]).select("_row", "text", "groups")
             .mapInArrow(_spread_sets(size), "leader long, pair long, row long, side int, ngrams binary")
             .repartition("leader", "pair").sortWithinPartitions("leader", "pair")
             .mapInArrow(_links(percent), "a long, b long"))
    joined = connected_components(links)
    of_first = (first.join(joined, first["first"] == joined["node"], "left")
                .select("n", "a", "b", F.coalesce("component", "first").alias("component")))
    return (profile.join(of_first, ["n", "a", "b"], "left")
            .select("row", F.col("n").alias("n_shingles"), F.coalesce("component", "row").alias("component")))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """(key, n_shingles, component_id) for every row.

    Rows belong together if a chain of pairs with a similarity of ``percent`` or
    more connects them; ``component_id`` is the smallest key among them.
    """
    keyed = with_row_key(df.select(df[key].alias("key"), df[text].alias("text")), "key", "text")
    rows = _components(keyed.select("_row", "text"), size, percent)
    keys = keyed.select("_row", "key")
    return (rows.join(keys.withColumnRenamed("_row", "row"), "row")
            .join(keys.select(F.col("_row").alias("component"), F.col("key").alias("component_id")), "component")
            .select(F.col("key").alias(key), "n_shingles", "component_id"))


def keep_first_of_groups(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                         percent: int = 75) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each group the one with the smallest key."""
    keyed = with_row_key(df, key, text)
    rows = _components(keyed.select("_row", F.col(text).alias("text")), size, percent)
    later = rows.filter("row <> component").select(F.col("row").alias("_row"))
    return keyed.join(later, "_row", "left_anti").select(*df.columns)
