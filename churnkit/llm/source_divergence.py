"""How the vocabulary of each source differs from its language and from its peers.

Terms are runs of letters and of characters beyond ASCII, A-Z as a-z. A table
turns every byte of a text into its lower-case letter or a blank in one pass,
``bytes.split`` cuts the terms and a ``Counter`` counts them for each document.
Only (language, source, term) with its counts leaves the task, so what is moved
grows with the vocabulary, not with the text.

A language keeps the terms of at least ``min_documents`` of its documents. Each of
them has a smoothed share p, in billionths, in every source and in the language as
a whole. The divergence of p from q is the whole part of (p - q)^2 / q. All
arithmetic is on integers.

Two sources are compared without listing the whole vocabulary for each pair: terms
that both use are paired one by one, terms that only one uses are taken together
by their count, and terms that neither uses are counted.

Null texts, languages and sources count as empty strings. Repeated rows count as
documents of their own.
"""

from collections import Counter
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import ensure_package_on_workers, new_work_dir, reliable_checkpoint

BILLION = 1_000_000_000
#: Terms counted at a time. A task adds up several times as many before it hands them on.
HELD_TERMS = 1 << 18
#: Sources of languages up to this many are sent to all tasks (some 100 bytes each);
#: beyond it Spark shuffles them.
BROADCAST_GROUPS = 100_000

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def document_terms(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    return Counter(text.translate(_TERM_BYTES).split())


def _table(groups: pa.RecordBatch, counters: list[Counter]) -> pa.Table:
    """(lang, source, term, occurrences, documents) of documents in the order of ``groups``."""
    index = pa.array(chain.from_iterable([i] * len(c) for i, c in enumerate(counters)), pa.int64())
    n = pa.array(chain.from_iterable(c.values() for c in counters), pa.int64())
    return pa.table({"lang": groups.column(0).take(index), "source": groups.column(1).take(index),
                     "term": pa.array(chain.from_iterable(counters), pa.binary()),
                     "occurrences": n, "documents": pa.repeat(1, len(n))})


def _added_up(tables: list[pa.Table]) -> pa.Table:
    """One row for each group and term."""
    table = pa.concat_tables(tables)
    return table.group_by(["lang", "source", "term"]).aggregate(
        [("occurrences", "sum"), ("documents", "sum")]).rename_columns(table.column_names)


def _count_terms(batches):
    """Counts of a task's documents, added up as far as its memory allows."""
    tables = []
    for batch in batches:
        first, held, counters = 0, 0, []
        for i, text in enumerate(batch.column(2)):
            counters.append(document_terms(text.as_py()))
            held += len(counters[-1])
            if held >= HELD_TERMS or i + 1 == len(batch):
                tables.append(_added_up([_table(batch.slice(first, len(counters)), counters)]))
                first, held, counters = i + 1, 0, []
                if sum(map(len, tables)) > 4 * HELD_TERMS:
                    tables = [_added_up(tables)]
                    if len(tables[0]) > 2 * HELD_TERMS:
                        yield from tables.pop().to_batches()
    if tables:
        yield from _added_up(tables).to_batches()


def count_terms(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, term, documents, everywhere, users) over all documents.

    ``everywhere`` counts the term's occurrences in the language and ``users``
    lists the sources with theirs.
    """
    ensure_package_on_workers(df.sparkSession)
    plain = df.select(*_groups(lang, source), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counts = plain.mapInArrow(_count_terms, "lang string, source string, term binary, occurrences long, documents long")
    # Dealt by term, so that both groupings below find their rows in one place.
    counts = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("everywhere"),
                 F.collect_list(F.struct("source", "occurrences")).alias("users"))
            .withColumn("term", F.col("term").cast("string")))


def _groups(lang: str, source: str) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (count + 1) / (total + terms)), exact for any count."""
    wide = (count + 1).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    return 1 + (F.when(count < BILLION, F.call_function("div", (count + 1) * BILLION, total + terms))  # fits 64 bits
                .otherwise(F.call_function("div", wide, (total + terms).cast("decimal(20,0)"))))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _small(groups: DataFrame, n_groups: int) -> DataFrame:
    """The groups, sent to all tasks if they are few enough."""
    return F.broadcast(groups) if n_groups <= BROADCAST_GROUPS else groups


def _pair_values(kept: DataFrame, shares: DataFrame, groups: DataFrame, n_groups: int) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language."""
    absent = smoothed_share(F.lit(0).cast("long"), F.col("total"), F.greatest("terms", F.lit(1)))
    sides = groups.select("lang", "source", "total", "terms", absent.alias("absent"))
    items = sides.select("lang", *[F.col(c).alias("item_" + c) for c in ("total", "absent")], F.col("source").alias("item"))
    pairs = sides.join(items, "lang").filter("source <> item")
    nobody = divergence(F.col("absent"), F.col("item_absent"))

    # Terms of one source, as if the other used none of them, over the same for no use at all.
    uses = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    own = (pairs.join(uses, ["lang", "source"])
           .select("lang", "source", "item", (F.col("n") * (divergence(F.col("p"), F.col("item_absent")) - nobody)).alias("value")))
    other = (pairs.join(uses.withColumnRenamed("source", "item"), ["lang", "item"])
             .select("lang", "source", "item", (F.col("n") * (divergence(F.col("absent"), F.col("p")) - nobody)).alias("value")))

    # Terms of both: their true value in place of what the two lines above gave them.
    both = (kept.filter(F.size("users") > 1).select("lang", "users", F.inline("users"))
            .join(_small(sides, n_groups), ["lang", "source"])
            .select("lang", "source", "absent", smoothed_share(F.col("occurrences"), F.col("total"), F.col("terms")).alias("p"),
                    "terms", F.explode("users").alias("user"))
            .select("*", F.col("user.source").alias("item"), "user.occurrences").filter("source <> item")
            .join(_small(items, n_groups), ["lang", "item"])
            .withColumn("item_p", smoothed_share(F.col("occurrences"), F.col("item_total"), F.col("terms"))))
    true_value = (divergence(F.col("p"), F.col("item_p")) - divergence(F.col("p"), F.col("item_absent"))
                  - divergence(F.col("absent"), F.col("item_p")) + nobody)
    both = both.select("lang", "source", "item", true_value.alias("value"))

    unused = pairs.select("lang", "source", "item", (F.col("terms") * nobody).alias("value"))
    return (unused.unionByName(own).unionByName(other).unionByName(both)
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the language's other sources by divergence summed over all
    kept terms. Part ``term`` ranks the terms that the source uses more than its
    language does, up to ``top_terms``. Ties go to the smaller item.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "source-terms")
    count_terms(df, text, lang, source).filter(F.col("documents") >= min_documents).drop("documents").write.parquet(path)
    kept = spark.read.parquet(path)
    uses = kept.select("lang", "term", "everywhere", F.inline("users"))
    totals = uses.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    groups = df.select(*_groups(lang, source)).distinct()
    groups = reliable_checkpoint(groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0))
    n_groups = groups.count()

    shares = uses.join(_small(groups, n_groups), ["lang", "source"]).select(
        "lang", "source", "term", smoothed_share(F.col("occurrences"), F.col("total"), F.col("terms")).alias("p"),
        smoothed_share(F.col("everywhere"), F.col("lang_total"), F.col("terms")).alias("q"))
    pairs = _pair_values(kept, shares, groups, n_groups).withColumn("part", F.lit("pair"))
    terms = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          divergence(F.col("p"), F.col("q")).alias("value"))

    best_first = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = terms.withColumn("rank", best_first).filter(F.col("rank") <= top_terms)
    return ranked.unionByName(pairs.withColumn("rank", best_first)).select("lang", "source", "part", "item", "value", "rank")
