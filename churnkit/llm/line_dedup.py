"""Dropping lines that several documents share, such as menus and notices.

Every line gets a key: the line without white space at its ends, A-Z as a-z. The
lines of all documents are exploded to 128-bit hashes of their keys, documents
are counted for each hash, and a line found in enough documents stays only in
the first of them. Each text is then put together from the stretches between
its dropped lines.

The texts themselves are moved once, to meet the positions of their dropped
lines. A line that a large share of the corpus holds does not gather in one task:
such lines are few by their very share, so they are sent to all tasks.

A null or empty text is one empty line. Documents are ordered by key, null first,
and rows with equal keys by text; each row counts as a document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import with_row_key
from churnkit.session import reliable_checkpoint

#: A line with more than one in this many of all lines is sent to all tasks, so
#: these are fewer than this many.
COMMON_SHARE = 2000

_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z as a-z."""
    line = F.btrim(line, F.lit(_SPACE))
    plain = F.octet_length(line) == F.char_length(line)  # lower() is faster and right for ASCII alone
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def _line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """(row, at, h1, h2) for every line whose key is long enough."""
    lines = documents.select("row", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.filter(F.octet_length("line") >= min_chars).select("row", "at", line_key(F.col("line")).alias("line"))
    return lines.filter(F.char_length("line") >= min_chars).select(
        "row", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


def repeated_lines(documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """(row, dropped) for documents (row, text) that lose lines: their positions in order."""
    line, lines = ["h1", "h2"], reliable_checkpoint(_line_hashes(documents, min_chars))
    shared = reliable_checkpoint(
        lines.groupBy(*line).agg(F.count_distinct("row").alias("documents"), F.min("row").alias("first"),
                                 F.count("*").alias("lines"))
        .filter(F.col("documents") >= min_documents))
    common = F.col("lines") > lines.count() / COMMON_SHARE
    everywhere = F.broadcast(shared.filter(common).select(*line, "first"))
    found = lines.join(everywhere, line).unionByName(
        lines.join(everywhere, line, "left_anti").join(shared.filter(~common).select(*line, "first"), line))
    return (found.filter(F.col("row") != F.col("first"))
            .groupBy("row").agg(F.array_sort(F.collect_list("at")).alias("dropped")))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped positions, joined."""
    def stretch(i):
        begin = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        end = F.when(i == F.size(dropped), F.size(lines)).otherwise(F.get(dropped, i))
        return F.slice(lines, begin + 1, end - begin)
    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch)), "\n")


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10,
                        min_documents: int = 2) -> DataFrame:
    """Add n_lines, n_dropped and kept, the text without its repeated lines.

    Lines of at least ``min_chars`` characters found in at least ``min_documents``
    documents stay in the first of them. Columns of the new names are replaced,
    all others stay.
    """
    inner = [f"c{i}" for i in range(len(df.columns))]
    names = dict(zip(inner, df.columns))
    key, text = inner[df.columns.index(key)], inner[df.columns.index(text)]
    documents = with_row_key(df.toDF(*inner), key, text)
    whole = F.coalesce(F.col(text), F.lit(""))
    found = repeated_lines(documents.select(F.col("_row").alias("row"), whole.alias("text")), min_chars, min_documents)
    lines = F.split(whole, "\n")
    return documents.join(found, documents["_row"] == found["row"], "left").select(
        *[F.col(c).alias(name) for c, name in names.items() if name not in ("n_lines", "n_dropped", "kept")],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), whole).otherwise(_without(lines, F.col("dropped"))).alias("kept"))
