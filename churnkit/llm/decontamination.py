"""Finding benchmark passages in documents by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words (an item shorter
than a window is one window of its own size). A document contains a window only
if it contains the window's rarest word, so that one word is the window's
prefix: words are ordered by their frequency over all documents, and only
occurrences of prefix words are joined. A candidate must leave room for the
whole window before and after the word, and is then compared word by word.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
A-Z count as a-z. Null and empty texts have no words and match nothing. Rows
that repeat in every respect get equal results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.session import reliable_checkpoint

#: Benchmark windows up to this many are sent to all executors (some 150 bytes
#: each); beyond it Spark joins them by shuffling.
BROADCAST_WINDOWS = 200_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def benchmark_words(text: str) -> Column:
    """The words of a text column as an array; null has none."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, size: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the items: window, length and the items that hold it."""
    last = F.greatest(F.size("words") - size, F.lit(0))
    starts = F.sequence(F.lit(0), last)
    return (benchmark.select(F.col(item).alias("item"), benchmark_words(text).alias("words"))
            .filter(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .withColumn("length", F.size("window")))


def _by_rarest_word(windows: DataFrame, documents: DataFrame, text: str) -> DataFrame:
    """Add each window's rarest word in ``documents`` and its offset."""
    words = windows.select(F.posexplode("window").alias("offset", "word"), "window")
    vocabulary = words.select("word").distinct()
    vocabulary = F.broadcast(vocabulary) if vocabulary.count() <= BROADCAST_WINDOWS else vocabulary
    frequency = (documents.select(F.explode(benchmark_words(text)).alias("word"))
                 .join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n")))
    rarest = (words.join(frequency, "word", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")))
    return (windows.join(rarest, "window").filter("rarest.n > 0")
            .select("window", "items", "length", "rarest.word", "rarest.offset"))


def _passages(documents: DataFrame, benchmark: DataFrame, window: int, item: str, item_text: str) -> DataFrame:
    """(k, s, items, n_hit) for documents (key, text) that hold a window; s is the text's hash."""
    windows = reliable_checkpoint(_by_rarest_word(benchmark_windows(benchmark, window, item, item_text), documents, "text"))
    windows = F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows
    start = F.col("at") - F.col("offset")
    hits = (documents.select("key", F.xxhash64("text").alias("same"), benchmark_words("text").alias("words"))
            .select("key", "same", "words", F.posexplode("words").alias("at", "word"))
            .join(windows, "word")
            .filter((start >= 0) & (start + F.col("length") <= F.size("words")))
            .filter(F.slice("words", start + 1, F.col("length")) == F.col("window"))
            .select("key", "same", start.alias("start"), "length", "items"))
    covered = F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    return (hits.groupBy("key", "same")
            .agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select(F.col("key").alias("k"), F.col("same").alias("s"), "items",
                    F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                       key: str = "doc_id", text: str = "text", item: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """(key, n_words, n_hit, items) for every document.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark
    window; ``items`` lists the items with occurring windows.
    """
    documents = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = _passages(documents, benchmark, window, item, item_text)
    counted = documents.select("key", F.xxhash64("text").alias("same"), F.size(benchmark_words("text")).cast("long").alias("n_words"))
    return (counted.join(found, F.col("key").eqNullSafe(F.col("k")) & (F.col("same") == F.col("s")), "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id",
                      text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    plain = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = _passages(plain, benchmark, window, item, item_text)
    return documents.join(found, documents[key].eqNullSafe(found["k"]) & (F.xxhash64(documents[text]) == found["s"]), "left_anti")
