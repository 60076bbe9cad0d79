"""From raw documents to token ids: the stages a training corpus passes through.

Every stage takes (spark, documents, data folder) and returns the documents that
stay, with the same columns; the last one returns token ids. ``run`` stores each
stage's result as Parquet below ``spark.checkpoint.dir`` before the next begins.

Null and empty texts leave at the first stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import chunk_bpe, decontamination, language_id, ngram_join, suffix_dedup
from churnkit.llm.queries import tokenizer_path
from churnkit.session import new_work_dir
from churnkit.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and give the others their predicted language.

    Where no text has a language to learn from, ``lang`` stays as it is.
    """
    network = language_id.learn_languages(docs)
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, network, prediction="_language", score="_share")
    return (found.filter(F.col("_language") != language_id.UNKNOWN)
            .withColumn("lang", F.col("_language")).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents whose word 5-grams are similar by 75 % or more."""
    return ngram_join.keep_first_of_groups(docs, size=5, percent=75)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; drop texts of which nothing is left."""
    cut = suffix_dedup.remove_repeats(docs, length=100, whole_characters=True)
    text = F.col("kept").cast("string")
    return (cut.filter((F.col("n_removed") == 0) | text.rlike(r"\S"))
            .withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")), window=10)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return chunk_bpe.encode_texts(docs.select("doc_id", "text"), tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = new_work_dir(spark, "pipeline-" + name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
