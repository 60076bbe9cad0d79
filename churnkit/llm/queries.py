"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data folder) and returns one row for each document
or page, with production parameters.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import (chunk_bpe, decontamination, fill_in_middle, language_id, line_dedup, ngram_join,
                          quality, sharding, source_divergence, suffix_dedup, token_store, url_rules)
from churnkit.llm.sampling import fold
from churnkit.session import checkpoint_root, new_work_dir
from churnkit.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"

#: verdict, host and path of the fixed URL rules.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality; a third of them is held out of training."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out"))
    labels = _read(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.learn_quality(documents.filter(~F.col("held_out")).join(labels, "doc_id", "left"))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of them is held out of training."""
    documents = _read(spark, data_dir, "documents")
    network = language_id.learn_languages(documents.filter(fold("doc_id", 5) != 0))
    found = language_id.identify_languages(documents.select("doc_id", "text"), network)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to a token store and digest what it gives back."""
    store = new_work_dir(spark, "token-store")
    token_store.write_token_store(_read(spark, data_dir, "documents"), tokenizer_path(), store)
    return token_store.checksum_documents(token_store.read_token_store(spark, store))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 40 contiguous shards of near-equal bytes."""
    shards = sharding.assign_shards(_read(spark, data_dir, "documents"), 40)
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words inside passages of ten words of benchmark items."""
    found = decontamination.find_contamination(
        _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), window=10)
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def chunked_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents and digest ids and decoded texts."""
    encoded = chunk_bpe.encode_texts(_read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that occurs earlier in the corpus."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(documents, length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose word 5-grams are similar by 75 % or more."""
    return ngram_join.near_duplicates(_read(spark, data_dir, "documents"), size=5, percent=75)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of ten characters or more that an earlier document holds."""
    kept = line_dedup.drop_repeated_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vocabulary of every source with its language and its peers."""
    return source_divergence.audit_sources(_read(spark, data_dir, "documents"))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for filling in the middle, and put them back."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    moved = fill_in_middle.fill_in_middle(documents)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored_text().cast("binary"), 256).alias("restored_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    Pages are labelled by the document that their URL names: unwanted if it is
    toxic or of low quality.
    """
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    labels = _read(spark, data_dir, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted"))
    named = pages.withColumn("doc_id", F.regexp_extract(url_rules.url_path("url"), r"/(\d{1,18})[^/]*/?$", 1).try_cast("long"))
    mined = url_rules.mine_url_rules(named.join(labels, "doc_id"))
    fixed = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(pages, fixed, mined).select("page_id", "host", "path", "rule", "verdict")
