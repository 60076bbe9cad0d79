"""Benchmark passages, URL verdicts, perplexity rules and the two classifiers."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm import language_id, quality
from churnkit.llm.decontamination import drop_contaminated, find_contamination
from churnkit.llm.queries import URL_RULES
from churnkit.llm.url_rules import judge_urls, mine_url_rules
from corpus_pipeline import known_language
from tests.llm.made_up import documents, frame, sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_benchmark_passages(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, n)) for i, n in enumerate([30, 12, 10, 4, 1, 25])] + [(6, None), (7, " ,"), (8, "Été déjà")]
    rows = documents(n=20)
    rows += [(1000, "start " + items[0][1] + " end"), (1001, items[1][1].upper()), (1002, items[3][1] + " " + items[3][1]),
             (1003, " ".join(items[5][1].split()[3:12])), (1004, " ".join(items[5][1].split()[3:13]) + "!"), (1005, "été Été déjà")]
    rows.append(rows[-1])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for doc_id, text in rows:
        words, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            own = plain_words(passage)
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k:k + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(item)
        expected.append((doc_id, len(words), len(hit), sorted(found)))
    got = find_contamination(frame(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got) == sorted(expected)
    clean = sorted(doc_id for doc_id, _, hit, _ in expected if not hit)
    assert sorted(r.doc_id for r in drop_contaminated(frame(spark, rows), benchmark).collect()) == clean
    assert find_contamination(frame(spark, rows), benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_url_rules(spark):
    cases = {
        "https://a.org/x": ("a.org", "/x", "org/", "allow"),
        "http://Example.org/es/1?q=/a": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://m.example.org/en/12#top": ("m.example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "http://b.com?x=/de/": ("b.com", "", None, "allow"),
        "no scheme.com/de/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://x.net/a://b.com/de/": ("x.net", "/a://b.com/de/", None, "allow"),
    }
    rng = random.Random(2)
    # Made up: pages of one host word with one file ending are unwanted, others rarely.
    labelled = [(f"http://{h}.net/en/{i}.{e}", (h, e) == ("bets", "php") or rng.random() < 0.05)
                for i in range(1500) for h, e in [(rng.choice(["bets", "news"]), rng.choice(["php", "html"]))]]
    rules = mine_url_rules(spark.createDataFrame([*labelled, ("http://n.net", None)], "url string, unwanted boolean"), min_confidence=0.9)
    assert [set(r.tokens) for r in rules.collect()] == [{"host:bets", "file:php"}]
    cases["http://free-bets.net/q/7.php"] = ("free-bets.net", "/q/7.php", None, "block")
    cases["http://free-bets.net/q/7.html"] = ("free-bets.net", "/q/7.html", None, "allow")
    pages = spark.createDataFrame([(u, "mine") for u in [*cases, None]], "url string, verdict string")
    fixed = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    got = judge_urls(pages, fixed, rules).collect()
    assert len(got) == len(cases) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]


def test_languages_of_held_out_texts(spark, small_dir, medium_dir):
    network = language_id.learn_languages(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    held_out = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "und"), (-2, "", "und"), (-3, "12 34!", "und")], held_out.schema)
    got = language_id.identify_languages(held_out.union(odd), network).collect()
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id < 0)
    assert sum(r.lang == r.lang_pred for r in got) > 0.97 * len(got)
    nothing = language_id.learn_languages(held_out.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(held_out, nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Made up: one text in 100,000 has a language of its own.
    rare = F.col("doc_id") == 77
    df = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("plain words").alias("text")).withColumn(
        "lang", F.when(rare, "xx").otherwise("en"))
    assert language_id.learn_languages(df).languages == ["en", "xx"]


def test_language_stage_keeps_texts_with_letters(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    with_letters = documents.filter(F.col("text").rlike(r"\p{L}")).count()
    unknown = documents.withColumn("lang", F.lit(None).cast("string"))
    assert known_language(spark, unknown, small_dir).count() == with_letters > 0
    # Made up: one German text is marked as English.
    wrong = documents.filter("lang = 'de' and n_chars > 500").agg(F.min("doc_id")).first()[0]
    marked = documents.withColumn("lang", F.when(F.col("doc_id") == wrong, "en").otherwise(F.col("lang")))
    stay = known_language(spark, marked, small_dir)
    assert stay.count() == with_letters
    assert stay.filter(F.col("doc_id") == wrong).first().lang == "de"


def test_quality_of_held_out_texts(spark, medium_dir):
    texts = spark.read.parquet(f"{medium_dir}/documents.parquet").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id", "left")
    model = quality.learn_quality(texts.filter("doc_id % 2 = 0"))
    got = quality.score_quality(texts.filter("doc_id % 2 = 1 and quality is not null").drop("n_chars"), model).collect()
    good, bad = ([r.score for r in got if r.quality == q] for q in (1, 0))
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / len(good) / len(bad)
    assert ranked > 0.95
    assert quality.learn_quality(texts.limit(0)) is None
    odd = quality.score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_a_language_does_not_depend_on_the_texts_around(spark):
    rows = [(i, t, ("en", "xx")[i % 2]) for i, t in enumerate(["hello there and then", "zażółć gęślą jaźń", "ab", "x" * 130] * 8)]
    network = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    together = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1), network)
    apart = {}
    for text in {t for _, t, _ in rows}:
        apart[text] = language_id.identify_languages(spark.createDataFrame([(text,)], "text string"), network).first()
    for r in together.collect():
        assert (r.lang_pred, r.score) == (apart[r.text].lang_pred, pytest.approx(apart[r.text].score, abs=1e-6))
