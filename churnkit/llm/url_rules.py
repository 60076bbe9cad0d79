"""URL filtering by fixed rules and by association rules mined from labels.

FP-growth finds combinations of URL tokens (words of the host, first path
segment, file ending, names of query parameters) that go with unwanted pages.
Rules below a support or confidence are pruned. A rule is posted under its
rarest token, so a URL is compared only with rules posted under its own tokens.

Fixed rules name a host with its subdomains and a path prefix; the longest that
fits wins and overrides the mined rules. A URL that is null or has no ``://``
has an empty host and path, fits no rule and is allowed.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_UNWANTED = "label:unwanted"


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def url_tokens(url: str) -> Column:
    """Distinct tokens of a URL; those made of digits alone name single pages."""
    path, query = url_path(url), F.regexp_extract(_after_scheme(url), r"\?([^#]*)", 1)
    marked = lambda kind, words: F.transform(words, lambda w: F.concat(F.lit(kind), w))
    tokens = F.concat(
        marked("host:", F.split(url_host(url), r"[.\-]")),
        marked("path:", F.array(F.regexp_extract(path, r"^/([^/]*)/", 1))),
        marked("file:", F.array(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1))),
        marked("query:", F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))))
    return F.array_distinct(F.filter(tokens, lambda t: ~t.rlike(r":\d*$")))


def mine_url_rules(labelled: DataFrame, url: str = "url", unwanted: str = "unwanted",
                   min_support: float = 0.0005, min_confidence: float = 0.5, min_rows: int = 30) -> DataFrame:
    """Token combinations of unwanted URLs: tokens, confidence, support.

    A combination needs ``min_support`` of the labelled rows and ``min_rows`` of
    them at least. Labels that are null are left out. A rule is kept only if no smaller one
    with the same or a higher confidence is part of it.
    """
    baskets = (labelled.filter(F.col(unwanted).isNotNull())
               .select(F.concat(url_tokens(url), F.when(F.col(unwanted), F.array(F.lit(_UNWANTED)))
                                .otherwise(F.array().cast("array<string>"))).alias("items")))
    support = min(1.0, max(min_support, min_rows / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.filter(F.col("consequent")[0] == _UNWANTED)
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")).checkpoint()
    smaller = rules.select(F.col("tokens").alias("t"), F.col("confidence").alias("c"), F.explode("tokens").alias("token"))
    contained = (rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(smaller, "token")
                 .filter((F.size("t") < F.size("tokens")) & (F.col("c") >= F.col("confidence"))
                         & (F.size(F.array_except("t", "tokens")) == 0))
                 .select("tokens").distinct())
    return rules.join(contained, "tokens", "left_anti")


def judge_urls(pages: DataFrame, fixed: DataFrame, mined: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule (of ``fixed``, else null) and verdict to ``pages``.

    ``fixed`` has columns verdict, host and path; ``mined`` comes from
    ``mine_url_rules``. Each distinct URL is judged once.
    """
    urls = pages.select(F.col(url).alias("u")).filter("u is not null").distinct()
    parts = urls.select("u", url_host("u").alias("host"), url_path("u").alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (parts.select("u", "path", F.explode(suffixes).alias("h"))
            .join(fixed.select("verdict", F.col("host").alias("h"), F.col("path").alias("prefix")), "h")
            .filter(F.expr("startswith(path, prefix)"))
            .select("u", F.struct(F.length(F.concat("h", "prefix")).alias("n"), F.concat("h", "prefix").alias("rule"),
                                  "verdict").alias("fixed"), F.lit(None).cast("double").alias("confidence")))
    tokens = urls.select("u", url_tokens("u").alias("has")).select("u", "has", F.explode("has").alias("token"))
    often = tokens.groupBy("token").agg(F.count("*").alias("n"))
    posted = (mined.select("tokens", "confidence", F.explode("tokens").alias("token")).join(often, "token")
              .groupBy("tokens", "confidence").agg(F.min(F.struct("n", "token"))["token"].alias("token")))
    blocked = (tokens.join(posted, "token").filter(F.size(F.array_except("tokens", "has")) == 0)
               .select("u", F.lit(None).cast(fits.schema["fixed"].dataType).alias("fixed"), "confidence"))
    verdicts = (fits.unionByName(blocked).groupBy("u")
                .agg(F.max("fixed").alias("fixed"), F.max("confidence").alias("confidence"))
                .select("u", F.col("fixed.rule").alias("rule"), F.coalesce(
                    "fixed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict")))
    kept = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.join(verdicts, pages[url] == verdicts["u"], "left")
            .select(*kept, F.coalesce(url_host(url), F.lit("")).alias("host"), F.coalesce(url_path(url), F.lit("")).alias("path"),
                    verdicts["rule"], F.coalesce(verdicts["verdict"], F.lit("allow")).alias("verdict")))
