"""Allow and block rules for URLs.

Each URL is expanded into the host suffixes and path folders that a rule could
name. The first 32 bits of their digests are joined with those of the rules;
the whole digest, the rule's path and the precedence of the rules are checked
on the few rows that match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.llm.tables import read_table

#: (host, path, verdict): a rule fits its host and all subdomains where the path starts with its own.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, in ASCII lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.regexp_count(path, F.lit("/"))


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", *,
               otherwise: str = "allow") -> DataFrame:
    """Apply the longest fitting rule to every URL.

    ``rules`` has the columns host, path and verdict. Returns one row per row
    of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (host and path, null
    if none fits) and ``verdict`` (the rule's, else ``otherwise``). Of fitting
    rules of one length, a blocking one wins. A null URL, or one without
    ``://``, has an empty host and path. Repeated URLs are judged once.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
                         F.regexp_extract("path", "(?s)^.*/", 0).alias("folder"))
    labels, depth = rules.agg(F.max(F.regexp_count("rule_host", F.lit(r"\."))) + 1, F.max(_slashes(F.col("folder")))).first()
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", "folder"), 256))

    urls = (pages.select(F.col(url).alias("url")).filter("url is not null").distinct()
            .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")))
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.lit(labels or 1), F.regexp_count("host", F.lit(r"\.")) + 1)),
                           lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    folders = F.transform(F.sequence(F.lit(0), F.least(F.lit(depth or 0), _slashes(F.col("path")))),
                          lambda k: F.when(k == 0, "").otherwise(
                              F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), k), F.lit("/"))))
    named = (urls.withColumn("suffix", F.explode(suffixes)).withColumn("part", F.explode(folders))
             .select("url", "path", F.sha2(F.concat("suffix", "part"), 256).alias("own")))
    short = lambda digest: F.substring(digest, 1, PREFIX_HEX_DIGITS)
    # Digests have one length, so starting with one means being equal; an equality would become a join key itself.
    fits = (short(F.col("own")) == short(F.col("digest"))) & F.col("own").startswith(F.col("digest")) \
        & F.col("path").startswith(F.col("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = (named.join(rules, fits)
            .groupBy("url").agg(F.max(F.struct(F.length(rule), F.col("verdict") == "block", rule.alias("rule"),
                                               "verdict")).alias("best")))
    # Null URLs match nothing; a key of their own each keeps them out of one task.
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                       F.coalesce(url, F.concat(F.lit("\0"), F.xxhash64(page_id))).alias("key"))
    return (own.join(best.withColumnRenamed("url", "key"), "key", "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by :data:`RULES`."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
