"""Block and allow lists for URLs.

Every URL is expanded into the expressions a rule could have (host suffixes with path
prefixes). They meet the rules in an equi-join on the first four bytes of their SHA-256
digest; full digests confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.text_arrays import quoted


def url_host(url: Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: key, host, path, the rule that decides (or null) and the verdict.

    ``rules`` has rule (``host/path``; ``net/`` covers all of net) and verdict. A rule fits its
    host and all subdomains when the path starts with the rule's path. The longest rule wins;
    of repeated rules that disagree, ``block`` wins. A null or malformed URL has an empty host
    and path, fits no rule and gets ``default``. Rows with the same key stay separate rows.
    """
    rules = (
        rules.where(F.col("rule").contains("/"))
        .groupBy("rule").agg(F.max("verdict").alias("verdict"))
        .withColumn("rule_path", F.expr("substring(rule, instr(rule, '/'))"))
        .withColumn("digest", F.sha2("rule", 256))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    # A rule's path may end anywhere, so prefixes are taken at the lengths that rules have.
    lengths = [r[0] for r in rules.select(F.length("rule_path")).distinct().collect()]
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(quoted(key)).alias("key"),
        url_host(F.col(quoted(url))).alias("host"), url_path(F.col(quoted(url))).alias("path"),
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]),
        lambda p: p.isNotNull(),
    )
    expressions = (
        urls.withColumn("prefix", F.explode_outer(prefixes))
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("url_digest", F.sha2(F.concat("suffix", "prefix"), 256))
        .withColumn("url_short", F.substring("url_digest", 1, 8))
    )
    matched = expressions.join(
        rules, (F.col("url_short") == F.col("short")) & (F.col("url_digest") == F.col("digest")), "left"
    )
    best = F.max(F.struct(F.length("rule").alias("length"), F.col("rule"), F.col("verdict")))
    return (
        matched.groupBy("row", "key", "host", "path").agg(best.alias("best"))
        .select(
            F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
