"""Allow and block rules for URLs, found through their rarest literal token.

A rule names a host and the start of a path, for example ``example.net/en/``.
It fits that host and its subdomains when the path starts with the rule's path;
``*`` in a path stands for any characters.  Most rules fit no given URL, so each
rule is filed under the one of its tokens that is rarest among the URLs at hand.
A URL looks up only its own tokens, and only the rules found that way run their
regular expression.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = "[^A-Za-z0-9]+"

#: Rules are configuration and travel to every task; above this many, split the list.
MOST_RULES = 1_000_000


class Rule(NamedTuple):
    verdict: str
    text: str


#: Language sections and hosts of the crawl that are kept or left out.
CRAWL_RULES = (
    Rule("block", "net/"),
    Rule("allow", "example.net/en/"),
    Rule("block", "example.com/de/"),
    Rule("allow", "org/fr/"),
)


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_pattern(text: str) -> str:
    """Regular expression over host and path joined."""
    host, slash, path = text.partition("/")
    quoted = ".*".join(map(re.escape, (slash + path).split("*")))
    return rf"(?s)^(?:[^/]*\.)?{re.escape(host.lower())}{quoted}"


def whole_tokens(text: str) -> list[str]:
    """Tokens that every fitting URL holds whole: not next to ``*`` or at the open end of the path."""
    host, slash, path = text.partition("/")
    closed = re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", slash + path)
    return sorted({*re.findall("[A-Za-z0-9]+", host.lower()), *closed})


def _table(spark: SparkSession, rows: list[Column]) -> DataFrame:
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Verdict of the longest fitting rule for every URL.

    Returns ``id_column``, ``host``, ``path``, ``rule`` and ``verdict``, one row
    for each input row.  Without a fitting rule, ``rule`` is null and the verdict
    is ``otherwise``; so it is for a null URL or one without ``://``, whose host
    and path are empty.  Of equally long rules the first listed wins.  Repeated
    rows and ids stay apart; other columns are not read.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can travel to every task")
    spark = pages.sparkSession
    urls = pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    tokens = F.array_distinct(F.split(F.concat("host", "path"), SEPARATORS))
    if not rules:
        return urls.select(F.col("id").alias(id_column), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))

    # The longest rule gets the highest rank, so the best fit is a plain maximum.
    order = sorted(range(len(rules)), key=lambda i: (len(rules[i].text), -i))
    ranked = [(rank, rules[i]) for rank, i in enumerate(order)]
    listed = _table(spark, [F.struct(F.lit(r).alias("rank"), F.lit(x.text).alias("rule"), F.lit(x.verdict).alias("verdict"), F.lit(rule_pattern(x.text)).alias("pattern")) for r, x in ranked])
    # Without a whole token a rule is filed under the empty token, which every URL looks up.
    filed = _table(spark, [F.struct(F.lit(r).alias("rank"), F.lit(t).alias("token")) for r, x in ranked for t in whole_tokens(x.text) or [""]])

    seen = urls.select(F.explode(tokens).alias("token")).join(F.broadcast(filed.select("token").distinct()), "token").groupBy("token").count()
    rarest = filed.join(F.broadcast(seen), "token", "left").groupBy("rank").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
    index = listed.select("rank", "pattern").join(rarest, "rank")

    looked_up = urls.withColumn("row", F.monotonically_increasing_id()).withColumn("token", F.explode(F.array_union(tokens, F.array(F.lit("")))))
    fits = F.expr("regexp_like(concat(host, path), pattern)")
    best = looked_up.join(F.broadcast(index), "token", "left").groupBy("row", "id", "host", "path").agg(F.max(F.when(fits, F.col("rank"))).alias("rank"))
    judged = best.join(F.broadcast(listed.drop("pattern")), "rank", "left")
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def crawl_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages the host and language-section rules allow."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), CRAWL_RULES)


#: The same verdicts, for this fixed list, stated as one scan.
CRAWL_VERDICTS_SQL = r"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
    FROM pages
), ruled AS (
    SELECT *, CASE
        WHEN (host = 'example.net' OR suffix(host, '.example.net')) AND starts_with(path, '/en/') THEN 'example.net/en/'
        WHEN (host = 'example.com' OR suffix(host, '.example.com')) AND starts_with(path, '/de/') THEN 'example.com/de/'
        WHEN (host = 'org' OR suffix(host, '.org')) AND starts_with(path, '/fr/') THEN 'org/fr/'
        WHEN (host = 'net' OR suffix(host, '.net')) AND starts_with(path, '/') THEN 'net/'
    END AS rule
    FROM urls
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""
