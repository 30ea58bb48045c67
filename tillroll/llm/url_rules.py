"""Allow and block lists for web pages, by host and path.

Every URL is expanded into the suffixes of its host (``a.b.org``, ``b.org``,
``org``) and the prefixes of its path that end in a slash. Their short hashes
are joined with those of the rules; a full digest of host and path then
confirms each match, and the longest matching rule decides.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.store import read_table

#: (host, path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

URL_VERDICTS_SQL = r"""
WITH cut AS (
  SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), parts AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM cut
), judged AS (
  SELECT *, CASE
    WHEN (host = 'example.net' OR host LIKE '%.example.net') AND path LIKE '/en/%' THEN 'example.net/en/'
    WHEN (host = 'example.com' OR host LIKE '%.example.com') AND path LIKE '/de/%' THEN 'example.com/de/'
    WHEN (host = 'org' OR host LIKE '%.org') AND path LIKE '/fr/%' THEN 'org/fr/'
    WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/%' THEN 'net/'
  END AS rule FROM parts
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _short_hash(host: Column, path_head: Column) -> Column:
    return F.hash(host, path_head)


def _occurrences(column: str, sign: str) -> Column:
    return F.length(column) - F.length(F.replace(F.col(column), F.lit(sign), F.lit("")))


def _to_last_slash(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _host_suffixes(host: Column, most: int) -> Column:
    """Ends of a host with up to ``most`` labels."""
    labels = F.split(F.substring_index(host, ".", -most), r"\.", -1)
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n), "."))


def _path_heads(path: Column, most: int) -> Column:
    """Starts of a path with 0 to ``most`` slashes, each up to and with its last one."""
    slashes = F.least(F.size(F.split(path, "/", -1)) - 1, F.lit(most))
    counts = F.sequence(F.lit(0), slashes)
    return F.transform(counts, lambda n: F.when(n > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/"))).otherwise(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path; the longest rule
    wins, and of equally long ones ``block``. Pages that no rule fits get a
    null rule and the ``default`` verdict. A null URL, or one without ``://``,
    has an empty host and path. Repeated pages are judged one by one.
    """
    keyed = rules.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        _short_hash(F.col("host"), _to_last_slash(F.col("path"))).alias("key"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
    )
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    # No rule fits longer ends of a host or starts of a path than the rules have themselves.
    labels, slashes = rules.select(F.max(_occurrences("host", ".")) + 1, F.max(_occurrences("path", "/"))).first()
    suffixes, heads = _host_suffixes(F.col("host"), labels or 1), _path_heads(F.col("path"), slashes or 0)
    expanded = urls.withColumn("suffix", F.explode(suffixes)).withColumn("head", F.explode(heads))
    matched = expanded.withColumn("key", _short_hash(F.col("suffix"), F.col("head"))).join(keyed, "key", "left")
    start = F.substring(F.col("path"), F.lit(1), F.length("rule_path"))
    fits = F.sha2(F.concat_ws("\n", F.col("suffix"), start), 256) == F.col("digest")
    name = F.concat("rule_host", "rule_path")
    best = F.when(fits, F.struct(F.length(name), F.col("rule_verdict").alias("verdict"), name.alias("rule")))
    return (
        matched.groupBy("row", "page_id", "host", "path")
        .agg(F.max(best).alias("best"))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the allow and block lists let through."""
    return judge_urls(read_table(spark, tables_dir, "pages"), rule_table(spark))
