"""URL filtering by host and path rules, in DataFrame operations only.

Every URL is expanded into the expressions a rule could be written as: each
suffix of its host, combined with each prefix of its path.  Expressions meet
the rules in an equi-join on the first bytes of their SHA-256 digest, which
keeps the rule side small enough to travel; the full digest then confirms the
match, and the longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.llm.common import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_HEX = 8
ALLOW, BLOCK = "allow", "block"

#: Rules of the crawl: (host, path, verdict).  A rule covers its host and all subdomains.
CRAWL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def url_host(url: Column) -> Column:
    """Host part, A-Z lower-cased; empty for NULL or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path part up to the query or fragment; empty for NULL or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``(host, path, verdict)`` rules as a DataFrame."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path``, ``verdict``; a rule fits its host and
    every subdomain when the path of the URL starts with the rule's path.
    The longest rule (host and path together, then host, then text order)
    wins; of two equal rules with different verdicts, ``block`` does.  With
    no fitting rule, ``rule`` is NULL and ``verdict`` is ``default``.  NULL
    and malformed URLs have an empty host and path and fit no rule.  Repeated
    rows stay repeated; columns of ``pages`` named like a new column are
    replaced.

    The expansion makes (labels of the longest rule) x (different path lengths
    among the rules) expressions per URL at most; only these two are read to
    the driver.
    """
    sizes = rules.agg(F.collect_set(F.length(F.coalesce("path", F.lit("")))).alias("paths"), F.max(F.size(F.split("host", r"\."))).alias("labels")).first()
    lengths, longest = sizes.paths, max(1, sizes.labels or 1)
    carried = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(*carried).alias("_page"),
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
    )
    labels = F.split("host", r"\.")
    # No rule is longer than this many labels, so no longer end of the host can match.
    last = F.least(F.size(labels), F.lit(longest))
    ends = F.slice(labels, F.size(labels) - last + 1, last)
    suffixes = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(ends, i, last), "."))
    reach = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (
        rows.select("*", F.explode_outer(suffixes).alias("_suffix"))
        .select("*", F.explode_outer(reach).alias("_n"))
        .withColumn("_digest", F.sha2(F.concat_ws("\n", "_suffix", F.substring("path", F.lit(1), F.col("_n"))), 256))
        .withColumn("_short", F.when(F.col("_n").isNotNull() & (F.col("host") != ""), F.substring("_digest", 1, PREFIX_HEX)))
    )
    listed = rules.where(F.col("host").isNotNull() & (F.col("host") != "")).select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("_rule"),
        F.length("host").alias("_host_length"),
        F.col("verdict").alias("_verdict"),
        F.sha2(F.concat_ws("\n", F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit(""))), 256).alias("_full"),
    ).withColumn("_short", F.substring("_full", 1, PREFIX_HEX))
    confirmed = F.col("_digest") == F.col("_full")
    order = F.struct(F.length("_rule"), F.col("_host_length"), F.col("_rule"), (F.col("_verdict") == BLOCK))
    best = F.max_by(F.struct("_rule", "_verdict"), F.when(confirmed, order))
    judged = expressions.join(listed, "_short", "left").groupBy("_row").agg(
        F.first("_page").alias("_page"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("_best")
    )
    return judged.select(
        "_page.*", "host", "path",
        F.col("_best._rule").alias("rule"),
        F.coalesce("_best._verdict", F.lit(default)).alias("verdict"),
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the crawl rules on every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, rule_table(spark, CRAWL_RULES)).drop("url")


#: The verdicts stated as SQL: every rule tried on every page, the longest kept.
JUDGE_PAGES_SQL = """
WITH rules(host, path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
  SELECT page_id,
         coalesce(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
), hits AS (
  SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
  FROM parts p LEFT JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM hits
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC NULLS LAST) = 1
"""
