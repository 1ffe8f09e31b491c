"""URL verdicts from block and allow rules, carried over redirects and canonical links."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.components import connected_components
from scriptorium.llm.tables import keep_table

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL_TAG = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_TAG = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""
#: Query parameters that name a visitor's way to a page, not the page.
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*(?:&|$)"


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case; '' for a null url or one without '://'."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path up to '?', '#' or the end; '' for a null url or one without '://'."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def page_address(url: Column) -> Column:
    """One name for the forms of a url that servers redirect to each other.

    Scheme, fragment, tracking parameters and a slash at the end of the path are left out.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", ""), F.regexp_replace(query, "[?&]$", ""))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links (source, target) that pages declare: canonical link and refresh redirect."""
    canonical = F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 0), HREF, 1)
    refresh = F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), REFRESH_URL, 1)
    found = pages.select(F.col(url).alias("source"), F.explode(F.array(canonical, refresh)).alias("href")).where("href != ''")
    site = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*(?:[^?#]*/)?)", 1)
    target = (F.when(F.col("href").contains("://"), F.col("href"))
              .when(F.col("href").startswith("//"), F.concat(F.lit("http:"), "href"))
              .when(F.col("href").startswith("/"), F.concat(site, "href"))
              .otherwise(F.concat(F.regexp_replace(folder, "([^/])$", "$1/"), "href")))
    return found.select("source", target.alias("target"))


def _ruled(spark: SparkSession, urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``urls`` (url) with host, path, and rule and ruling of the longest rule that fits, else null."""
    table = spark.createDataFrame([(h.lower(), p, v) for h, p, v in rules], "rule_host string, rule_path string, ruling string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    fits = named.withColumn("rule_host", F.explode(suffixes)).join(table, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = fits.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("size"), (F.col("ruling") == "allow").alias("allows"),
                                                  rule.alias("rule"), "ruling")).alias("best"))
    return named.join(best, "url", "left").select("url", "host", "path", "best.rule", "best.ruling")


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None,
               url: str = "url", html: str = "html", key: str = "page_id") -> DataFrame:
    """Rows (page_id, host, path, rule, verdict), one for each row of ``pages``.

    ``rules`` are (host, path, 'allow' or 'block'). A rule fits its host and all its
    subdomains where the url's path begins with the rule's path; the longest rule decides,
    and 'allow' between two of one length. A url without a rule shares the fate of its
    aliases: the pages joined to it by canonical links, refresh redirects, ``redirects``
    (source, target) or forms of one address. It is blocked if an alias is blocked by a
    rule and none is allowed by one; else it is allowed. Null urls, and urls without
    '://', have no host, no rule and no alias and are allowed.
    """
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = keep_table(spark, links.where("source is not null and target is not null").distinct(), "page-links")
    urls = pages.select(F.col(url).alias("url")).unionByName(links.select(F.col("target").alias("url"))).where("url is not null").distinct()
    ruled = keep_table(spark, _ruled(spark, urls, rules).withColumn("address", page_address(F.col("url"))), "ruled-urls")
    joined = links.select(page_address(F.col("source")).alias("a"), page_address(F.col("target")).alias("b")).where("a != '' and b != ''")
    alias = ruled.join(connected_components(spark, joined), F.col("address") == F.col("node"), "left").withColumn("alias", F.coalesce("component", "address"))
    fate = (alias.where("ruling is not null and alias != ''").groupBy("alias")
            .agg(F.when(F.bool_or(F.col("ruling") == "allow"), "allow").otherwise("block").alias("fate")))
    verdicts = (alias.join(fate, "alias", "left")
                .select("url", "rule", F.coalesce("ruling", "fate", F.lit("allow")).alias("verdict")))
    given = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"))
    return (given.join(verdicts, "url", "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", F.lit("allow")).alias("verdict")))
