"""Judge URLs by rules for hosts and paths, and carry blocks over to other names of a page.

A rule such as ``example.org/es/`` fits its host, all subdomains, and paths that start like
its own; the longest rule that fits a URL decides.  Redirects and canonical links say that
two URLs lead to one page.  They are the links of a graph whose connected components, found
by a distributed union-find, are the names of one page each: a URL without a rule is
blocked if any other name of its page is.  A rule that allows a URL itself always holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.components import connected_components
from depotflow.llm.stored import stored

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

LINK_TAG = re.compile(r"<(?:link|meta)\b[^>]*>", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
REFRESH = re.compile(r"\s*\d*\s*[;,]?\s*url\s*=\s*['\"]?([^'\"]+)", re.IGNORECASE)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def usual_address(url: Column) -> Column:
    """The address to which sites redirect the usual variants of a URL: no scheme, ``www.`` or
    ``m.``, slash at the end, fragment or tracking parameter.  Empty if the URL has no host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda part: (part != "") & ~part.startswith("utm_")), "&")
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    address = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(host != "", address).otherwise("")


def declared_addresses(url: str | None, html: str) -> Iterator[str]:
    """Absolute URLs that a page names as its canonical address or redirects to."""
    for tag in LINK_TAG.findall(html):
        given = {name.lower(): unescape(a or b or c) for name, a, b, c in ATTRIBUTE.findall(tag)}
        target = None
        if tag[1:5].lower() == "link" and "canonical" in given.get("rel", "").lower().split():
            target = given.get("href")
        elif given.get("http-equiv", "").lower() == "refresh" and (found := REFRESH.match(given.get("content", ""))):
            target = found[1]
        if target:
            try:
                yield urljoin(url or "", target.strip())
            except ValueError:  # the page names something that is no URL
                continue


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for the canonical links and redirects in the html of ``pages`` (url, html)."""

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(url, to) for url, html in zip(batch["url"], batch["html"]) for to in declared_addresses(url, html)]
            yield pd.DataFrame(found, columns=["url", "target"])

    linked = pages.where(F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|http-equiv"))
    return linked.select("url", "html").mapInPandas(read, "url string, target string")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict): the longest of ``rules`` (rule, verdict) for each URL that has one."""
    split = rules.select(
        "rule", "verdict",
        F.substring_index("rule", "/", 1).alias("rule_host"),
        F.expr("substring(rule, char_length(substring_index(rule, '/', 1)) + 1)").alias("rule_path"),
    )
    labels = split.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]))
    known = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fits = known.select("url", "path", F.explode(hosts).alias("rule_host")).join(split, "rule_host")
    longest = F.max_by(F.struct("rule", "verdict"), F.struct(F.char_length("rule"), "rule"))
    return fits.where(F.col("path").startswith(F.col("rule_path"))).groupBy("url").agg(longest.alias("best")).select("url", "best.*")


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for each distinct URL of ``urls`` (url).

    ``links`` (url, target) are known redirects and canonical links; variants that sites usually
    redirect count as linked too.  ``rules`` are (rule, verdict), with verdict ``allow`` or ``block``.
    A URL without a rule has a NULL rule and is blocked if a URL connected with it is; targets
    that are no URL of ``urls`` are judged as well and pass blocks on.  NULL URLs are left out."""
    links = links.where("url is not null and target is not null").select("url", "target")
    known = stored(urls.select("url").union(links.select("url")).union(links.select("target")).where("url is not null").distinct())
    ruled = stored(fitting_rules(known, rules))
    # the two slashes tell an address from a URL, so that no URL is taken for its own address
    address = F.concat(F.lit("//"), usual_address(F.col("url")))
    edges = links.union(known.select("url", address).where(address != "//"))
    components = connected_components(edges.toDF("a", "b")).toDF("url", "component")
    blocked = ruled.where("verdict = 'block'").join(components, "url").select("component").distinct()
    aliases = components.join(blocked, "component").select("url", F.lit("block").alias("passed_on"))
    return (
        urls.select("url").where("url is not null").distinct()
        .join(ruled, "url", "left").join(aliases, "url", "left")
        .select("url", "rule", F.coalesce("verdict", "passed_on", F.lit("allow")).alias("verdict"))
    )


def filter_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    Redirects and canonical links are read from the html.  A URL that is NULL or has no ``://`` has
    an empty host and path and, like any URL without rule or blocked alias, is allowed.  Repeated
    rows give their results each, and other columns are ignored."""
    verdicts = judge_urls(pages.select("url"), page_links(pages), rules)
    url = F.col("url")
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict and deciding rule for the URL of every page, by ``RULES``."""
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    return filter_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), rules)
