"""URL filter: host and path rules, and decisions that spread over redirects and canonical links."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import materialized, read_raw

#: (host, path, verdict); a rule covers its host, all subdomains, and every path that starts with its own.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

LINK_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
COMMENT = r"(?s)<!--.*?-->"
#: Where a refresh tag leads if it does so at once.
AT_ONCE = r"(?is)\bcontent\s*=\s*[\"']?\s*0+\s*[;,]\s*url\s*=\s*[\"']?([^\"'\s>;]+)"
#: Query parameters that name a visit, not a page.
TRACKING = r"(?<=[?&])(utm_\w+|ref|fbclid|gclid)=[^&#]*&?"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """Text between ``://`` and the next /, ? or #, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ? or #."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What different spellings of a page's URL have in common: no scheme, fragment, tracking or trailing signs."""
    rest = F.regexp_replace(F.regexp_replace(_after_scheme(url), r"(?s)#.*$", ""), TRACKING, "")
    return F.concat(host_of(url), F.regexp_replace(F.regexp_replace(rest, r"^[^/?#]*", ""), r"[/?&]+$", ""))


def _matching(host: Column, path: Column, rules: list[tuple[str, str, str]], value) -> Column:
    """``value(rule)`` of the longest matching rule, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule[0]) | host.endswith("." + rule[0])) & path.startswith(rule[1])
        found = F.when(fits, value(rule)).otherwise(found)
    return found


def _without_dots(url: Column) -> Column:
    """A URL whose path has no more steps up (..) or on the spot (.)."""
    steps = F.split(F.regexp_extract(url, r"^[^:]*://[^/?#]*([^?#]*)", 1), "/")
    kept = F.aggregate(steps, F.expr("cast(array() as array<string>)"), lambda path, step: F.when(step == ".", path).when(
        step == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1)))).otherwise(F.concat(path, F.array(step))))
    whole = F.concat(F.regexp_extract(url, r"^[^:]*://[^/?#]*", 0), F.array_join(kept, "/"), F.regexp_extract(url, r"(?s)[?#].*$", 0))
    return F.when(F.instr(url, "/.") > 0, whole).otherwise(url)


def _target(tag: Column, url: Column, pattern: str) -> Column:
    """Absolute URL that a tag points to, or null."""
    link = F.trim(F.regexp_replace(F.regexp_extract(tag, pattern, 1), "&amp;", "&"))
    root = F.regexp_extract(url, r"^[^:]*://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"^[^:]*://[^/?#]*(?:/[^?#]*/|/)?", 0)
    absolute = F.when(link == "", None).when(F.instr(link, "://") > 0, link).when(link.startswith("//"), F.concat(F.lit("http:"), link)) \
        .when(link.startswith("/"), F.concat(root, link)).otherwise(F.concat(F.rtrim(folder, F.lit("/")), F.lit("/"), link))
    return _without_dots(absolute)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, decided_by) for every row of ``pages`` (page_id, url, html, ...).

    A page that a rule matches gets the verdict of the longest one.  Others
    share the decision of their aliases: addresses joined by canonical links
    and immediate redirects in the pages' HTML, by ``redirects`` (from_url,
    to_url) if given, or by differing only in scheme, fragment and tracking
    parameters.  One explicitly allowed alias makes them allowed; else one
    blocked alias makes them blocked; pages without either are allowed.
    Null URLs and URLs without ``://`` have empty host and path and are allowed.
    """
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .withColumn("rule", _matching(F.col("host"), F.col("path"), rules, lambda r: F.lit(r[0] + r[1]))) \
        .withColumn("ruling", _matching(F.col("host"), F.col("path"), rules, lambda r: F.lit(r[2]))) \
        .withColumn("address", address(F.col("url")))
    url, html = F.col("url"), F.regexp_replace("html", COMMENT, "")
    links = pages.select("url", F.explode(F.array(
        _target(F.regexp_extract(html, LINK_TAG, 0), url, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"),
        _target(F.regexp_extract(html, REFRESH_TAG, 0), url, AT_ONCE))).alias("target")) \
        .where("url is not null and target is not null")
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    ruling = lambda end: _matching(host_of(F.col(end)), path_of(F.col(end)), rules, lambda r: F.lit(r[2]))
    edges = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"), ruling("url").alias("ruling_a"), ruling("target").alias("ruling_b"))
    edges = materialized(edges.where("a != '' and b != ''"), "aliases")
    groups = connected_components(edges).withColumnRenamed("node", "address")

    def rooted(addresses: DataFrame) -> DataFrame:
        return addresses.join(groups, "address", "left").withColumn("root", F.coalesce("root", "address"))

    # Rules judge whole URLs: an address has lost the slash at its end.
    ruled = judged.select("address", "ruling").union(edges.select("a", "ruling_a")).union(edges.select("b", "ruling_b")) \
        .where("ruling is not null and address != ''").groupBy("address").agg(F.min("ruling").alias("ruling"))
    known = rooted(ruled).groupBy("root").agg(F.min("ruling").alias("shared"))  # "allow" comes before "block"
    open_ = judged.where("ruling is null and address != ''").select("address").distinct()
    spread = rooted(open_).join(known, "root").select("address", "shared")
    return judged.join(spread, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", "shared", F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "rule").when(F.col("shared").isNotNull(), "alias").otherwise("default").alias("decided_by"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every stored page."""
    return filter_urls(read_raw(spark, data_dir, "pages"))
