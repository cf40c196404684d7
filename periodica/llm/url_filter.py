"""Allow and block decisions for pages, carried over redirects and canonical links.

Rules name a host and the start of a path; a rule fits its host and all subdomains, and the
longest fitting rule decides. Pages without a rule follow their aliases: addresses that
redirects or canonical links connect are one resource. If a rule allows any page of it, all
of it is allowed; else, if a rule blocks one, all of it is blocked. Anything else is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
# Tags that name another address of the page: canonical links and immediate redirects.
_LINK_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REDIRECT_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _part(url: Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, number), F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty where there is no host."""
    return _part(url, 2)


def _without_dots(path: Column) -> Column:
    """The path after following its ``.`` and ``..`` steps."""
    done = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(
        step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.when(path.contains("/."), F.array_join(done, "/")).otherwise(path)


def address_of(url: Column) -> Column:
    """Host, path and query: equal for addresses that differ in scheme or fragment only."""
    return F.concat(host_of(url), F.regexp_replace(_without_dots(path_of(url)), "/$", ""), _part(url, 3))


def page_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses that a redirect or a canonical link of ``pages`` connects."""
    tags = F.concat(
        F.transform(F.regexp_extract_all("html", F.lit(_LINK_TAG), 0), lambda t: F.regexp_extract(t, _HREF, 1)),
        F.transform(F.regexp_extract_all("html", F.lit(_REDIRECT_TAG), 0), lambda t: F.regexp_extract(t, _REFRESH, 1)))
    # In HTML an ampersand in an address is written as an entity.
    url, target = F.col("url"), F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&")
    site = F.regexp_extract(url, r"(?s)\A(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract(url, r"(?s)\A(.*?:)//", 1)
    full = (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("#"), url)
            .when(target.startswith("?"), F.concat(site, path_of(url), target))
            .otherwise(F.concat(site, F.regexp_replace(path_of(url), "[^/]*$", ""), target)))
    return (pages.where("html IS NOT NULL AND url LIKE '%://%'").select("url", F.explode(tags).alias("target"))
            .where("target <> ''").select(address_of(url).alias("a"), address_of(full).alias("b")))


def fitting_rule(rules, value) -> Column:
    """``value(verdict, rule)`` of the longest rule that fits ``host`` and ``path``; else null."""
    chosen = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        chosen = F.when(fits & F.col("path").startswith(path), value(verdict, host + path)).otherwise(chosen)
    return chosen


def judge_pages(pages: DataFrame, links: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    ``links`` holds pairs ``a, b`` of addresses (see :func:`address_of`). A url that is null
    or has no ``://`` has an empty host and path, no rule and no aliases, and is allowed.
    Repeated rows are judged each for itself. Other columns are ignored.
    """
    judged = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.when(F.col("url").contains("://"), address_of(F.col("url"))).alias("address"))
    judged = (judged.withColumn("rule", fitting_rule(rules, lambda _, rule: F.lit(rule)))
              .withColumn("ruled", fitting_rule(rules, lambda verdict, _: F.lit(verdict))))
    aliases = connected_components(links)
    decided = (judged.where("ruled IS NOT NULL").select(F.col("address").alias("node"), "ruled")
               .join(aliases, "node").groupBy("component").agg(F.min("ruled").alias("inherited")))
    inherited = aliases.join(decided, "component").select(F.col("node").alias("address"), "inherited")
    return judged.join(inherited, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "inherited", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the ``pages`` table, with the links that the pages themselves state."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_pages(pages, page_links(pages))
