"""Block lists for URLs that also reach the other addresses of a blocked page.

Rules name a host and the start of a path; the longest that fits decides. Pages
without a rule inherit a block from any page they are equivalent to: redirects
and canonical links are edges of a graph, and a block reaches its whole
component. A rule of the page itself always goes first, so what is explicitly
allowed stays allowed. All steps are SQL expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.words import ascii_lower

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for ``place``: a host with all subdomains, and the start of a path."""

    verdict: str
    place: str


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://`` or for NULL."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """The path with its first slash, without query and fragment; empty without ``://`` or for NULL."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``place`` and ``verdict``; NULL if none does."""
    fits = []
    for rule in sorted(rules, key=lambda rule: -len(rule.place)):
        rule_host, slash, rule_path = rule.place.partition("/")
        within = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        fits.append(F.when(within & F.startswith(path, F.lit(slash + rule_path)),
                           F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<place:string,verdict:string>"))


def address(url: Column) -> Column:
    """One spelling for the addresses that sites redirect to each other.

    Scheme, ``www.`` and ``m.``, fragment, ``.html`` and a last slash make no
    difference. The query does, as it often names the page. Without a host there
    is no address.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(F.regexp_replace(url_path(url), r"/$", ""), r"\.html?$", "")
    return F.when(host != "", F.concat(host, path, F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]+)", 1)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """URLs of pages, ``a``, and those they redirect to or call canonical, ``b``."""
    source, target = F.col("_url"), F.col("_to")
    links = (pages.select(F.col(url).alias("_url"), F.explode(F.array(
        F.regexp_extract(F.col(html), _CANONICAL, 1), F.regexp_extract(F.col(html), _REFRESH, 1))).alias("_to"))
        .where(F.length("_to") > 0).withColumn("_to", F.replace("_to", F.lit("&amp;"), F.lit("&"))))
    # Links may leave out the scheme, or the host too.
    full = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target).when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
            .when(F.startswith(target, F.lit("/")), F.concat(F.lit("http://"), url_host(source), target))
            .when(F.startswith(target, F.lit("#")), source)
            .when(F.startswith(target, F.lit("?")), F.concat(F.lit("http://"), url_host(source), url_path(source), target))
            .otherwise(F.concat(F.lit("http://"), url_host(source), F.regexp_extract(url_path(source), "^(.*/)?", 0), target)))
    return links.select(source.alias("a"), full.alias("b"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``links`` holds pairs ``a``, ``b`` of equivalent URLs as :func:`page_links` finds
    them; redirect logs can be added. Rules also judge URLs that only links name, so a
    block reaches pages that lead to a blocked one outside of ``pages``. Pages that neither a rule nor an
    equivalent page blocks are allowed, those without an address too. Columns of
    these names are replaced.
    """
    judged = (pages.drop("host", "path", "rule", "verdict")
              .withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
              .withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("_address", address(F.col(url))))
    components = connected_components(links.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b")))
    ends = links.select(F.explode(F.array("a", "b")).alias("_end"))
    ends = ends.select(address(F.col("_end")).alias("_address"), fitting_rule(url_host(F.col("_end")), url_path(F.col("_end")), rules).alias("_rule"))
    blocked = judged.select("_address", "_rule").unionByName(ends).where("_rule.verdict = 'block'").select("_address").distinct()
    group = F.coalesce("component", "_address")
    reached = (blocked.join(components, F.col("_address") == F.col("node"), "left").select(group.alias("component")).distinct())
    members = components.join(reached, "component", "left_semi").select("node")
    inherited = blocked.select(F.col("_address").alias("node")).unionByName(members).distinct().select(F.col("node").alias("_node"), F.lit(True).alias("_inherits"))
    return (judged.join(inherited, F.col("_address") == F.col("_node"), "left")
            .withColumn("rule", F.col("_rule.place"))
            .withColumn("verdict", F.coalesce(F.col("_rule.verdict"), F.when(F.col("_inherits"), "block"), F.lit("allow")))
            .drop("_rule", "_address", "_node", "_inherits"))
