"""URL filtering with block decisions that follow a page to its aliases.

Host and path rules decide first. Pages no rule speaks about take the
decision of their redirect class: all addresses connected by redirects or
canonical links are one page under several names, so a block on one name
holds for all, unless one is explicitly allowed. Nothing else joins two
addresses, however alike they look.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Allow or block a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Lower-cased host after the first "://"; empty for NULL or no "://"."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for NULL or no "://"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL. For curated lists of up to some hundred rules."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def address_key(url: Column) -> Column:
    """The address as it is requested: with its query, without the fragment; NULL when the URL has no host.

    An empty path is requested as "/".
    """
    host, path = host_of(url), path_of(url)
    scheme = F.lower(F.regexp_extract(url, r"^(?s:(.*?))://", 1))
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(host != "", F.concat(scheme, F.lit("://"), host, F.when(path == "", F.lit("/")).otherwise(path), query))


def declared_target(html: Column) -> Column:
    """What a page names as its canonical address or refreshes to, as written; NULL if none."""

    def first_tag(name: str, attribute: str) -> Column:
        # Whole tags first, without looking back, so that broken pages take no longer than others.
        tags = F.regexp_extract_all(html, F.lit(rf"(?i)<{name}\b[^<>]*+>"), F.lit(0))
        return F.get(F.filter(tags, lambda tag: tag.rlike(rf"(?i)\b{attribute}\b")), F.lit(0))

    canonical = F.regexp_extract(first_tag("link", "rel=[\"']?canonical"), r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(first_tag("meta", "http-equiv=[\"']?refresh"), r"(?i)\burl=[\"']?([^\"'\s>]+)", 1)
    return F.coalesce(F.nullif(canonical, F.lit("")), F.nullif(refresh, F.lit("")))


def absolute_url(target: Column, base: Column) -> Column:
    """``target`` as seen from the page ``base``: with its scheme, host and folder where it has none, and no dot segments.

    NULL if a relative target has no base with a host, or is of another kind, such as "mailto:".
    """
    scheme = F.regexp_extract(base, r"^(?s:(.*?))://", 1)
    root = F.when(host_of(base) != "", F.regexp_extract(base, r"^(?s:.*?)://[^/?#]*", 0))
    path = path_of(base)
    folder = F.when(path == "", F.lit("/")).otherwise(F.regexp_extract(path, r"^(?s:.*)/", 0))
    own = F.regexp_extract(target, r"^[^?#]*", 0)
    rest = F.substr(target, F.length(own) + 1)
    full = F.when(own == "", path).when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    parts = F.split(F.regexp_replace(full, r"/\.{1,2}$", "$0/"), "/")
    kept = F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))))
    resolved = F.when(full == "", full).otherwise(F.concat(F.lit("/"), F.array_join(kept, "/")))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.when(root.isNotNull(), F.concat(scheme, F.lit(":"), target)))
            .when(target.startswith("#"), F.when(root.isNotNull(), F.concat(F.regexp_extract(base, "^[^#]*", 0), target)))
            .when(~target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(root, resolved, rest)))


def url_verdicts(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None,
                 url: str = "url", html: str = "html", default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every page.

    A fitting rule decides (the longest wins). Otherwise the page's redirect
    class decides: "allow" if a rule allows one of its addresses, else
    "block" if a rule blocks one, else ``default``. Links come from canonical
    and refresh tags in ``html`` and from ``redirects`` (src, dst URLs, for
    example from a crawl log); their targets are judged by the rules even when they
    are not pages themselves. Pages without a host have no aliases. Repeated
    and NULL rows are judged like any other; input columns named like an
    added one are replaced.
    """
    made = ("host", "path", "rule", "verdict")
    judged = (pages.withColumns({"_key": address_key(F.col(url)), "_host": host_of(F.col(url)),
                                 "_path": path_of(F.col(url)), "_target": absolute_url(declared_target(F.col(html)), F.col(url))})
              .withColumn("_own", best_rule(F.col("_host"), F.col("_path"), rules)))
    links = judged.select(F.col(url).alias("src"), F.col("_target").alias("dst")).filter("dst IS NOT NULL")
    if redirects is not None:
        links = links.unionByName(redirects.select("src", "dst"))
    edges = links.select(address_key(F.col("src")).alias("src"), address_key(F.col("dst")).alias("dst"))
    classes = connected_components(edges).withColumnsRenamed({"node": "_key", "component": "_class"})

    linked = links.select(F.explode(F.array("src", "dst")).alias("u"))
    named = linked.select(address_key(F.col("u")).alias("_key"),
                          best_rule(host_of(F.col("u")), path_of(F.col("u")), rules)["verdict"].alias("v"))
    votes = (judged.select("_key", F.col("_own.verdict").alias("v")).unionByName(named)
             .filter("_key IS NOT NULL AND v IS NOT NULL")
             .groupBy("_key").agg(F.min("v").alias("v")))  # "allow" sorts before "block"
    by_class = (votes.join(classes, "_key", "left").groupBy(F.coalesce("_class", "_key").alias("_class"))
                .agg(F.min("v").alias("_inherited")))
    members = classes.join(by_class, "_class").select("_key", "_inherited")
    alone = votes.join(classes, "_key", "left_anti").select("_key", F.col("v").alias("_inherited"))
    inherited = members.unionByName(alone)
    return (judged.join(inherited, "_key", "left")
            .select(*[c for c in pages.columns if c not in made], F.col("_host").alias("host"),
                    F.col("_path").alias("path"), F.col("_own.rule").alias("rule"),
                    F.coalesce("_own.verdict", "_inherited", F.lit(default)).alias("verdict")))
