"""URL filtering with decisions that follow redirects.

A rule allows or blocks a host, its subdomains and a path prefix. A URL takes
the verdict of its longest fitting rule. URLs that no rule fits take over the
decisions on their aliases: redirects and canonical links join pages into
components, and a component with a blocked member blocks the rest, unless an
explicit allow rule fits one of them.

Null URLs and URLs without ``://`` have an empty host and path, fit no rule
and have no alias; they are allowed. Repeated rows are judged alike. An empty
table gives an empty result.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.components import connected_components
from threadlens.llm.storage import settled


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest fitting rule as a struct ``length, verdict_rank, rule, verdict``, or null.

    Rules are looked up by each suffix of the host, so their number does not
    slow the search. Of equally long rules an allow rule wins.
    """
    by_host: dict[str, list[Column]] = {}
    for rule in rules:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict {rule.verdict!r}")
        by_host.setdefault(rule.host, []).append(
            F.struct(
                F.lit(len(rule.host) + len(rule.path)).alias("length"),
                F.lit(int(rule.verdict == "allow")).alias("allows"),
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.path).alias("path"),
                F.lit(rule.verdict).alias("verdict"),
            )
        )
    if not by_host:
        raise ValueError("no rules")
    table = F.create_map(*[x for h, found in by_host.items() for x in (F.lit(h), F.array(*found))])
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    found = F.flatten(F.filter(F.transform(suffixes, lambda s: F.try_element_at(table, s)), lambda x: x.isNotNull()))
    return F.array_max(F.filter(found, lambda r: F.startswith(path, r["path"])))


def page_address(url: Column) -> Column:
    """The one form of all URLs of a page.

    Scheme and host are in lower case and an empty path is ``/``. The fragment
    is left out: it names a place in a page and not another page.
    """
    root = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0)
    rest = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*([^#]*)", 1)
    return F.when(
        F.contains(url, F.lit("://")) & (root != ""),
        F.concat(
            F.translate(root, string.ascii_uppercase, string.ascii_lowercase),
            F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest)),
        ),
    ).otherwise(F.regexp_extract(url, r"^[^#]*", 0))


def resolved(target: Column, page: Column) -> Column:
    """The absolute address that ``target`` names within ``page``, by RFC 3986.

    Empty targets name the page itself. Without a host in either the result has none.
    """
    root = F.regexp_extract(page, r"^[^/?#]*://[^/?#]*", 0)
    path = F.regexp_extract(page, r"^[^/?#]*://[^/?#]*([^?#]*)", 1)
    query = F.regexp_extract(page, r"^[^?#]*(\?[^#]*)", 1)
    folder = F.regexp_extract(path, r"^.*/", 0)
    whole = (
        F.when(F.rlike(target, F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*:")), target)
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(root, r"^[^/]*", 0), target))
        .when(F.startswith(target, F.lit("/")), F.concat(root, target))
        .when(F.startswith(target, F.lit("?")), F.concat(root, path, target))
        .when(F.rlike(target, F.lit("^(#|$)")), F.concat(root, path, query, target))
        .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), target))
    )
    # The lambda has the address computed once, however often it is used.
    dots = r"^[^?#]*/\.\.?(/|\?|#|$)"
    return F.transform(F.array(whole), lambda w: F.when(F.rlike(w, F.lit(dots)), _without_dots(w)).otherwise(w))[0]


def _without_dots(url: Column) -> Column:
    """The URL with the steps ``.`` and ``..`` of its path taken."""
    parts = r"^([^/?#]*://[^/?#]*)/([^?#]*)(.*)$"
    steps = F.split(F.regexp_extract(url, parts, 2), "/")
    # A last step that is dots names a folder, which ends in a slash.
    steps = F.when(F.element_at(steps, -1).isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.concat(F.regexp_extract(url, parts, 1), F.lit("/"), F.array_join(taken, "/"), F.regexp_extract(url, parts, 3))


_TAG = r"(?is)<{tag}\b(?=[^>]*\b{key}\s*=\s*[\"']?{value}\b)[^>]*?\b{found}"


def alias_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``a, b``: page addresses joined by a canonical link or an HTML redirect.

    Relative targets are resolved against the page's ``<base>``, if it has one, or its URL.
    """
    canonical = _TAG.format(tag="link", key="rel", value="canonical", found=r"href\s*=\s*[\"']?([^\"'\s>]+)")
    refresh = _TAG.format(tag="meta", key="http-equiv", value="refresh", found=r"url\s*=\s*[\"']?([^\"'\s>]+)")
    base = r"(?is)<base\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    html, url = F.col(html_column), F.col(url_column)
    plain = lambda found: F.replace(found, F.lit("&amp;"), F.lit("&"))
    targets = F.array(F.regexp_extract(html, canonical, 1), F.regexp_extract(html, refresh, 1))
    return (
        pages.where(F.contains(url, F.lit("://")))
        .select(url.alias("page"), html.alias("html"), F.explode(targets).alias("target"))
        .where(F.col("target") != "")
        .select("page", plain(F.col("target")).alias("target"), plain(F.regexp_extract("html", base, 1)).alias("base"))
        .select("page", "target", resolved(F.col("base"), F.col("page")).alias("base"))
        .select(page_address(F.col("page")).alias("a"), page_address(resolved(F.col("target"), F.col("base"))).alias("b"))
        .where(F.contains("b", F.lit("://")))
    )


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    redirects: DataFrame | None = None,
) -> DataFrame:
    """One row per page: ``id, host, path, rule, verdict, alias_verdict``.

    ``redirects`` may give further alias edges ``a, b`` (URLs), such as those
    a crawler logged; ``b`` may be relative to ``a``. ``rule`` is null where no rule fits; ``alias_verdict``
    is what the page's component decides, null if nothing.
    """
    links = alias_links(pages, url_column, html_column)
    if redirects is not None:
        links = links.unionByName(redirects.select(page_address(F.col("a")).alias("a"), page_address(resolved(F.col("b"), F.col("a"))).alias("b")))
    members = settled(connected_components(links), "aliases")
    decided = members.select(
        "component_id", fitting_rule(url_host(F.col("node")), url_path(F.col("node")), rules).alias("r")
    ).where(F.col("r").isNotNull())
    # "allow" sorts before "block", so the smallest verdict lets an allow rule win.
    decisions = decided.groupBy("component_id").agg(F.min("r.verdict").alias("alias_verdict"))
    aliases = members.join(decisions, "component_id").select("node", "alias_verdict")

    url = F.col(url_column)
    judged = pages.select(
        F.col(id_column).alias("id"),
        page_address(url).alias("address"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    ).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, F.col("address") == F.col("node"), "left").select(
        "id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        "alias_verdict",
    )
