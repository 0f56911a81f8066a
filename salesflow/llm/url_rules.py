"""Allow and block rules for addresses, extended to their aliases.

Addresses that redirect to each other or name the same canonical address are one resource.
They are the connected components of a graph of such links. An address follows its own rule;
one without a rule is allowed if any alias is explicitly allowed, else blocked if any is
blocked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.components import components
from salesflow.llm.tables import kept

#: Query parameters that name where a visitor came from, not what is shown.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid)=[^&]*"


def host(url: Column) -> Column:
    """From the first `://` to `/`, `?`, `#` or the end, with A-Z as a-z; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


#: `www.` or `m.` before a name that can be a site of its own: not before `com` or `co.uk`.
_SAME_SITE = r"^(?:www|m)\.(?!(?:ac|co|com|edu|gov|net|or|org)\.[a-z]{2}$)(?=[^.]+\.)"


def canonical(url: Column, across_hosts: bool = True) -> Column:
    """The address that a site's redirects usually lead to: https, no fragment or tracking parameters,
    no `.html` or slash at the end and, `across_hosts`, no `www.` or `m.`. NULL without a host."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}$"))), "&")
    return F.when(host(url) != "", F.concat(
        F.lit("https://"), F.regexp_replace(host(url), _SAME_SITE, "") if across_hosts else host(url), F.regexp_replace(path(url), r"(?:\.html|/)$", ""),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _without_dots(path: Column) -> Column:
    """The path with its `.` and `..` segments carried out."""
    parts = F.split(path, "/")
    left = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(part == ".", done).otherwise(
        F.concat(done, F.array(part))))
    end = F.when(path.rlike(r"/\.\.?$"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.concat(F.lit("/"), F.array_join(F.concat(left, end), "/"))).otherwise(path)


def resolved(target: Column, url: Column) -> Column:
    """The address that a link on the page `url` leads to. NULL if it stays on the page, is no web
    address (`mailto:`), or is relative on a page without a host."""
    to = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    base = F.when(path(url) == "", F.lit("/")).otherwise(path(url))
    full = F.when(to == "", base).when(F.startswith(to, F.lit("/")), to).otherwise(
        F.concat(F.regexp_replace(base, r"[^/]*$", ""), to))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^(?:#|$|[A-Za-z][A-Za-z0-9+.-]*:)") | (host(url) == ""), None)
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
            .otherwise(F.concat(F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), _without_dots(full),
                                F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1))))


def aliases(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links (`source`, `target`, `declared`): from each page's address to the canonical address that
    the page declares and to where it refreshes, and, not `declared` but inferred from their form, from
    all of these to where their sites usually redirect them. Relative targets start from the page's
    address. NULLs give no link."""
    tag = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel=["']?canonical\b[^>]*>""", 0)
    declared = F.regexp_extract(tag, r"""(?is)\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        html, r"""(?is)<meta\b[^>]*http-equiv=["']?refresh\b[^>]*?url=([^"'\s>]+)""", 1)
    named = F.filter(F.array(declared, refresh), lambda t: t != "")
    named = pages.select(F.col(url).alias("source"), F.explode_outer(named).alias("target"))
    named = named.withColumn("target", resolved(F.col("target"), F.col("source")))
    links = F.array(*(F.struct(F.col(a).alias("source"), b.alias("target"), F.lit(declared).alias("declared")) for a, b, declared in (
        ("source", F.col("target"), True), ("source", canonical(F.col("source")), False), ("target", canonical(F.col("target")), False))))
    return named.select(F.inline(links)).where("source != target").groupBy("source", "target").agg(F.max("declared").alias("declared"))


def own_rule(host: str, path: str, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct<length, allow, rule>, or NULL. A rule fits its host
    and all subdomains, where the path begins with its own; allow wins between equal lengths."""
    listed = F.array(*(F.struct(F.lit(len(h + p)).alias("length"), F.lit(verdict == "allow").alias("allow"),
                                F.lit(h + p).alias("rule"), F.lit(h).alias("host"), F.lit(p).alias("path"))
                       for verdict, h, p in rules))
    fitting = F.filter(listed, lambda r: ((F.col(host) == r["host"]) | F.endswith(F.col(host), F.concat(F.lit("."), r["host"])))
                       & F.startswith(F.col(path), r["path"]))
    return F.array_max(fitting)


def judge(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """Adds `host`, `path`, `rule` (the address's own, else NULL), `verdict` (allow or block) and
    `inherited` (whether an alias decided) to each row.

    `rules` are (verdict, host, path), up to some hundreds; `links` are (source, target). NULL and
    addresses without a host have no rule and are allowed. Rows with one address get equal
    verdicts. Columns with the added names are replaced, all others pass through."""
    def ruled(frame: DataFrame, url: str) -> DataFrame:
        return (frame.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
                .withColumn("_own", own_rule("host", "path", rules)))

    groups = kept(components(links, "source", "target"), "aliases")
    decided = ruled(groups, "node").where("_own is not null").groupBy("component").agg(F.max("_own.allow").alias("_allow"))
    by_alias = kept(groups.join(decided, "component").select(F.col("node").alias("_url"), "_allow"), "alias-verdicts")
    pages = ruled(pages.drop("rule", "verdict", "inherited"), url)
    out = pages.join(by_alias, pages[url] == by_alias["_url"], "left").drop("_url")
    own, inherited = F.col("_own.allow"), F.col("_own").isNull() & F.col("_allow").isNotNull()
    return (out.withColumn("rule", F.col("_own.rule")).withColumn("inherited", inherited)
            .withColumn("verdict", F.when(F.coalesce(own, "_allow", F.lit(True)), "allow").otherwise("block"))
            .drop("_own", "_allow"))
