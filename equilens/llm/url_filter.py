"""URL filtering in which redirects and canonical links carry decisions to aliases.

Rules name a host and the start of a path. A URL that fits no rule takes the
decision of the addresses it is equivalent to: those joined to it by a declared
canonical link, a page-level redirect, or the same canonical form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilens.llm.common import connected_components
from equilens.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A decision (``allow`` or ``block``) for a host with all its subdomains and a start of the path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

#: Query parameters that do not change what an address shows.
_TRACKING = r"(?:^|&)(?:utm_[^&=]*|ref|fbclid|gclid)(?:=[^&]*)?"
_CANONICAL = [
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty if there is none."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_form(url: Column) -> Column:
    """The address without scheme, ``www.`` or ``m.``, fragment, tracking parameters, ``.html`` and last slash.

    Null for texts that are no address.
    """
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "^&", "")
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:\.html?|/)$", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def linked_address(host: Column, path: Column, link: Column) -> Column:
    """The whole address that a page's link leads to; null for links that are no web address or stay on the page."""
    outside = F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
    no_page = (link == "") | link.startswith("#") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:")
    query = F.regexp_extract(link, r"(?s)^[^?#]*(\?[^#]*)", 1)
    steps = F.regexp_extract(link, r"(?s)^([^?#]*)", 1)
    folder = F.regexp_extract(path, "(?s)^(.*/)", 1)
    steps = F.when(steps == "", path).when(steps.startswith("/"), steps).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), steps))
    steps = F.when(steps.rlike(r"/\.\.?$"), F.concat(steps, F.lit("/"))).otherwise(steps)

    def walk(at: Column, step: Column) -> Column:
        up = F.slice(at, 1, F.greatest(F.size(at) - 1, F.lit(0)))
        return F.when(step == ".", at).when(step == "..", up).otherwise(F.concat(at, F.array(step)))

    # The first step is the empty text before the first slash.
    walked = F.aggregate(F.slice(F.split(steps, "/"), 2, F.length(steps) + 1), F.array().cast("array<string>"), walk)
    inside = F.concat(F.lit("http://"), host, F.when(steps != "", F.lit("/")).otherwise(""), F.array_join(walked, "/"), query)
    return outside.when(~no_page & (host != ""), inside)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The name and verdict of the longest rule that fits, as a struct; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judged_urls(
    pages: DataFrame,
    rules: list[Rule] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    otherwise: str = "allow",
    redirects: DataFrame | None = None,
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row.

    Where no rule fits, the aliases decide: allowed if a rule allows any of
    them, else blocked if a rule blocks any, else ``otherwise``. A null URL or
    one without ``://`` has an empty host and path, no aliases, and the last verdict.
    Aliases are equal canonical forms, canonical links and refreshes that the
    pages declare, and the rows of ``redirects`` (``source, target``: whole addresses).
    """
    url = F.col(url_col)
    declared = [F.nullif(F.regexp_extract(html_col, pattern, 1), F.lit("")) for pattern in _CANONICAL]
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        canonical_form(url).alias("form"),
        F.array_compact(F.array(*declared)).alias("declared"),
    ).withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    links = rows.where("form IS NOT NULL").select("host", "path", "form", F.explode("declared").alias("link"))
    links = links.select("form", linked_address(F.col("host"), F.col("path"), F.col("link")).alias("address"))
    if redirects is not None:
        links = links.union(redirects.select(canonical_form(F.col("source")), "target"))
        # The source of a redirect may be no page, but rules decide on it too.
        links = links.union(redirects.select(canonical_form(F.col("source")), "source"))
    target = F.col("address")
    links = links.select("form", canonical_form(target).alias("target"), matching_rule(host_of(target), path_of(target), rules).alias("own"))
    roots = connected_components(links, "form", "target")
    # The verdicts of each address known under any name; max picks nothing, block or allow in this order.
    rank = F.when(F.col("own.verdict") == "allow", 2).when(F.col("own.verdict") == "block", 1).otherwise(0)
    names = rows.select("form", rank.alias("rank")).union(links.select("target", rank)).where("form IS NOT NULL")
    names = names.groupBy("form").agg(F.max("rank").alias("rank")).join(roots, F.col("form") == F.col("node"), "left")
    names = names.select("form", "rank", F.coalesce("root", "form").alias("root"))
    classes = names.groupBy("root").agg(F.max("rank").alias("decision"))
    decisions = names.select("form", "root").join(classes, "root").select("form", "decision")
    aliases = F.when(F.col("decision") == 2, "allow").when(F.col("decision") == 1, "block").otherwise(otherwise)
    return rows.join(decisions, "form", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", aliases).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision for the URL of every page."""
    return judged_urls(read_table(spark, data_dir, "pages"))
