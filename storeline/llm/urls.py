"""Allow and block rules for page addresses, carried over to aliases.

A page is often reached by several addresses.  Redirects, canonical links and
the page's own canonical address tie them together; connected components over
these links are the groups of aliases.  An address that no rule fits takes the
decision of its aliases: allow if a rule allows one of them, else block if a
rule blocks one, else allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.components import connected_components
from storeline.llm.tables import read
from storeline.session import cut_lineage

#: (verdict, host, path): fits the host and all its subdomains where the path starts alike.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Query parameters that tell where a visitor came from, not what the page shows.
TRACKING = r"(utm_[a-z]+|ref|gclid|fbclid)=[^&#]*"

_LINK = r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*>"
_HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``; empty without one."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_address(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, mobile or www host, tracking parameters, fragment or final slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, rf"(^|(?<=&)){TRACKING}(&|$)", ""), "&$", "")
    place = F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), r"(/|\.html?)$", ""))
    return F.when(url.contains("://"), F.concat(place, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def without_dots(place: Column) -> Column:
    """A path that starts with ``/``, with its ``.`` and ``..`` parts followed."""
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    step = lambda done, part: F.when(part == ".", done).when(part == "..", up(done)).otherwise(F.concat(done, F.array(part)))
    return F.array_join(F.aggregate(F.split(place, "/"), F.array().cast("array<string>"), step), "/")


def absolute(link: Column, url: Column) -> Column:
    """A link on the page ``url`` as a full address; null for schemes without a host, such as ``mailto:``, and for relative links where ``url`` has no host."""
    folder = F.when(path(url) == "", F.lit("/")).otherwise(F.regexp_replace(path(url), r"[^/]*$", ""))
    start = F.when(link.startswith("/"), F.lit("")).when(link.startswith("?"), path(url)).otherwise(folder)
    place = without_dots(F.concat(start, F.regexp_extract(link, r"^[^?#]*", 0)))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (host(url) == ""), F.lit(None))
        .when(link.startswith("#"), url)
        .otherwise(F.concat(F.lit("http://"), host(url), place, F.regexp_extract(link, r"[?#].*$", 0)))
    )


def alias_links(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b) of addresses that show the same page: canonical links, redirects in the page, and ``redirects`` (from_url, to_url)."""
    url = F.col("url")
    canonical = F.regexp_extract(F.regexp_extract("html", _LINK, 0), _HREF, 1)
    refresh = F.regexp_extract("html", _REFRESH, 1)
    found = F.transform(F.filter(F.array(canonical, refresh), lambda x: x != ""), lambda x: absolute(x, url))
    ends = F.concat(F.array(canonical_address(url)), F.transform(found, canonical_address))
    links = pages.select(url.alias("a"), F.explode(ends).alias("b"))
    if redirects is not None:
        sent = redirects.select(F.col("from_url").alias("a"), F.col("to_url").alias("b"))
        links = links.union(sent).union(sent.select("a", canonical_address(F.col("a")))).union(sent.select("b", canonical_address(F.col("b"))))
    return links.where("a is not null and b is not null and a != b")


def matched_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``addresses`` (host, path, ...) x ``rules`` (verdict, rule_host, rule_path) -> with rule, rule_verdict of the longest rule that fits.

    Hosts meet rules by equality of a host suffix, as deep as the longest rule
    host goes.
    """
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    places = addresses.select("host", "path").distinct()
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -k) for k in range(1, depth + 1)]))
    fit = places.withColumn("rule_host", F.explode(suffixes)).join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = fit.groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best"))
    return addresses.join(best, ["host", "path"], "left").select(*addresses.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict"))


def judged_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``pages`` (page_id, url, html) -> page_id, host, path, rule, verdict.

    A null url, or one without ``://``, has an empty host and path; no rule
    fits it and it has no aliases, so it is allowed.  Repeated rows are judged
    alike, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    own = cut_lineage(matched_rules(pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")), rules))
    groups = connected_components(alias_links(pages, redirects))
    known = groups.join(own.where("rule is not null").select(F.col("url").alias("node"), "rule_verdict"), "node")
    decided = known.groupBy("component").agg(F.min("rule_verdict").alias("group_verdict"))  # "allow" comes before "block"
    inherited = groups.join(decided, "component").select(F.col("node").alias("url"), "group_verdict")
    return own.join(inherited, "url", "left").select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "group_verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules and its aliases."""
    rules = spark.createDataFrame(RULES, "verdict string, rule_host string, rule_path string")
    return judged_pages(read(spark, root, "pages"), rules)
