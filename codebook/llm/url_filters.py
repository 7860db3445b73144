"""Blocks and allows web pages by URL rules, with decisions carried over to aliases of a page.

DataFrame operations only.  Pages that redirect to one another, or name one
another as canonical, are one page under several addresses.  Connected components
over these links pass a block on to addresses without a rule of their own.  An
address that a rule allows stays allowed, and so do the aliases of an allowed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codebook.llm.components import connected_components
from codebook.llm.tables import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Where a page declares another address: a canonical link, in either attribute order, or an immediate refresh.
LINKS = [r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""",
         r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""]
#: Parameters of an address that do not change the page.
TRACKING = r"^(utm_[^=]*|gclid|fbclid)(=|$)"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next slash, question mark or hash, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    Rules are (host and path prefix, allow or block), such as ("example.com/de/",
    "block").  A rule fits its host and all subdomains.  Of two rules with the
    same text, allow wins.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0], r[1] == "allow")):
        domain, slash, prefix = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def url_query(url: Column) -> Column:
    """What follows the first question mark up to a hash, without parameters that only track visitors; else empty."""
    parts = F.split(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), "&")
    return F.coalesce(F.array_join(F.filter(parts, lambda part: (part != "") & ~part.rlike(TRACKING)), "&"), F.lit(""))


def without_dots(path: Column) -> Column:
    """A path with its parts . and .. resolved."""
    parts = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done).otherwise(F.array_append(done, part)))
    return F.when(path.contains("/."), F.array_join(parts, "/")).otherwise(path)


def address(url: Column) -> Column:
    """One form for addresses that serve one page: no scheme, www., m., hash, .html, final slash or tracking parameters.

    www. and m. go only where a whole domain is left.
    """
    query = url_query(url)
    return F.concat(F.regexp_replace(url_host(url), r"^(www|m)\.(?=[^.]+\.)", ""),
                    F.regexp_replace(without_dots(url_path(url)), r"(\.html?|/+)$", ""),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def absolute(link: Column, page: Column) -> Column:
    """The whole address of a link found on a page: links may leave out the scheme, the host or the page's folder."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(site, F.regexp_replace(url_path(page), r"[^/]*$", ""))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(site, link)).when(link.startswith("#"), page)
            .when(link.startswith("?"), F.concat(site, url_path(page), link))
            .when(link != "", F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), link)))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every page.

    Links come from the pages' own html and, if given, from ``redirects`` (two
    columns of addresses).  A page without a rule is allowed if a rule allows one
    of its aliases, else blocked if a rule blocks one, else allowed.  Aliases count
    whether or not they are pages of the table themselves.  Null or
    malformed addresses have no host, fit no rule, have no alias and are allowed.
    """
    url = F.col("url")
    key = F.when(url_host(url) != "", F.xxhash64(address(url)))
    rule, decision = best_rule(rules, url_host(url), url_path(url))
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), rule.alias("rule"),
                          decision.alias("decision"), key.alias("node"))
    links = pages.select(url, F.explode(F.array(*(F.replace(F.regexp_extract("html", p, 1), F.lit("&amp;"), F.lit("&")) for p in LINKS))).alias("to"))
    if redirects is not None:
        links = links.union(redirects)
    start, target = F.col("url"), absolute(F.col("to"), F.col("url"))
    ends = [F.struct(F.xxhash64(address(end)).alias("node"), best_rule(rules, url_host(end), url_path(end))[1].alias("decision"))
            for end in (start, target)]
    edges = staged(links.where((url_host(start) != "") & (url_host(target) != "")).select(ends[0].alias("a"), ends[1].alias("b")), "url-links")
    groups = connected_components(edges.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    judged = staged(judged.join(groups, "node", "left").withColumn("page", F.coalesce("component", "node")), "judged-urls")
    linked = (edges.select(F.inline(F.array("a", "b"))).where("decision is not null").distinct()
              .join(groups, "node", "left").select(F.coalesce("component", "node").alias("page"), "decision"))
    ruled = (judged.where("decision is not null and page is not null").select("page", "decision").union(linked).groupBy("page")
             .agg(F.min("decision").alias("inherited")))
    return judged.join(ruled, "page", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decision", "inherited", F.lit("allow")).alias("verdict"))
