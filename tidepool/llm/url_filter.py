"""Block and allow rules for web pages, propagated over redirects and canonical links.

A page may be reached under many addresses. Addresses that differ in nothing
but scheme, "www.", fragment, tracking parameters or a closing slash are one
node; canonical links and refresh redirects in the pages connect nodes. Within
a connected component a block decision for one address holds for all that have
no rule of their own. An allow rule takes precedence for the addresses that it
fits, and for no others: a link to an allowed page clears nobody.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components, written
from tidepool.workspace import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host and path of each rule, with its verdict.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?i)\burl\s*=\s*'?([^\"'\s>]+)"
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
TRACKING = r"(^|&)(utm_\w+|fbclid|gclid)=[^&]*"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one, or for null."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the url's; null if none fits."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[1] != "allow")):
        domain, _, rest = rule.partition("/")
        of_host = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(of_host & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def node_of(url: Column) -> Column:
    """A number for all spellings of an address; null for a null url."""
    rest = after_scheme(url)
    query = F.regexp_replace(F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1), TRACKING, "")
    form = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/$", ""),
                    F.lit("?"), query)
    return F.when(url.isNotNull(), F.xxhash64(F.when(F.instr(url, "://") > 0, form).otherwise(url)))


def without_dots(path: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(step))))
    return F.when(F.instr(path, "/.") > 0, F.array_join(taken, "/")).otherwise(path)


def linked_urls(url: Column, html: Column) -> Column:
    """Targets of a page's canonical link and refresh redirect as absolute urls.

    Relative ones start from the page's own address; without a host there they lead nowhere.
    """
    targets = F.array(F.regexp_extract(F.regexp_extract(html, CANONICAL, 0), HREF, 1),
                      F.regexp_extract(F.regexp_extract(html, REFRESH, 0), REFRESH_URL, 1))
    site = F.when(host_of(url) != "", F.concat(F.lit("http://"), host_of(url)))
    folder = F.concat(F.regexp_replace(path_of(url), "/[^/]*$", ""), F.lit("/"))

    def absolute(target: Column) -> Column:
        target = F.replace(target, F.lit("&amp;"), F.lit("&"))
        rest = F.when(target.startswith("/"), target).when(
            target.startswith("?"), F.concat(path_of(url), target)).otherwise(F.concat(folder, target))
        return (F.when(target.rlike(SCHEME), F.when(target.rlike(f"{SCHEME}//"), target))
                .when(target.startswith("//"), F.concat(F.lit("http:"), target))
                .when(~target.rlike("^(#|$)"), F.concat(site, without_dots(F.regexp_extract(rest, "^[^?#]*", 0)),
                                                        F.regexp_extract(rest, "[?#].*$", 0))))
    return F.coalesce(F.array_compact(F.transform(targets, absolute)), F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, key: str, url: str, html: str,
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Each page's ``key``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    Urls that are null or have no scheme have an empty host and path, which no
    rule fits; such urls are allowed unless an alias is blocked. Targets of
    links count as aliases even if no page has their address.
    """
    verdicts = F.create_map(*(F.lit(x) for rule in rules for x in rule))
    page = F.col(url)
    seen = written(pages.select(
        F.col(key).alias("key"), host_of(page).alias("host"), path_of(page).alias("path"),
        rule_for(host_of(page), path_of(page), rules).alias("rule"), node_of(page).alias("node"),
        F.transform(linked_urls(page, F.col(html)), lambda t: F.struct(
            node_of(t).alias("node"), rule_for(host_of(t), path_of(t), rules).alias("rule"))).alias("links")), "urls")
    links = seen.select("node", F.explode("links").alias("to")).where("node is not null")
    groups = written(connected_components(links.select(F.col("node").alias("a"), F.col("to.node").alias("b"))), "groups")
    groups = groups.withColumnRenamed("node", "member")
    ruled = seen.select("node", "rule").union(links.select("to.node", "to.rule")).where(
        "rule is not null and node is not null")
    decided = ruled.groupBy("node").agg(F.bool_or(verdicts[F.col("rule")] == "allow").alias("allowed"))
    group = F.coalesce("component", "node")
    blocked = (decided.join(groups, F.col("node") == F.col("member"), "left").groupBy(group.alias("group"))
               .agg(F.bool_and("allowed").alias("allowed")).where("not allowed").select("group"))
    # addresses with a rule need no look-up, and a component that holds many pages has one row here
    open_nodes = seen.where("rule is null and node is not null").select("node").distinct()
    aliases = written(open_nodes.join(groups, F.col("node") == F.col("member"), "left")
                      .withColumn("group", group).join(blocked, "group", "left_semi")
                      .select(F.col("node").alias("alias")), "aliases")
    # rows that need no look-up get a key of their own, so that they don't meet in one task
    unruled = F.when(F.col("rule").isNull() & F.col("node").isNotNull(), F.col("node")).otherwise(F.xxhash64("key"))
    found = seen.join(aliases, unruled == F.col("alias"), "left")
    verdict = F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]).when(
        F.col("alias").isNotNull(), "block").otherwise("allow")
    return found.select("key", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every crawled page's url."""
    return judge_urls(read_table(spark, tables, "pages"), "page_id", "url", "html").withColumnRenamed("key", "page_id")
