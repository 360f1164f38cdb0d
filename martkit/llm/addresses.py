"""Address filter: allow and block rules that also reach a page's other addresses.

Redirects and canonical links join addresses into classes. An explicit rule decides a page
by itself. A page without one is blocked if its class holds a blocked address and no
explicitly allowed one; otherwise it is allowed. The addresses that links lead to count in
their class even if they are no pages of the table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import read_table

from .components import connected_components

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid)"


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits, as (action, rule), or null.

    A rule names a host, which stands for its subdomains too, and the start of a path. The
    rules are part of the query, so a list should stay within some hundreds.
    """
    cases = []
    for action, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        cases.append(F.when(fits, F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule"))))
    return F.coalesce(*cases, F.lit(None).cast("struct<action:string,rule:string>"))


def plain_address(url: Column) -> Column:
    """An address without what servers commonly redirect away.

    That is the scheme, a leading www. or m., a closing slash or index page, the fragment and
    tracking parameters. Null if there is no host.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=.*\.)", "")
    path = F.regexp_replace(path_of(url), r"/(index\.html?)?$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(^|&){TRACKING}=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query))
                                       .otherwise("")))


def _without_dots(address: Column) -> Column:
    """An address with the steps . and .. of its path taken."""
    steps = F.split(path_of(address), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda path, step: (
        F.when(step == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1))))
        .when(step == ".", path).otherwise(F.concat(path, F.array(step)))))
    closed = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    site = F.regexp_extract(address, r"^(.*?://[^/?#]*)", 1)
    return F.when(F.contains(path_of(address), F.lit("/.")), F.concat(
        site, F.array_join(taken, "/"), closed, F.regexp_extract(address, r"([?#].*)$", 1))).otherwise(address)


def _absolute(link: Column, url: Column) -> Column:
    """A link as written on the page at ``url``, as a whole address."""
    link = F.regexp_replace(F.trim(link), "(?i)&(amp|#38|#x26);", "&")
    site = F.regexp_extract(url, r"^(.*?://[^/?#]*)", 1)
    page = F.regexp_extract(url, r"^([^?#]*)", 1)
    folder = F.regexp_extract(url, r"^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return _without_dots(
        F.when(link == "", None).when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(page, link))
        .otherwise(F.concat(F.regexp_replace(folder, "(?<=[^/])$", "/"), link)))


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b, host, path): the plain addresses that redirects and canonical links in the pages equate.

    ``host`` and ``path`` are those of the link's target b as it was written.
    """
    html = F.col("html")
    canonical = F.regexp_extract(html, r"(?i)(<link\b[^>]*\brel=[\"']?canonical\b[^>]*>)", 1)
    refresh = F.regexp_extract(html, r"(?i)(<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>)", 1)
    targets = F.array(F.regexp_extract(canonical, r"(?i)\bhref=[\"']?([^\"'\s>]*)", 1),
                      F.regexp_extract(refresh, r"(?i)\burl=[\"']?([^\"'\s>]*)", 1))
    return (pages.where(canonical.isNotNull() & ((canonical != "") | (refresh != "")))
            .select("url", F.explode(targets).alias("link"))
            .select("url", _absolute(F.col("link"), F.col("url")).alias("target"))
            .select(plain_address(F.col("url")).alias("a"), plain_address(F.col("target")).alias("b"),
                    host_of(F.col("target")).alias("host"), path_of(F.col("target")).alias("path"))
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()))


def judge_addresses(pages: DataFrame, links: DataFrame, rules=RULES) -> DataFrame:
    """Return page_id, host, path, rule and verdict for every row of ``pages``.

    ``links`` holds pairs (a, b) of plain addresses that lead to the same page, with host and
    path of b, which are held against the rules like those of the pages. A url that is
    null or has no :// has an empty host and path, no rule and no other addresses: it is
    allowed. Repeated rows are judged alike. Other columns are ignored.
    """
    url = F.col("url")
    judged = (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                           plain_address(url).alias("address"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    classes = connected_components(links).withColumnRenamed("node", "address")
    judged = (judged.join(classes, "address", "left")
              .withColumn("same", F.coalesce("component", "address")))
    action = F.col("found.action")
    targets = (links.select(F.col("b").alias("address"), matching_rule(F.col("host"), F.col("path"), rules)
                            .alias("found")).where(F.col("found").isNotNull())
               .join(classes, "address").withColumnRenamed("component", "same"))
    decided = judged.select("same", action.alias("action")).union(targets.select("same", action))
    blocked = (decided.where("action is not null and same is not null").groupBy("same")
               .agg(F.max(F.col("action") == "allow").alias("allowed"))
               .where(~F.col("allowed")))
    return (judged.join(blocked, "same", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce(action, F.when(F.col("allowed").isNotNull(), "block"),
                               F.lit("allow")).alias("verdict")))


def addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the address of every page, with the redirects and canonical links in the pages."""
    pages = read_table(spark, base_dir, "pages")
    return judge_addresses(pages, page_links(pages))
