"""Links are followed as browsers do, compared with the standard library's rules."""

from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from martkit.llm import addresses

PAGES = ["http://shop.net/a/b/page?q=1#top", "http://shop.net/a/b/", "http://shop.net"]
LINKS = ["/out?u=http://example.org/es/1", "../y", "../../../y?x=../z", "./y", "y/./z/../w", "..", "/de/x/..", "?x=1",
         "//other.org/z", "HTTPS://other.org/q/r", "y?u=a://b", "z"]


def test_links_resolve_like_the_standard(spark):
    rows = [(page, link) for page in PAGES for link in LINKS]
    found = spark.createDataFrame(rows, "url string, link string").select(
        "url", "link", addresses._absolute(F.col("link"), F.col("url")).alias("target")).collect()
    for r in found:
        want = urlsplit(urljoin(r.url, r.link))
        assert (urlsplit(r.target).netloc, urlsplit(r.target).path or "/") == (want.netloc, want.path or "/"), r


def test_decisions_follow_written_links_only(spark):
    pages = spark.createDataFrame([
        (1, "http://shop.net/1", '<link rel="canonical" href="/out?u=http://example.org/es/1">'),
        (2, "http://shop.net/a/2", '<link rel="canonical" href="../b?x=1&amp;y=2">'),
        (3, "http://shop.net/b?x=1&y=2", '<link rel="canonical" href="http://example.org/es/3">')],
        "page_id long, url string, html string")
    judged = addresses.judge_addresses(pages, addresses.page_links(pages)).collect()
    assert {r.page_id: r.verdict for r in judged} == {1: "allow", 2: "block", 3: "block"}
