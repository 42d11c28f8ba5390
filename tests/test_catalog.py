"""Link extraction and catalog decisions on made-up publisher pages."""

import datetime

from pyspark.sql import functions as F

from rxstat.operators import catalog
from rxstat.sources import web

BASE = "https://example.test/"

# Made-up index page: a link inside a script and one inside a comment must not count.
INDEX = ("<html><head><script>var s = '<a href=\"/resource/fake\">PCA - Jan 2021</a>';</script></head><body>"
         "<!-- <a href=\"/resource/old\">PCA - Feb 2021</a> -->"
         "<a href=\"/ds/resource/r1\">PCA - Jan 2021 <b>CSV</b></a>"
         "<a href=\"/ds/resource/r2\">PCA - January 2021</a>"
         "<a href=\"/ds/resource/r3\">PCA 2021 - Mar 2021</a>"
         "<a href=\"https://other.test/ds/resource/r4/\">PCA - Dec 2020</a>"
         "<a href=\"/ds/resource/r5?a=1&amp;b=2\">PCA &amp; co - Feb 2021</a>"
         "<a href=\"/ds/resource/r6\">PCA - Feb 2021</a>"
         "<a name=\"anchor\">no href</a></body></html>")


def test_page_links_respect_comments_scripts_and_entities():
    links = web.page_links(INDEX, BASE)
    assert [p for p, *_ in links] == list(range(6))
    assert links[0][1:] == ("/ds/resource/r1", "PCA - Jan 2021 CSV", "https://example.test/ds/resource/r1")
    assert links[4][1] == "/ds/resource/r5?a=1&b=2" and links[4][2] == "PCA & co - Feb 2021"
    assert links[3][3] == "https://other.test/ds/resource/r4/"


def test_catalog_titles_and_rejects(spark):
    pages = spark.createDataFrame([(1, "https://example.test/ds", INDEX)], "page_id long, url string, html string")
    links = web.extract_links(pages, BASE)
    got = {r.pos: (r.year_month, r.resource_id) for r in catalog.dataset_catalog(links, "202101").collect()}
    assert got == {0: ("202101", "r1"), 4: ("202102", "r5?a=1&b=2"), 5: ("202102", "r6")}
    assert sorted(r.pos for r in catalog.unparsed_titles(links).collect()) == [1, 2]


def test_resolve_pending_and_summary(spark):
    index = ("<a href=\"/ds/resource/r1\">PCA - Jan 2021</a><a href=\"/ds/resource/r2\">PCA - Feb 2021</a>"
             "<a href=\"/ds/resource/r3\">PCA - Mar 2021</a><a href=\"/ds/resource/r3\">PCA - Mar 2021</a>")
    pages = spark.createDataFrame([
        (1, "https://example.test/ds", index),
        (2, "https://example.test/ds/resource/r1", "<a href=\"/Download/help\">help</a><a href=\"/f/x.csv\">x</a>"),
        (3, "https://example.test/ds/resource/r2", "<a href=\"/api\">api</a>"),
    ], "page_id long, url string, html string")
    links = web.extract_links(pages, BASE)
    cat = catalog.dataset_catalog(links.where(F.col("page_id") == 1), "202101")
    resolved = {r.pos: (r.download_url, r.used_fallback, r.filename)
                for r in catalog.resolve_downloads(cat, pages, links, "https://example.test/ds/resource").collect()}
    assert resolved[0] == ("https://example.test/Download/help", False, "PCA_202101.csv")
    assert resolved[1] == ("https://example.test/ds/resource/r2/download", True, "PCA_202102.csv")
    ts = datetime.datetime(2021, 3, 1)
    log = spark.createDataFrame([
        (ts, "202101", "failed"), (ts, "202101", "success"), (ts, "202102", "success"), (ts, "202103", "failed"),
    ], "downloaded_at timestamp_ntz, year_month string, status string")
    files = spark.createDataFrame([("land/PCA_202101.csv",), ("land/PCA_202103.csv",)], "path string")
    pending = sorted(r.pos for r in catalog.pending_downloads(cat, log, files).collect())
    assert pending == [1, 2, 3]
    s = catalog.ingest_summary(cat, log, files).first()
    assert (s.found, s.saved, s.failed) == (4, 1, 3)
    done = {r.year_month for r in catalog.completed_months(log).collect()}
    assert done == {"202101", "202102"}
