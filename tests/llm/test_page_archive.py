from base64 import b32encode
from hashlib import sha1

from tidewatch.llm.page_archive import archive_pages, archived_pages
from tidewatch.llm.warc import read_archives

PAGES = [
    (1, "http://a.example/", "<p>one</p>"),
    (2, None, "<p>one</p>"),
    (9, "http://b.example/\r\nWARC-Type: metadata", "<p>one</p>"),
    (3, "http://c.example/", None),
    (4, "http://d.example/", ""),
    (5, "http://e.example/", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3),
    (6, "http://f.example/", "x" * 3_000_000),
]


def test_round_trip_of_pages(spark, scratch):
    pages = spark.createDataFrame([(*p, "own") for p in PAGES], "page_id long, url string, html string, digest string")
    archive_pages(pages, f"{scratch}/all")
    rows = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, f"{scratch}/all").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()}
    first = {html or "": max(i for i, _, h in PAGES if (h or "") == (html or "")) for _, _, html in PAGES}
    assert len(rows) == len(PAGES)
    for i, _, html in PAGES:
        data, of = (html or "").encode(), first[html or ""]
        assert rows[i] == (len(data), b32encode(sha1(data).digest()).decode(), "response" if of == i else "revisit", None if of == i else of)
    archive_pages(pages, f"{scratch}/long", least_bytes=5_000)
    assert archived_pages(spark, f"{scratch}/long").where("record_type = 'revisit'").count() == 0
    archive_pages(pages.limit(0), f"{scratch}/none")
    assert archived_pages(spark, f"{scratch}/none").count() == 0


def test_filters_and_payloads(spark, scratch):
    archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), scratch + "/a")
    records = read_archives(spark, scratch + "/a")
    assert {bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()} == {h or "" for _, _, h in PAGES}
    one = records.where("target_uri = 'http://e.example/' and record_type in ('response', 'revisit') and length(payload) > 9")
    assert [r.record_id for r in one.collect()] == ["<urn:page:5>"]
    assert "record_type" not in str(one._jdf.queryExecution().executedPlan()).split("BatchScan")[0].split("Filter")[-1]
