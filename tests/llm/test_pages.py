"""Web archives, also damaged ones, and URL verdicts."""

import math
import os

from tidewater.llm import url_filter, warc


def test_archive_round_trip(spark, scratch_dir):
    page = "<p>" + "é" * 50
    pages = [(1, "http://a.test/ x", page), (2, None, page), (3, "u", None), (4, "u", ""),
             (5, "u", "z" * 100), (5, "u", "z" * 100)]
    path = os.path.join(scratch_dir, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.read_archive(spark, path).collect()
    assert len(rows) == 6 and not any(r.problem for r in rows)
    kinds = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    assert kinds == [("<urn:page:1>", "revisit", "<urn:page:2>", 103), ("<urn:page:2>", "response", None, 103),
                     ("<urn:page:3>", "revisit", "<urn:page:4>", 0), ("<urn:page:4>", "response", None, 0),
                     ("<urn:page:5>", "response", None, 100), ("<urn:page:5>", "response", None, 100)]
    assert {bytes(r.payload).decode() for r in rows if r.payload is not None} == {page, "", "z" * 100}


def test_rows_that_share_an_id_keep_their_own_payloads(spark, scratch_dir):
    path = os.path.join(scratch_dir, "shared-ids")
    pages = [(5, "u", "shown twice"), (7, "u", "shown twice"), (5, "u", "only here"), (None, "u", "no id")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.read_archive(spark, path).collect()
    assert sorted((bytes(r.payload or b"").decode(), r.record_type) for r in rows) == [
        ("", "revisit"), ("no id", "response"), ("only here", "response"), ("shown twice", "response")]


def test_salvage_of_damaged_archives():
    """The archives are damaged on purpose here."""
    records = [warc.build_record(i, "http://a.test", f"page {i} WARC/1.1\r\n".encode() * 50, None, "2020")
               for i in range(6)]
    for pack in (warc.gzip_member, bytes):
        parts = [pack(r) for r in records]
        whole = b"".join(parts)
        assert [r["record_id"] for r in warc.salvage(whole)] == [f"<urn:page:{i}>" for i in range(6)]
        start = len(parts[0]) + len(parts[1])
        spoilt = bytearray(whole)
        spoilt[start + len(parts[2]) // 2] ^= 0xFF
        found = list(warc.salvage(bytes(spoilt)))
        assert [r.get("record_id") for r in found] == ["<urn:page:0>", "<urn:page:1>", None, "<urn:page:3>",
                                                       "<urn:page:4>", "<urn:page:5>"]
        assert (found[2]["offset"], found[2]["length"]) == (start, len(parts[2])) and found[2]["problem"]
        cut = list(warc.salvage(b"junk" + whole[:-9]))
        assert (cut[0]["offset"], cut[0]["length"]) == (0, 4) and len(cut) == 7
        assert cut[-1]["offset"] + cut[-1]["length"] == len(whole) - 5 and cut[-1]["problem"]
    assert list(warc.salvage(b"")) == []


def test_large_record_keeps_its_member_end(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large")
    pages = spark.createDataFrame([(1, "u", "q" * (1 << 24)), (2, "u", "r")], "page_id long, url string, html string")
    warc.write_archive(pages, path)
    assert sorted(r.payload_bytes for r in warc.read_archive(spark, path, False).collect()) == [1, 1 << 24]


def test_url_rules_and_trees(spark):
    urls = ["http://WWW.Example.net/en/1?x", "http://example.net/de/1", "http://example.net",
            "https://a.org/fr/x#y", "ftp://myorg/fr/", "http://a.example.com/de/", None, "no scheme", "x://h?a/b"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame(
        [(f"http://shop{i}.test/a?id={i}&s={i * 977}", 1) for i in range(200)]
        + [(f"http://news.test/story/of-the-day-{'abcdefgh'[i % 8]}", 0) for i in range(200)], "url string, blocked int")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(rows, labelled, url_filter.RULES).collect()}
    assert found[0] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("example.net", "/de/1", "net/", "block")
    assert found[2][:3] == ("example.net", "", None) and found[3][2:] == ("org/fr/", "allow")
    assert found[4][2] is None and found[5][2:] == ("example.com/de/", "block")
    assert found[6][:3] == found[7][:3] == ("", "", None) and found[8][:2] == ("h", "")
    tested = spark.createDataFrame([(1, "http://shop999.test/a?id=999&s=5"), (2, "http://news.test/story/of-the-week")],
                                   "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(tested, labelled).collect()} == {1: "block", 2: "allow"}
    assert {r.verdict for r in url_filter.judge_urls(tested, labelled.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(tested.limit(0), labelled, url_filter.RULES).count() == 0


def test_entropy_of_addresses_and_null_labels(spark):
    urls = ["aabb", "http://a.test/x7Kq", "", None, "éé漢"]
    rows = spark.createDataFrame([(u, "", "") for u in urls], "url string, host string, path string")
    for row in url_filter.lexical(rows).select("url", "entropy").collect():
        shares = [row.url.count(c) / len(row.url) for c in set(row.url or "")]
        assert abs(row.entropy + sum(p * math.log2(p) for p in shares)) < 1e-9
    labelled = spark.createDataFrame([("http://a.test/", None), ("http://b.test/", 1)], "url string, blocked int")
    pages = spark.createDataFrame([(1, "http://c.test/"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in url_filter.judge_urls(pages, labelled).collect()} == {"block"}
