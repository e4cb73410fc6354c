import base64
import hashlib

from pricelens.llm import warc
from pricelens.sources.tables import new_output_dir


def _expected(pages):
    best = {}
    for page_id, _, html in pages:
        if page_id is not None:
            best[html or ""] = max(page_id, best.get(html or "", page_id))
    for page_id, _, html in pages:
        data = (html or "").encode()
        target = best.get(html or "")
        refers = target if page_id is not None and target != page_id else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        yield page_id, len(data), digest, "revisit" if refers is not None else "response", refers


def test_pages_survive_the_round_trip(spark, tmp_path):
    """Made-up pages: copies, nulls, empty and long payloads, line ends and odd urls."""
    pages = [
        (1, "http://a.example/", "<p>x</p>"),
        (2, "http://a.example/é \n", "<p>x</p>"),
        (3, None, None),
        (4, "http://b.example/", ""),
        (5, "", "WARC/1.1\r\n\r\n€" * 300_000),
        (6, "http://c.example/", "<p>x</p>"),
        (6, "http://c.example/", "<p>x</p>"),
        (None, "http://d.example/", "<p>y</p>"),
        (8, "http://d.example/", "\r\n\r\n"),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    key = lambda row: str(row)
    found = [tuple(row) for row in warc.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(found, key=key) == sorted(_expected(pages), key=key)


def test_chunks_carry_running_digests(spark):
    html = "é" * 1_500_000
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    folder = new_output_dir(spark, "warc-test")
    chunks = warc.read_archives(warc.write_archives(warc.with_references(pages), folder), folder)
    rows = chunks.orderBy("chunk_no").collect()
    assert [row.chunk_no for row in rows] == [0, 1, 2]
    seen = b""
    for row in rows:
        seen += bytes(row.data)
        assert row.end_offset == len(seen)
        assert row.digest == base64.b32encode(hashlib.sha1(seen).digest()).decode()
    assert seen.decode() == html


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).collect() == []
