"""Archives, page text, token counts and vector search on rows made up for these tests."""

import base64
import gzip
import hashlib
import json
import os
import random
import time
import uuid
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlewick.config import local_path, scratch_path
from candlewick.llm import nearest, page_text, web_archive


def test_archives_round_trip(spark, monkeypatch):
    pages = [(1, "http://a.example/1", "<p>é</p>"), (2, None, None), (3, "http://a.example/ 3", "<p>é</p>"),
             (4, "", ""), (-5, "u", "x" * 500_000), (6, "u", "solo")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = web_archive.write_archives(table, scratch_path(spark, "archives"), least_bytes=1)
    rows = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {
        1: "revisit", 2: "response", 3: "response", 4: "response", -5: "response", 6: "response"}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = rows[page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (None if page_id == 1 else payload)
    assert rows[1].refers_to == 3
    with zipfile.ZipFile(local_path(archives.first().path)) as package:
        assert package.testzip() is None and web_archive.INDEX in package.namelist()
    assert web_archive.read_archives(archives.limit(0)).count() == 0


def _foreign_record(kind, number, url, http):
    head = (f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{uuid.UUID(int=number)}>\r\n"
            f"WARC-Target-URI: {url}\r\nContent-Type: application/http\r\nContent-Length: {len(http)}\r\n\r\n")
    return head.encode() + http + b"\r\n\r\n"


@pytest.mark.parametrize("packed_index", [False, True])
def test_packages_of_other_writers_are_read(spark, tmp_path, packed_index):
    """Several archive members, packed and plain, one of them indexed; all made up for this test."""
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    first = [gzip.compress(_foreign_record("request" if k % 2 else "response", k, f"http://a.example/{k}",
                                           page + b"%d" % k * 9000)) for k in range(40)]
    lines, at = ["!meta {}"], 0
    for k, record in enumerate(first):
        place = {"url": "u", "offset": str(at), "length": len(record), "filename": "rec-0.warc.gz"}
        lines.append(f"example,a)/{k} 2024 {json.dumps(place)}")
        at += len(record)
    index = "\n".join(sorted(lines, reverse=True)).encode()
    path = tmp_path / "other.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/rec-0.warc.gz", b"".join(first))
        package.writestr("archive/rec-1.warc.gz", b"".join(gzip.compress(_foreign_record(
            "response", k, "b", page + os.urandom(50_000))) for k in range(100, 110)))
        package.writestr("archive/rec-2.warc", b"".join(_foreign_record("response", k, "c", page + b"plain")
                                                        for k in range(200, 203)))
        package.writestr("archive/empty.warc.gz", b"")
        package.writestr("indexes/index.cdx.gz" if packed_index else "indexes/index.cdxj",
                         gzip.compress(index) if packed_index else index)
    rows = web_archive.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert sorted(uuid.UUID(r.record_id[10:-1]).int for r in rows) == [*range(0, 40, 2), *range(100, 110), *range(200, 203)]
    for r in rows:
        number = uuid.UUID(r.record_id[10:-1]).int
        assert r.page_id is None and r.payload_bytes == len(r.payload)
        assert number >= 100 or r.payload == b"%d" % number * 9000
        assert number < 200 or r.payload == b"plain"


def test_large_zip_directory_is_read(tmp_path):
    """More than 65,535 members need the 64-bit directory."""
    path = tmp_path / "many.zip"
    with zipfile.ZipFile(path, "w") as package:
        for k in range(66_000):
            package.writestr(f"m{k}", b"")
        package.writestr("last", b"content")
    with pa.OSFile(str(path)) as file:
        members = web_archive.zip_members(file)
        start, length = members["last"]
        assert len(members) == 66_001 and file.read_at(length, start) == b"content"


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("plain \n text", "plain text"),
    ("<title>no</title><h1>Head &amp; more</h1><p>one <b>two</b>\n three<p>next<br>line",
     "Head & more\n\none two three\n\nnext\nline"),
    ("<ul><li>a<li>b<ol start=3><li>x<li><p>y</ol></ul>end", "- a\n- b\n  3. x\n  4. y\n\nend"),
    ("<table><tr><th>Name<th>N<tr><td>long one<td>1<tr><td colspan=2>both</table>", "Name      N\nlong one  1\nboth"),
    ("a<div style='display: none'>b</div><p hidden>c</p><script>'</p>'</script><pre> k\n  l</pre>", "a\n\n k\n  l"),
    ("<div>" * 3000 + "deep", "deep"),
    ("<html><head><title>no</title>\n<a href=x>one</a> <b>two</b><br>three", "one two\nthree"),
    ("<head><meta charset=utf-8><style>b{}</style> plain <i>text</i></head> end", "plain text end"),
    ("<head><noscript><img src=x></noscript><title>no</title></head><body>yes", "yes"),
    ("a<svg><title>no</title><defs/><desc>no</desc><path d=''/>no<g><text x=1>Jan</text><text><tspan x=0>5</tspan>"
     "<tspan x=0>%</tspan></text></g><foreignObject><p>box</p></foreignObject></svg>b<svg/>c", "a Jan 5 % box bc"),
    ("<pre>a<svg>no<text>b</text></svg></pre>", "a b"),
])
def test_page_text(html, text):
    assert page_text.visible_text(html) == text


@pytest.mark.parametrize("depth", [10, 450, 3000])
def test_hidden_parts_stay_hidden_at_any_depth(depth):
    """Made-up pages of elements that are never closed."""
    html = ("<font>" * depth + "a<script>if (x<y) run('</p>')</script><p hidden>no<b>no</b></p><style>no</style> b"
            "<svg><title>no</title><path/>no<g><text>Jan</text></g></svg><div style='display:none'><i>no<p>no</i></div>c")
    assert " ".join(page_text.visible_text(html).split()) == "a b Jan c"


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<a b="', "<", "</", "<!--", "<!", "<p>", "<b><i>", "<td><p>", "<svg>",
                                  "<a x=1>", "<p><td><b><h1>", "<div hidden>", "&amp", "<a\n/ =", "<li><table>"])
def test_malformed_pages_take_time_in_proportion(part):
    started = time.process_time()
    page_text.visible_text(part * (300_000 // len(part)))
    assert time.process_time() - started < 5


def test_unfinished_markup():
    assert page_text.visible_text("1 < 2 <b>and x <y then z") == "1 < 2 and x <y then z"
    assert page_text.visible_text("a<!-- no <b> -->b<!-->c<!--->d<?x no>e</ no>f<!DOCTYPE html>g<!-- no") == "abcdefg"
    assert page_text.visible_text("<a title='x > y' href=b>c</a><textarea>a <b> &lt;</textarea>") == "ca <b> <"


def test_page_text_keeps_null(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>x")], "page_id long, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {1: None, 2: "x"}


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_ROWS", 16)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(150, 5)).round(1)
    vectors[100:] = vectors[3]  # many ties
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(200, None), (201, []), (202, [1.0, None, 0.0, 0.0, 0.0]), (203, [float("nan")] * 5), (204, [float("inf")] * 5)]
    table = spark.createDataFrame(rows + odd + rows[50:51] * 2, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(vectors * 1024).astype(int)
    for q in (0, 50, 100):
        scores = whole @ whole[q]
        order = [int(k) for k in np.lexsort((np.arange(150), -scores)) if k != q]
        order = [k for k in order for _ in range(3 if k == 50 else 1)][:10]  # a repeated row counts each time
        assert found[q] == [(k, scores[k]) for k in order]
    assert set(found) == {0, 50, 100}


def test_inner_products_stay_exact():
    small, large = np.array([[3.0, -2]]), np.array([[2.0 ** 40, 1], [2.0 ** 70, 0]])
    assert nearest.inner_products(large[:1], large[:1])[0, 0] == np.iinfo(np.int64).max
    assert nearest.inner_products(small, large).tolist() == [[3 * 2 ** 40 - 2, np.iinfo(np.int64).max]]


def test_queries_are_not_broadcast_once_for_every_shard(spark):
    path = scratch_path(spark, "vectors")
    spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding")).write.parquet(path)
    found = nearest.nearest(spark.read.parquet(path), F.col("vec_id") % 50 == 0)
    assert len(found.collect()) == 80
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
