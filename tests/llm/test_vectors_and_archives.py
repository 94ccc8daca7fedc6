"""Nearest vectors against all inner products, and archive records through a round trip."""

import os

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import archives
from shelfcast.llm.neighbours import nearest_neighbours


def test_neighbours_equal_all_inner_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 16)).astype("f4")
    vectors[300:600] = vectors[0]  # a third are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [float("inf")] * 16), (None, [1.0] * 16),
             (1020, [1.0, None]), (1040, [1.0, 2.0]), (1041, [1.0, 1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=20)
    by = {}
    for r in found.collect():
        by.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert [v for _, v in by.pop(1040)] == [1041]
    exact = vectors.astype("f8")
    for query in range(0, 900, 20):
        scores = (exact * exact[query]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        assert sorted(by.pop(query)) == list(enumerate(best, 1))
    assert not by


def _arc(version, records):
    about = f"{version} 0 Example\n".encode()
    tail = b" 200 - - 0 x.arc" if version == 2 else b""
    data = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (tail, len(about), about)
    for url, content in records:
        data += b"%s 192.0.2.1 20010203040506 text/html%s %d\n%s\n" % (url, tail, len(content), content)
    return data


def test_both_arc_versions_survive_the_conversion(spark, workdir):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    bodies = [b"", b"<p>WARC/1.1\r\n\r\n</p>\r\n\r\n", b"\xff\x00\xfe raw bytes \r\n\r\n", b"same", b"same"]
    folder = f"{workdir}/arc"
    os.mkdir(folder)
    for version in (1, 2):
        with open(f"{folder}/part-{version}", "wb") as f:
            f.write(_arc(version, [(b"http://v%d.example/%d a" % (version, i), http + b) for i, b in enumerate(bodies)]
                         + [(b"dns:v%d" % version, b"192.0.2.7 v%d" % version)]))
    archives.convert(spark, folder, f"{workdir}/warc", order=F.col("url"))
    rows = {r.url: r for r in archives.read_warc(spark, f"{workdir}/warc").collect()}
    assert len(rows) == 12
    ids = {r.record_id: r for r in rows.values()}
    for version in (1, 2):
        looked_up = rows[f"dns:v{version}"]
        assert (looked_up.record_type, bytes(looked_up.payload)) == ("resource", b"192.0.2.7 v%d" % version)
        for i, body in enumerate(bodies):
            row = rows[f"http://v{version}.example/{i} a"]
            first = version == 1 and i != 4
            assert row.record_type == ("response" if first else "revisit") and row.date == "2001-02-03T04:05:06Z"
            kept = row if first else ids[row.refers_to_id]
            assert bytes(kept.payload) == body and row.payload_bytes == len(body)
            assert row.payload_digest == archives._digest(body) and bytes(row.http_header) == http


def test_archives_of_any_name_with_records_of_any_type(spark, workdir):
    # made-up archives: one ARC file as crawlers name them, and a WARC file with an ordinary description and a request
    os.makedirs(f"{workdir}/arc")
    about = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
    with open(f"{workdir}/arc/crawl-2001.arc", "wb") as f:
        f.write(b"filedesc://crawl-2001.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about)
        f.write(b"\nhttp://a.example/ 192.0.2.1 20010203040506 text/html 5\nhello\n")
    assert [bytes(r.payload) for r in archives.read_arc(spark, f"{workdir}/arc").collect()] == [b"hello"]
    os.makedirs(f"{workdir}/warc")
    with open(f"{workdir}/warc/crawl.warc", "wb") as f:
        for kind, block in (("warcinfo", b"software: example\r\n"), ("request", b"GET / HTTP/1.1\r\n\r\n"),
                            ("response", b"HTTP/1.1 200 OK\r\n\r\nhello")):
            f.write(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nWARC-Date: 2001-02-03T04:05:06Z\r\n"
                    f"Content-Length:{len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    rows = {r.record_type: r for r in archives.read_warc(spark, f"{workdir}/warc").collect()}
    assert set(rows) == {"warcinfo", "request", "response"} and bytes(rows["response"].payload) == b"hello"
    assert rows["response"].payload_digest == archives._digest(b"hello") and rows["response"].payload_bytes == 5
