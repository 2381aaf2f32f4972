import gzip
import os
from base64 import b32encode
from hashlib import sha1

import pytest

from motionlake.llm import warc
from motionlake.session import new_work_dir

PAGES = "page_id long, url string, html string"
# Pages made up for the tests: equal, empty and null ones, line ends in an address, a body that looks like a record.
ODD_PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (9, "http://c.example/\r\nX: y", "<p>ñ</p>\r\n\r\nWARC/1.1\r\n"),
    (1, None, None),
    (2, "http://d.example/", ""),
    (7, "http://e.example/", "long " * 400_000),
]


def records_of(spark, pages, **options):
    return [bytes(r.record) for r in warc.page_records(spark.createDataFrame(pages, PAGES), **options).collect()]


def put(folder, name, data):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "wb") as f:
        f.write(data)


def test_single_streams_become_records_that_read_back(spark):
    folder = new_work_dir(spark, "warc-test")
    records = records_of(spark, ODD_PAGES)
    put(folder, "in/whole.warc.gz", gzip.compress(b"".join(records)))
    put(folder, "in/sub/members.warc.gz", b"".join(map(gzip.compress, records)))
    report = warc.normalise_archives(spark, f"{folder}/in", f"{folder}/out").collect()
    assert [(r.records, r.problem) for r in report] == [(len(records), None)] * 2
    index = warc.read_index(spark, f"{folder}/out")
    for name in ("whole.warc.gz", "sub/members.warc.gz"):
        with open(f"{folder}/out/{name}", "rb") as f:
            data = f.read()
        lines = sorted((r.offset, r.length) for r in index.collect() if r.archive.endswith(f"/out/{name}"))
        assert sum(n for _, n in lines) == len(data)
        assert [gzip.decompress(data[a : a + n]) for a, n in lines] == records
    read = warc.read_records(index.where("archive like '%whole%'")).collect()
    kinds = {r.record_id: (r.record_type, r.refers_to) for r in read}
    assert kinds["<urn:page:5>"] == ("revisit", "<urn:page:3>") and kinds["<urn:page:2>"] == ("revisit", "<urn:page:1>")
    for page_id, _, html in ODD_PAGES:
        own = next(r for r in read if r.record_id == f"<urn:page:{page_id}>")
        if own.record_type == "response":
            assert bytes(own.payload) == (html or "").encode()
            assert own.payload_digest == b32encode(sha1((html or "").encode()).digest()).decode()


def test_short_payloads_are_all_responses(spark):
    assert sum(b"WARC-Type: revisit" in r for r in records_of(spark, ODD_PAGES, revisit_from=1)) == 1
    assert sum(b"WARC-Type: revisit" in r for r in records_of(spark, ODD_PAGES, revisit_from=12)) == 0


def test_broken_streams_keep_their_whole_records(spark):
    folder = new_work_dir(spark, "warc-test")
    records = records_of(spark, ODD_PAGES[:3])
    stream = gzip.compress(b"".join(records))
    put(folder, "in/cut.warc.gz", stream[:-40])
    put(folder, "in/other.warc.gz", gzip.compress(records[0] + b"something else\r\n"))
    put(folder, "in/empty.warc.gz", b"")
    put(folder, "in/no-archive.txt", b"x")
    report = {r.archive.rpartition("/")[2]: r for r in warc.normalise_archives(spark, f"{folder}/in", f"{folder}/out").collect()}
    assert report["cut.warc.gz"].records < 3 and report["cut.warc.gz"].problem.startswith("EOFError")
    assert report["other.warc.gz"].records == 1 and "not a record" in report["other.warc.gz"].problem
    assert len(report) == 2 or (report["empty.warc.gz"].records, report["empty.warc.gz"].problem) == (0, None)
    assert warc.read_records(warc.read_index(spark, f"{folder}/out")).count() == sum(r.records for r in report.values())


def test_no_pages(spark):
    assert records_of(spark, []) == []
    assert sum(b"response" in r for r in records_of(spark, [(None, "u", "x"), (None, "u", "x")])) == 2


@pytest.mark.parametrize("more", [b"Content-Length : 3\r\n\r\nabc\r\n\r\n", b"X-Long: a\r\n b\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"])
def test_headers_of_other_writers(spark, more):
    folder = new_work_dir(spark, "warc-test")
    put(folder, "in/x.warc.gz", gzip.compress(b"\r\nWARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n" + more))
    warc.normalise_archives(spark, f"{folder}/in", f"{folder}/out")
    row = warc.read_records(warc.read_index(spark, f"{folder}/out")).first()
    assert (row.record_id, row.record_type, bytes(row.payload)) == ("<urn:x:1>", "resource", b"abc")
