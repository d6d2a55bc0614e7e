"""Web archives: exact round trip, revisits, and damaged archives made up for the tests."""

import hashlib
import random

import pytest

from starforge.llm import warc
from starforge.llm.warc import chunked, parse_records, payloads, read_records, reassemble, unchunked, write_archives
from starforge.session import scratch_folder

SCHEMA = "page_id long, url string, html string, digest string, block int"


def _pages():
    rng = random.Random(2)
    long = "".join(rng.choices("abé\r\n WARC/1.1:", k=9000))
    pages = [(1, "http://a/1", long), (5, "http://a/5", "x" * 100), (3, "http://a/ 3\r\nX: y", "x" * 100), (9, None, "é" * 50),
             (4, "u", "é" * 50), (2, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", ""), (10, "u", long),
             (11, "u", "0\r\n\r\n" * 40)]
    return [(i, u, h, "x", 1) for i, u, h in pages]


def test_pages_come_back_whole(spark):
    path = scratch_folder(spark, "test-archives")
    write_archives(spark.createDataFrame(_pages(), SCHEMA).repartition(3), path, segment_bytes=1000)
    records = read_records(spark, path)
    assert records.where("type = 'continuation'").count() > 5
    found = {int(r.record_id.split(":")[2]): r for r in payloads(reassemble(records)).collect()}
    origin = {5: 3, 9: 4, 10: 1}
    for page_id, _, html, _, _ in _pages():
        data = (html or "").encode()
        assert found[page_id].digest == hashlib.sha256(data).hexdigest()
        if page_id in origin:
            assert found[page_id].type == "revisit" and found[page_id].payload is None
            assert found[page_id].refers_to == found[origin[page_id]].record_id
        else:
            assert found[page_id].type == "response" and bytes(found[page_id].payload) == data
    assert len(found) == len(_pages())


def test_a_missing_segment_fails(spark):
    path = scratch_folder(spark, "test-archives")
    write_archives(spark.createDataFrame(_pages(), SCHEMA), path, segment_bytes=1000)
    cut = read_records(spark, path).where("segment is null or segment <> 3")
    with pytest.raises(Exception, match="segments are missing"):
        reassemble(cut).collect()


def test_pages_of_a_corpus(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    out = warc.archived_pages(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in out} == {
        i: (len(h), hashlib.sha256(h).hexdigest()) for i, h in pages.items()}


def test_no_pages(spark):
    path = scratch_folder(spark, "test-archives")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert payloads(reassemble(read_records(spark, path))).collect() == []


def test_chunk_framing():
    for payload in (b"", b"a", "é".encode() * 5000, b"\r\n0\r\n\r\n"):
        assert unchunked(chunked(payload, 7)) == payload
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    with pytest.raises(ValueError):
        list(parse_records(b"no record\r\n\r\n"))
