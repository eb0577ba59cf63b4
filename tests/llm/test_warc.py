"""All pages and archives in these tests are synthetic, and some are intentionally corrupted."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pytest
from pyspark.sql.functions import isnotnull, substring_index

from facetwire.llm import warc
from tests.builders import with_first_attempt_failure
from tests.compare import to_multiset
from tests.llm.corpus import make_df, make_text, records, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
URL = "https://a.example/"
LONG = make_text(1, 100_000)
EDGE = "é" * 50
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
ROWS = [
    (1, URL, None),
    (2, None, ""),
    (3, URL, "x" * 99),
    (4, URL, "x" * 99),
    (6, URL, EDGE),
    (5, URL, EDGE),
    (None, URL, EDGE),
    (7, URL, LONG),
    (7, URL, LONG),
    (8, URL, LONG),
    (9, f"{URL}\r\nWARC-Type: revisit", EMBEDDED_WARC_HEADER),
    *((100 + i, URL, EDGE) for i in range(20)),
]
REVISITS = {6: 5, None: 5, 8: 7} | {100 + i: 5 for i in range(20)}
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:b>\r\nContent-Type: application/http\r\n"
    b"content-length: 24\r\n\r\nHTTP/1.0 200 OK\r\n\r\n\xff\xfeabc\r\n\r\n"
)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_pages_round_trip_exactly_once_despite_task_failures(
    spark, tmp_path, as_if_large
):
    chunks = warc.build_warc_records(
        with_conflicting_columns(
            make_df(spark, ROWS, PAGES_SCHEMA), "record_id", "digest", "payload"
        )
    )
    written_files = records(
        warc.write_archives(
            with_first_attempt_failure(chunks), f"{tmp_path}/new [1] 100%"
        )
    )
    assert sum(file["records"] for file in written_files) == len(ROWS)

    pages = warc.summarize_archived_pages(
        warc.read_archives(spark, f"{tmp_path}/new [1] 100%")
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    assert to_multiset(pages.drop("url")) == to_multiset(
        (
            page_id,
            len(data),
            sha256(data),
            "revisit" if page_id in REVISITS else "response",
            REVISITS.get(page_id),
            True,
        )
        for page_id, data in payloads
    )
    assert set(to_multiset(pages.select("url"))) == {
        (URL,),
        ("about:blank",),
        (f"{URL}%0D%0AWARC-Type: revisit",),
    }


def test_chunks_have_bounded_size_and_running_digests_and_can_be_rewritten(
    spark, tmp_path
):
    payload = LONG.encode()
    warc.write_archives(
        warc.build_warc_records(make_df(spark, [(1, URL, LONG)], PAGES_SCHEMA)),
        f"{tmp_path}/first",
    )
    chunks = warc.read_archives(spark, f"{tmp_path}/first", chunk_bytes=10_000)
    rows = records(chunks)
    assert b"".join(row["data"] for row in rows) == payload
    for chunk_number, row in enumerate(rows):
        prefix = payload[: 10_000 * (chunk_number + 1)]
        assert (row["chunk_number"], row["last"]) == (chunk_number, prefix == payload)
        assert (row["bytes_so_far"], row["sha256_so_far"]) == (
            len(prefix),
            sha256(prefix),
        )

    warc.write_archives(
        warc.deduplicate_and_sort_chunks(chunks.repartition(4)), f"{tmp_path}/second"
    )
    original, rewritten = (
        next(tmp_path.glob(f"{name}/*.warc.gz")).read_bytes()
        for name in ("first", "second")
    )
    record = zlib.decompressobj(wbits=31).decompress(original)
    assert record == gzip.decompress(rewritten)
    header, block = record.split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert header.endswith(b"Length: %d" % (len(block) - 4))
    assert block.endswith(b"\r\n\r\n" + payload + b"\r\n\r\n")


def test_write_raises_on_missing_chunk_or_existing_output_path(spark, tmp_path):
    chunks = warc.build_warc_records(make_df(spark, [(1, URL, LONG)], PAGES_SCHEMA))
    with pytest.raises(Exception, match="out of order"):
        warc.write_archives(chunks.filter("chunk_number <> 1"), f"{tmp_path}/gap")
    assert not list(tmp_path.glob("gap/*.warc.gz"))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path))


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    files = {
        "plain.warc": THIRD_PARTY_WARC,
        "whole.warc.gz": gzip.compress(THIRD_PARTY_WARC),
    }
    files |= {"cut.warc": THIRD_PARTY_WARC[:-7], "junk.warc.gz": b"junk"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks = warc.read_archives(spark, str(tmp_path))
    assert to_multiset(
        chunks.select(substring_index("archive", "/", -1), "data", isnotnull("damage"))
    ) == to_multiset(
        [
            (name, data, False)
            for name in ("plain.warc", "whole.warc.gz")
            for data in (b"info", b"\xff\xfeabc")
        ]
        + [
            ("cut.warc", b"info", False),
            ("cut.warc", None, True),
            ("junk.warc.gz", None, True),
        ]
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.summarize_archived_pages(chunks)


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert warc.write_archives(
        warc.build_warc_records(make_df(spark, [], PAGES_SCHEMA)), f"{tmp_path}/none"
    ).isEmpty()
    assert warc.summarize_archived_pages(
        warc.read_archives(spark, f"{tmp_path}/none")
    ).isEmpty()
