import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from raisebook.errors import MissingInputError
from raisebook.llm import warc
from tests.llm.support import with_conflicting_columns
from tests.support import collect_by_key, create_dataframe, collect_sorted_rows

# Synthetic record that mimics the output of a third-party WARC writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:example:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\nContent-Type: text/plain;\r\n charset=ascii\r\n"
    b"Content-Length: 11\r\n\r\nhello world\r\n\r\n"
)


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "page_id long, url string, html string")
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.usefixtures("as_if_large")
def test_pages_round_trip(spark, tmp_path):
    # The second page and the URL are crafted to look like parts of a WARC record.
    html = {
        1: "<p>é</p>",
        2: "\r\n\r\nWARC/1.1\r\n\r\n",
        3: None,
        4: "",
        5: "long " * 400_000,
    }
    html |= {-6: "x" * 4096} | {10 + n: html[1] for n in range(30)}
    url = "http://a.example/ é\r\nContent-Length: 0"
    rows = [(n, url if n % 2 else None, html[n]) for n in html]
    output_dir = str(tmp_path / "web archives 100%25")
    pages = make_pages(spark, [*rows, rows[0], (None, None, "lost")])
    warc.write_archives(warc.pages_to_chunks(pages, chunk_bytes=4096), output_dir)

    chunks = warc.read_archives(spark, output_dir, chunk_bytes=1024)
    records = warc.summarise_records(chunks).withColumns(
        {name: warc.parse_page_id(name) for name in ("record_id", "refers_to")}
    )
    payloads = {n: (text or "").encode() for n, text in html.items()}
    canonical_ids = {
        n: min(m for m in html if payloads[m] == payloads[n]) for n in html
    }
    assert collect_by_key(records, "record_id", "payload_bytes", "payload_digest") == {
        n: (len(data), digest(data)) for n, data in payloads.items()
    }
    assert collect_by_key(records, "record_id", "record_type", "refers_to") == {
        n: ("response", None) if canonical_id == n else ("revisit", canonical_id)
        for n, canonical_id in canonical_ids.items()
    }

    large_page_chunks = (
        chunks.filter(warc.parse_page_id("record_id") == 5)
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.data for chunk in large_page_chunks) == payloads[5]
    assert max(len(chunk.data) for chunk in large_page_chunks) == 1024
    assert large_page_chunks[2].running_digest == digest(payloads[5][: 3 * 1024])


def test_writes_each_record_as_gzip_member_in_standard_format(spark, tmp_path):
    pages = make_pages(
        spark, [(1, "http://a.example/", "hi"), (2, "http://b.example/", "hi")]
    )
    chunks = warc.pages_to_chunks(pages, captured_at=datetime(2024, 5, 6, tzinfo=UTC))
    warc.write_archives(chunks, str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    assert decompressor.decompress(archive_path.read_bytes()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:raisebook:page:1>\r\n"
        "WARC-Date: 2024-05-06T00:00:00Z\r\nWARC-Target-URI: http://a.example/\r\n"
        f"WARC-Payload-Digest: sha1:{digest(b'hi')}\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 80\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
        "hi\r\n\r\n"
    )
    revisit = gzip.decompress(decompressor.unused_data)
    assert (
        b"WARC-Refers-To: <urn:raisebook:page:1>" in revisit
        and b"\r\n\r\nhi" not in revisit
    )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(chunks, str(tmp_path))


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark):
    chunks = warc.pages_to_chunks(
        make_pages(spark, [(1, "u", "hi"), (2, "u", "hi")]), smallest_revisit=3
    )
    assert collect_sorted_rows(chunks, "record_type") == [("response",), ("response",)]


def test_third_party_archive_round_trip(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    chunks = warc.read_archives(spark, str(tmp_path), chunk_bytes=4)
    assert collect_sorted_rows(chunks, "chunk_no", "data") == [
        (0, b"hell"),
        (1, b"o wo"),
        (2, b"rld"),
    ]
    warc.write_archives(chunks, str(tmp_path / "copy"))
    assert collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path / "copy"), 4)
    ) == collect_sorted_rows(chunks)
    with pytest.raises(Exception, match="incomplete or altered"):
        warc.write_archives(chunks.filter("chunk_no <> 1"), str(tmp_path / "gap"))
    assert not list((tmp_path / "gap").glob("part-*"))
    with pytest.raises(MissingInputError, match="incomplete"):
        warc.read_archives(spark, str(tmp_path / "gap"))


def test_reads_exactly_the_files_listed_in_manifest(spark, tmp_path):
    warc.write_archives(
        warc.pages_to_chunks(make_pages(spark, [(1, "u", "hi")])), str(tmp_path)
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "part-000099.warc.gz").write_bytes(archive_path.read_bytes())
    assert collect_sorted_rows(warc.read_archives(spark, str(tmp_path)), "data") == [
        (b"hi",)
    ]
    archive_path.unlink()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC[:-8], THIRD_PARTY_WARC[:30], b"junk" + THIRD_PARTY_WARC],
)
def test_corrupt_archive_raises(spark, tmp_path, damaged):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(damaged))
    with pytest.raises(PythonException, match="ArchiveError"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    warc.write_archives(warc.pages_to_chunks(make_pages(spark, [])), str(tmp_path))
    assert (
        warc.summarise_records(warc.read_archives(spark, str(tmp_path))).collect() == []
    )
