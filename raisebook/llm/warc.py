"""Read and write web archives (WARC 1.1) as a table of payload chunks.

Each record has one row per chunk, keyed by `record_id` and `chunk_no`; a record with no payload has
one empty chunk. Every row repeats the record's header fields. The reader and writer both stream and
hash incrementally, so neither buffers a whole record. The reader's output is valid writer input.
"""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    conv,
    explode,
    format_string,
    greatest,
    least,
    lit,
    lpad,
    nullif,
    sequence,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from raisebook.errors import RaisebookError
from raisebook.llm.batches import Batches, map_batches
from raisebook.llm.corpus import deduplicate_by_key, text_or_empty
from raisebook.llm.task_files import (
    committed,
    open_input_stream,
    get_part_file_name,
    parse_part_number,
)
from raisebook.scaling.joins import lookup_join
from raisebook.sources.folders import exists, qualify_path, require_complete
from raisebook.workspace import staged

CHUNK_BYTES = 2**16
PAGE_URN_PREFIX = "urn:raisebook:page:"

_BATCH_BYTES = 2**22
_MAX_HEADER_BYTES = 2**20
_MANIFEST_SCHEMA = "file string, records long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class ArchiveError(RaisebookError):
    """A record is malformed, truncated, or does not match its declared length or digest."""


class Chunk(NamedTuple):
    """A row of the chunk table. Digests are Base32-encoded SHA-1.

    `payload_digest` is the digest declared in the header, and `running_digest` covers the payload
    through the end of this chunk. `http_head` is the header block of a captured HTTP message.
    """

    record_id: str
    record_type: str
    captured_at: str
    target_uri: str | None
    content_type: str | None
    refers_to: str | None
    payload_digest: str | None
    payload_bytes: int
    http_head: bytes
    chunk_no: int
    data: bytes
    running_digest: str | None = None
    is_last: bool | None = None


_ARROW_TYPES = {int: pa.int64(), bytes: pa.binary(), bool | None: pa.bool_()}
_CHUNK_SCHEMA = pa.schema(
    [
        (name, _ARROW_TYPES.get(py_type, pa.string()))
        for name, py_type in Chunk.__annotations__.items()
    ]
)
_WRITTEN_FIELDS = [name for name in Chunk._fields if name not in Chunk._field_defaults]


def pages_to_chunks(
    pages: DataFrame,
    *,
    captured_at: datetime | None = None,
    smallest_revisit: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to a chunk table with one WARC record per page.

    Identical payloads of at least `smallest_revisit` bytes are deduplicated: the lowest `page_id`
    becomes the response record, and the rest become revisit records that refer to it and store no
    payload. Null HTML is treated as empty, and a missing URL falls back to the record ID. Rows are
    deduplicated by `page_id`, and null IDs are dropped. `captured_at` defaults to the current time.
    """
    payload = text_or_empty("html").cast("binary")
    deduped_df = deduplicate_by_key(
        pages.select("page_id", "url", payload.alias("payload")), ["page_id"]
    )
    records_df = deduped_df.withColumn("record_id", _page_urn("page_id")).join(
        _find_revisits(deduped_df.where(F.length("payload") >= smallest_revisit)),
        "record_id",
        "left",
    )
    is_response = col("refers_to").isNull()
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    with_headers_df = records_df.withColumns(
        {
            "record_type": when(is_response, "response").otherwise("revisit"),
            "captured_at": lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
            "target_uri": coalesce(nullif("url", lit("")), "record_id"),
            "content_type": lit("application/http; msgtype=response"),
            "sha1": F.sha1("payload"),
            "payload_bytes": when(is_response, F.length("payload"))
            .otherwise(0)
            .cast("long"),
            "http_head": format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
                "binary"
            ),
        }
    ).withColumn("payload_digest", _hex_to_base32(col("sha1")))
    last_chunk_no = greatest(ceil(col("payload_bytes") / chunk_bytes) - 1, lit(0))
    size = least("payload_bytes", lit(chunk_bytes)).cast("int")
    data = substring("payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), size)
    return (
        with_headers_df.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
        .withColumn("data", data)
        .select(*_WRITTEN_FIELDS)
    )


def write_archives(chunks: DataFrame, path: str) -> None:
    """Write a chunk table as `.warc.gz` files with one gzip member per record.

    The `_manifest` table lists the files once all are complete; the write fails if one exists.
    A record with missing, duplicate or corrupted chunks raises `ArchiveError`.
    """
    folder = qualify_path(chunks.sparkSession, path)

    def write_partition(batches: Batches) -> Batches:
        records = groupby(
            _batches_to_chunks(batches), key=lambda chunk: chunk.record_id
        )
        if first_record := next(records, None):
            name = get_part_file_name(".warc.gz")
            with committed(folder, name) as stream:
                for n_records, (_, record) in enumerate(
                    chain([first_record], records), start=1
                ):
                    stream.writelines(_gzip_member(_serialize_record(record)))
            yield pa.record_batch({"file": [name], "records": [n_records]})

    partitioned_df = chunks.select(*_WRITTEN_FIELDS).repartition("record_id")
    partitioned_df = partitioned_df.sortWithinPartitions("record_id", "chunk_no")
    map_batches(partitioned_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/_manifest"
    )


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in a directory as a table of `Chunk` rows.

    For `write_archives` output, only the files in the manifest are read, and incomplete output is
    rejected. A record that is truncated or does not match its declared digest raises
    `ArchiveError`.
    """

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            for location in batch["path"].to_pylist():
                with open_input_stream(location) as stream:
                    yield from _chunks_to_batches(
                        _read_file_chunks(io.BufferedReader(stream), chunk_bytes)
                    )

    paths_df = _list_archive_paths(spark, qualify_path(spark, path))
    return map_batches(paths_df, read_files, from_arrow_schema(_CHUNK_SCHEMA).toDDL())


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the size and digest of its full payload.

    Both reflect the bytes actually read, not just the declared values. A revisit takes them from
    the record it refers to, or gets nulls if that record is not in `chunks`.
    """
    header_cols = ["record_id", "record_type", "target_uri", "refers_to"]
    payload_cols = ["payload_bytes", col("running_digest").alias("payload_digest")]
    records_df = staged(
        chunks.where("is_last").select(*header_cols, *payload_cols), "records"
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals_df = records_df.where(~is_revisit)
    lookup_df = originals_df.selectExpr(
        "record_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits_df = records_df.where(is_revisit).select(*header_cols)
    return originals_df.unionByName(
        lookup_join(revisits_df, lookup_df, ["refers_to"], spread_by="record_id")
    )


def parse_page_id(record_id_col: str) -> Column:
    """Extract the `page_id` from a record ID generated by `pages_to_chunks`."""
    return substring_index(record_id_col, PAGE_URN_PREFIX, -1).try_cast("long")


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    if not exists(spark, f"{folder}/_manifest"):
        files_df = spark.read.format("binaryFile").load(
            folder, pathGlobFilter="*.{warc,warc.gz}"
        )
        return files_df.select("path")
    require_complete(spark, f"{folder}/_manifest")
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{folder}/_manifest/part-*"
    )
    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), parse_part_number("file")
    )
    return partitioned_df.select(concat(lit(f"{folder}/"), "file").alias("path"))


def _page_urn(page_id_col: str) -> Column:
    return concat(lit(PAGE_URN_PREFIX), col(page_id_col).cast("string"))


def _find_revisits(df: DataFrame) -> DataFrame:
    """Find duplicate payloads by SHA-256, since SHA-1 is vulnerable to collision attacks."""
    digest = unhex(sha2("payload", 256))
    digests_df = staged(df.select("page_id", digest.alias("digest")), "payload-digests")
    groups_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    return (
        lookup_join(
            digests_df,
            groups_df.where("n > 1"),
            ["digest"],
            spread_by="page_id",
            how="inner",
        )
        .where("page_id <> first")
        .select(
            _page_urn("page_id").alias("record_id"),
            _page_urn("first").alias("refers_to"),
        )
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every 10 hex digits to 8 characters."""
    groups = [
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    ]
    conv_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    base32_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(concat(*groups), conv_alphabet, base32_alphabet)


class _PayloadHasher:
    """Track the running length and SHA-1 digest of a payload."""

    def __init__(self) -> None:
        self.size = 0
        self._sha1 = hashlib.sha1()

    def add(self, data: bytes) -> None:
        self.size += len(data)
        self._sha1.update(data)

    def digest(self) -> str:
        return base64.b32encode(self._sha1.digest()).decode()

    def confirm(self, record: Chunk) -> None:
        # Skip the digest check for revisits, whose payload is stored in another record.
        expected_digest = (
            None if record.record_type == "revisit" else record.payload_digest
        )
        if self.size != record.payload_bytes or expected_digest not in (
            None,
            self.digest(),
        ):
            raise ArchiveError(
                f"the payload of {record.record_id} is incomplete or altered"
            )


def _gzip_member(blocks: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=zlib.MAX_WBITS + 16)
    yield from filter(None, map(compressor.compress, blocks))
    yield compressor.flush()


def _serialize_record(chunks: Iterator[Chunk]) -> Iterator[bytes]:
    first = next(chunks)
    headers = {
        "WARC-Type": first.record_type,
        "WARC-Record-ID": f"<{first.record_id}>",
        "WARC-Date": first.captured_at,
        "WARC-Target-URI": first.target_uri
        and quote(first.target_uri, _URI_SAFE_CHARS),
        "WARC-Profile": _REVISIT_PROFILE if first.record_type == "revisit" else None,
        "WARC-Refers-To": first.refers_to and f"<{first.refers_to}>",
        "WARC-Payload-Digest": first.payload_digest and f"sha1:{first.payload_digest}",
        "Content-Type": first.content_type,
        "Content-Length": str(len(first.http_head) + first.payload_bytes),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    yield f"WARC/1.1\r\n{header_lines}\r\n".encode() + first.http_head
    hasher = _PayloadHasher()
    for chunk in chain([first], chunks):
        hasher.add(chunk.data)
        yield chunk.data
    hasher.confirm(first)
    yield b"\r\n\r\n"


def _read_file_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"a record should begin at {line[:40]!r}")
        record = _read_headers(stream)
        hasher = _PayloadHasher()
        for chunk_no in count():
            data = stream.read(min(chunk_bytes, record.payload_bytes - hasher.size))
            hasher.add(data)
            is_last = hasher.size == record.payload_bytes or not data
            if is_last:
                hasher.confirm(record)
            yield record._replace(
                chunk_no=chunk_no,
                data=data,
                running_digest=hasher.digest(),
                is_last=is_last,
            )
            if is_last:
                break


def _read_headers(stream: BinaryIO) -> Chunk:
    """Read a record's WARC and HTTP headers, leaving the stream at the start of the payload."""
    header_text = _read_header_block(stream, _MAX_HEADER_BYTES).decode(errors="replace")
    unfolded = (
        header_text.replace("\r\n", "\n").replace("\n ", " ").replace("\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    headers = {name.lower(): value.strip(" \t<>") for name, _, value in pairs}
    if not (
        headers.get("content-length", "").isdecimal() and "warc-record-id" in headers
    ):
        raise ArchiveError("a record lacks its length or its id")
    length = int(headers["content-length"])
    content_type = headers.get("content-type")
    is_http = (content_type or "").lower().startswith("application/http")
    http_head = (
        _read_header_block(stream, min(length, _MAX_HEADER_BYTES)) if is_http else b""
    )
    algorithm, _, digest = headers.get("warc-payload-digest", "").upper().partition(":")
    return Chunk(
        record_id=headers["warc-record-id"],
        record_type=headers.get("warc-type"),
        captured_at=headers.get("warc-date"),
        target_uri=headers.get("warc-target-uri"),
        content_type=content_type,
        refers_to=headers.get("warc-refers-to"),
        payload_digest=digest if (algorithm, len(digest)) == ("SHA1", 32) else None,
        payload_bytes=length - len(http_head),
        http_head=http_head,
        chunk_no=0,
        data=b"",
    )


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, or at most `max_bytes` bytes."""
    block = bytearray()
    while line := stream.readline(max_bytes - len(block)):
        block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(block)


def _batches_to_chunks(batches: Batches) -> Iterator[Chunk]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield Chunk(*(value.as_py() for value in row))


def _chunks_to_batches(chunks: Iterator[Chunk]) -> Batches:
    for first in chunks:
        rows, n_bytes = [], 0
        for chunk in chain([first], chunks):
            rows.append(chunk)
            n_bytes += len(chunk.data) + len(chunk.http_head) + len(chunk.record_id)
            if n_bytes >= _BATCH_BYTES:
                break
        yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
