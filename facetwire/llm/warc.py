"""Read and write WARC archives as a DataFrame of chunks, splitting records of any size into small rows.

| Column | Meaning |
|---|---|
| `record_id`, `chunk_number` | Record id and the chunk's zero-based index within the record |
| `last` | Whether this is the record's final chunk; an empty payload has one empty chunk |
| `warc_header`, `http_header` | The record's named fields, and the HTTP header before its payload |
| `data` | This chunk of the payload |
| `bytes_so_far`, `sha256_so_far` | Set on read: cumulative payload length and digest |
| `archive`, `damage` | Set on read: source file, and the error that makes the rest of it unreadable, or null |

Tasks stream chunks to and from gzipped files and never buffer a whole record. Files are opened
through pyarrow, so archives can be stored on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    greatest,
    isnull,
    lit,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from facetwire import folders
from facetwire.llm.rows import ARROW_BATCH_BYTES, text_or_empty, limit_arrow_batch_size
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import discard, materialize
from facetwire.task_files import resolve_filesystem, replacing

# Kept small because Spark and Parquet batch thousands of rows at a time.
CHUNK_BYTES = 64 * 1024
MAX_HEADER_BYTES = 1024 * 1024
GZIP_LEVEL = 3

# WARC 1.1 format constants, and the extension field that stores the page id.
VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "WARC-Page-ID"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

WRITTEN_COLUMNS = (
    "record_id",
    "chunk_number",
    "last",
    "warc_header",
    "http_header",
    "data",
)
CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int32(),
        "last": pa.bool_(),
        "warc_header": pa.string(),
        "http_header": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha256_so_far": pa.string(),
        "archive": pa.string(),
        "damage": pa.string(),
    }
)


def build_warc_records(
    pages: DataFrame,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime.datetime | None = None,
) -> DataFrame:
    """Build one chunked WARC record per row of `page_id`, `url` and `html`, dated `captured_at` (default now).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id
    (nulls last) is the response, and the others are revisits without a payload. Null html becomes an
    empty payload, a null URL becomes `about:blank`, and line breaks in a URL are percent-encoded.
    Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    with_ids = payloads.withColumn("record_id", _record_id("page_id", "url", "digest"))
    records = skew_aware_join(
        with_ids, _find_revisits(with_ids, min_revisit_bytes), ["record_id"], "left"
    )

    is_revisit = col("refers_to").isNotNull()
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = format_string(HTTP_HEADER_TEMPLATE, octet_length("payload")).cast(
        "binary"
    )
    escaped_url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    captured_at_utc = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (octet_length(http_header) + octet_length(body)).cast(
            "string"
        ),
    }
    header = concat_ws(
        "",
        *(
            concat(lit(f"{name}: "), value, lit("\r\n"))
            for name, value in fields.items()
        ),
    )
    full_records = records.withColumns(
        {"warc_header": header, "http_header": http_header, "body": body}
    )

    chunk_number = col("chunk_number")
    last_index = greatest(
        ceil(octet_length("body") / chunk_bytes).cast("int") - 1, lit(0)
    )
    exploded = full_records.withColumn(
        "chunk_number", explode(sequence(lit(0), last_index))
    )
    chunk_cols = {
        "last": chunk_number == last_index,
        "data": substring("body", chunk_number * chunk_bytes + 1, chunk_bytes),
    }
    return exploded.withColumns(chunk_cols).select(*WRITTEN_COLUMNS)


def write_archives(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write one file per partition to a new directory, and return each `archive` with its `records` and `bytes`.

    A record's chunks must be contiguous and in order, as they are when read or built by this module;
    after a shuffle, use `deduplicate_and_sort_chunks`. Each record is a separate gzip member. A file
    appears under its final name only once complete, and a retried task overwrites it.
    """
    spark = chunks.sparkSession
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, output_dir)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{output_dir} exists already")
    file_system.mkdirs(hadoop_path)
    qualified_dir = folders.get_qualified_path(spark, output_dir)
    limit_arrow_batch_size(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if first_row := next(rows, None):
            archive = (
                f"{qualified_dir}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            )
            with replacing(archive) as file:
                num_records = _write_records(chain([first_row], rows), file)
                file_size = file.tell()
            yield pa.record_batch(
                {"archive": [archive], "records": [num_records], "bytes": [file_size]}
            )

    manifest = chunks.select(*WRITTEN_COLUMNS).mapInArrow(
        write_partition, "archive string, records bigint, bytes bigint"
    )
    return materialize(manifest)


def deduplicate_and_sort_chunks(chunks: DataFrame) -> DataFrame:
    """Drop duplicate chunks, then repartition and sort so that each record's chunks are contiguous and in order."""
    keys = ["record_id", "chunk_number"]
    return (
        chunks.dropDuplicates(keys).repartition("record_id").sortWithinPartitions(*keys)
    )


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `*.warc` and `*.warc.gz` files under a directory as chunks, including those from other tools.

    A truncated or corrupt file yields the chunks before the error, then a row with the message in `damage`.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            archive for batch in batches for archive in batch["path"].to_pylist()
        )
        return _to_record_batches(
            row
            for archive in archives
            for row in _read_archive_chunks(archive, chunk_bytes)
        )

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(folders.escape_glob(input_dir))
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(CHUNK_ARROW_SCHEMA))
    )


def header_field(name: str) -> Column:
    """Extract the first value of a field in `warc_header`, or null if it is missing or empty."""
    return nullif(
        regexp_extract("warc_header", f"(?d){_field_pattern(name)}", 1), lit("")
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url` per response or revisit.

    Length and digest are computed from the bytes read. A revisit inherits them from its response, whose
    page id is in `refers_to`; they are null if that response is missing. `digest_matches` compares the
    computed and declared digests. A damaged archive raises an error unless its `damage` row is filtered out first.
    """
    damage_error = raise_error(format_string("%s is damaged: %s", "archive", "damage"))
    record_type = when(col("damage").isNotNull(), damage_error).otherwise(
        header_field("WARC-Type")
    )
    records = materialize(
        chunks.where("last").select(
            "record_id",
            header_field(PAGE_ID_HEADER).try_cast("bigint").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha256_so_far").alias("payload_digest"),
            record_type.alias("record_type"),
            header_field("WARC-Refers-To").alias("response_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Payload-Digest").alias("declared"),
        )
    )
    responses, revisits = (
        records.where(col("record_type") == name) for name in ("response", "revisit")
    )
    payload_cols = ("payload_bytes", "payload_digest")
    response_lookup = responses.select(
        col("record_id").alias("response_id"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    referenced = materialize(
        response_lookup.join(
            revisits.select("response_id").distinct(), "response_id"
        ).distinct()
    )
    resolved_revisits = skew_aware_join(
        revisits.drop(*payload_cols), referenced, ["response_id"], "left"
    )
    digest_matches = when(
        col("declared").startswith("sha256:"),
        col("declared").endswith(col("payload_digest")),
    )
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        "url",
        digest_matches.alias("digest_matches"),
    )


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID, so ids are deterministic across reruns and retries."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit's `record_id` to that of the response it `refers_to`, without shuffling payloads."""
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "record_id").alias(
        "claim"
    )
    candidates = materialize(
        records.where(octet_length("payload") >= min_bytes).select("digest", sort_key)
    )
    groups = candidates.groupBy("digest").agg(
        F.min("claim")["record_id"].alias("refers_to"), F.count("*").alias("pages")
    )
    responses = materialize(groups.where(col("pages") > 1).drop("pages"))
    duplicates = skew_aware_join(candidates, responses, ["digest"]).select(
        "claim.record_id", "refers_to"
    )
    revisits = materialize(
        duplicates.where(col("record_id") != col("refers_to")).distinct()
    )
    discard(candidates, responses)
    return revisits


def _field_pattern(name: str) -> str:
    return rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)"


def _parse_header_field(header: str, name: str) -> str:
    match = re.search(_field_pattern(name), header)
    return match[1] if match else ""


def _write_records(chunks: Iterable[dict], file: BinaryIO) -> int:
    num_records, expected_key = 0, None
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_number"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise ValueError(
                f"chunk {chunk['chunk_number']} of {chunk['record_id']} is out of order"
            )
        if not expected_key:
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
            file.write(
                compressor.compress(
                    VERSION_LINE
                    + chunk["warc_header"].encode()
                    + b"\r\n"
                    + chunk["http_header"]
                )
            )
            remaining_bytes = int(
                _parse_header_field(chunk["warc_header"], "Content-Length")
            ) - len(chunk["http_header"])
        file.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        expected_key = chunk["record_id"], chunk["chunk_number"] + 1
        if chunk["last"]:
            if remaining_bytes:
                raise ValueError(
                    f"{chunk['record_id']} differs from its Content-Length"
                )
            file.write(compressor.compress(RECORD_END) + compressor.flush())
            num_records, expected_key = num_records + 1, None
    if expected_key:
        raise ValueError(f"{expected_key[0]} lacks its last chunk")
    return num_records


def _read_archive_chunks(archive: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, path = resolve_filesystem(archive)
    with file_system.open_input_stream(path, compression=None) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if archive.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        chunk | {"archive": archive}
                        for chunk in _read_record_chunks(stream, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError(f"a record starts with {line[:20]!r}")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"archive": archive, "last": True, "damage": str(error)}


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of one record. The stream must be positioned just after its version line."""
    header = _read_header(stream).decode(errors="replace").rstrip("\r\n") + "\r\n"
    if not (
        content_length := _parse_header_field(header, "Content-Length").strip()
    ).isdecimal():
        raise ValueError("a record has no Content-Length")
    is_http = _parse_header_field(header, "Content-Type").startswith("application/http")
    http_header = (
        _read_header(stream, min(int(content_length), MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    record = {
        "record_id": _parse_header_field(header, "WARC-Record-ID"),
        "warc_header": header,
        "http_header": http_header,
    }

    payload_size = int(content_length) - len(http_header)
    bytes_read = 0
    digest = hashlib.sha256()
    for chunk_number in count():
        read_size = min(chunk_bytes, payload_size - bytes_read)
        if len(data := stream.read(read_size)) < read_size:
            raise EOFError(f"{record['record_id']} is cut off")
        bytes_read += read_size
        digest.update(data)
        progress = {"bytes_so_far": bytes_read, "sha256_so_far": digest.hexdigest()}
        yield record | progress | {
            "chunk_number": chunk_number,
            "last": bytes_read == payload_size,
            "data": data,
        }
        if bytes_read == payload_size:
            return


def _read_header(stream: BinaryIO, max_bytes: int = 64 * MAX_HEADER_BYTES) -> bytes:
    """Read up to and including the first blank line, but no more than `max_bytes`."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _to_record_batches(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        batch_bytes += sum(
            len(chunk.get(name, "")) for name in ("warc_header", "http_header", "data")
        )
        if batch_bytes >= ARROW_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, CHUNK_ARROW_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_ARROW_SCHEMA)
