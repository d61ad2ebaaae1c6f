"""Serialize and parse WARC 1.1 (ISO 28500) records, and read WARC files into DataFrames."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.llm.arc import read_chunks, open_decompressed
from sitewarden.llm.files import open_file
from sitewarden.llm.tables import materialize_to_parquet, map_partition_rows
from sitewarden.operators.skew import join_aggregate
from sitewarden.session import get_shuffle_partitions

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
COMPRESSION_LEVEL = 4

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")

_RECORD_METADATA_SCHEMA = """file string, record_id string, record_type string, url string, date timestamp, refers_to string,
    payload_digest string, http_headers map<string, string>"""


class ContentDigest(NamedTuple):
    """Content length and digest, in the ``algorithm:value`` format used by WARC headers."""

    n_bytes: int
    digest: str


def compute_content_digest(chunks: Iterable[bytes]) -> ContentDigest:
    """Compute the length and SHA-256 digest of a stream of chunks."""
    n_bytes, hasher = 0, hashlib.sha256()
    for chunk in chunks:
        n_bytes += len(chunk)
        hasher.update(chunk)
    return ContentDigest(n_bytes, f"sha256:{hasher.hexdigest()}")


def split_http_response(chunks: Iterator[bytes]) -> tuple[bytes, Iterator[bytes]]:
    """Split an HTTP response into its head (status line and headers) and payload chunks. Non-HTTP input is all payload."""
    buffer = next(chunks, b"")
    if not buffer.startswith(b"HTTP/"):
        return b"", chain([buffer], chunks)
    while not (blank_line := _BLANK_LINE_PATTERN.search(buffer)) and (
        next_chunk := next(chunks, b"")
    ):
        buffer += next_chunk
    head_end = blank_line.end() if blank_line else len(buffer)
    return buffer[:head_end], chain([buffer[head_end:]], chunks)


def iter_record_chunks(
    headers: Mapping[str, str | None], block: Iterable[bytes], digest: ContentDigest
) -> Iterator[bytes]:
    """Stream one record as a gzip member, omitting ``None`` headers and adding the block's digest and length."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest.digest,
        "Content-Length": digest.n_bytes,
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    yield from map(
        compressor.compress,
        chain([f"WARC/1.1\r\n{header_lines}\r\n".encode()], block, [b"\r\n\r\n"]),
    )
    yield compressor.flush()


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record whose block is already in memory. See ``iter_record_chunks``."""
    return b"".join(
        iter_record_chunks(headers, [block], compute_content_digest([block]))
    )


def parse_records(
    stream: BufferedReader,
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and an iterator over its block chunks.

    A block iterator is only valid until the next record is read. Raises if a block is truncated or fails its digest check.
    """
    content = open_decompressed(stream)
    for line in filter(bytes.strip, content):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = _fields(iter(lambda: content.readline().strip(), b""))
        block = _verify_block(
            headers, read_chunks(content, int(headers["content-length"]))
        )
        yield headers, block
        for _ in block:
            pass


def read_warc(files: DataFrame) -> DataFrame:
    """Read the WARC files listed in the ``path`` column, returning one row per record with its ``payload``.

    Files are streamed one record at a time. Null paths and other columns are ignored, duplicate paths are read once per
    occurrence, and an empty file or DataFrame produces no rows. A corrupt record raises an error.
    """
    return _read(files, keeps_payload=True)


def list_captures(files: DataFrame) -> DataFrame:
    """Read records like ``read_warc``, but skip warcinfo records and return ``payload_bytes`` instead of ``payload``.

    Payloads are streamed only to count their bytes, so they can be any size. A revisit record takes its size and
    ``original_headers`` (HTTP headers) from the record it references; both are null if that record is not in the input.
    """
    records = materialize_to_parquet(
        _read(files, keeps_payload=False).where(F.col("record_type") != "warcinfo"),
        "warc-records",
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = records.where(~is_revisit)
    revisit_targets = originals.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to"),
        "payload_bytes",
        F.col("http_headers").alias("original_headers"),
    )
    revisits = join_aggregate(
        records.where(is_revisit).drop("payload_bytes"),
        revisit_targets,
        ["refers_to"],
        "left",
    )
    return originals.unionByName(revisits, allowMissingColumns=True)


def _read(files: DataFrame, keeps_payload: bool) -> DataFrame:
    paths = (
        files.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(files.sparkSession))
    )
    payload_ddl = "payload binary" if keeps_payload else "payload_bytes bigint"
    return map_partition_rows(
        paths,
        partial(_read_record_rows, keeps_payload),
        f"{_RECORD_METADATA_SCHEMA}, {payload_ddl}",
    )


def _verify_block(
    headers: Mapping[str, str], block: Iterator[bytes]
) -> Iterator[bytes]:
    n_bytes, hasher = 0, hashlib.sha256()
    for chunk in block:
        n_bytes += len(chunk)
        hasher.update(chunk)
        yield chunk
    expected_digest = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-block-digest", "")
    )
    if (
        n_bytes < int(headers["content-length"])
        or expected_digest
        and expected_digest[1] != hasher.hexdigest()
    ):
        raise ValueError(f"record {headers.get('warc-record-id')} is damaged")


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    split_lines = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip()
        for name, colon, value in split_lines
        if colon
    }


def _read_record_rows(keeps_payload: bool, files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        with open_file(file["path"]) as stream:
            for headers, block in parse_records(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                http_head, payload = (
                    split_http_response(block) if is_http else (b"", block)
                )
                payload_field = (
                    {"payload": b"".join(payload)}
                    if keeps_payload
                    else {"payload_bytes": sum(map(len, payload))}
                )
                yield {
                    "file": file["path"],
                    "record_id": headers["warc-record-id"],
                    "record_type": headers["warc-type"],
                    "url": headers.get("warc-target-uri"),
                    "date": datetime.fromisoformat(headers["warc-date"]),
                    "refers_to": headers.get("warc-refers-to"),
                    "payload_digest": headers.get("warc-payload-digest"),
                    "http_headers": _fields(http_head.splitlines()[1:]),
                    **payload_field,
                }
