"""Convert legacy ARC archives to WARC, deduplicating payloads.

Conversion takes two passes. The first indexes each response's payload digest, so Spark can find duplicates on narrow
rows. The second rewrites each file using its own list of duplicates. Payloads are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.llm import warc
from sitewarden.llm.arc import ArcRecord, CorruptRecord, read_arc
from sitewarden.llm.files import new_file, open_file
from sitewarden.llm.tables import materialize_to_parquet, map_partition_rows
from sitewarden.operators.skew import join_aggregate, repartition_and_group
from sitewarden.session import materialize, get_shuffle_partitions
from sitewarden.sources import folders

MIN_REVISIT_BYTES = 100
DEFAULT_PRECEDENCE = ("date",)

INDEX_SCHEMA = """path string, `offset` bigint, record_id string, url string, date string, http_head string,
    payload_bytes bigint, payload_digest string"""
REPORT_SCHEMA = """arc_path string, path string, n_records bigint, n_revisits bigint,
    damage array<struct<`offset`: bigint, reason: string>>"""
CORRUPT_RECORDS_TYPE = pa.list_(
    pa.struct([("offset", pa.int64()), ("reason", pa.string())])
)


def list_archive_files(
    spark: SparkSession, input_dir: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Return the ``path`` of every file under ``input_dir`` that matches ``pattern``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(input_dir).select("path")


def convert_arc_files(
    files: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Sequence[Column | str] = DEFAULT_PRECEDENCE,
) -> DataFrame:
    """Write one WARC file to ``output_dir`` for each ARC file in the ``path`` column.

    The version block becomes a warcinfo record, HTTP and DNS captures become responses, and all other captures become
    resources. Record IDs are derived from the source file name, offset and content, so reruns are byte-identical.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first by ``precedence``
    (over the columns of ``INDEX_SCHEMA``), then by path and offset, keeps the payload, and the others become revisit
    records that refer to it.

    Returns one row per file: ``arc_path``, the WARC ``path``, ``n_records``, ``n_revisits``, and ``damage``, which
    lists the offset and reason of each skipped corrupt record. Null paths and other columns are ignored, and duplicate
    paths are converted once. An empty file produces an empty WARC, and an empty DataFrame produces no files. Header
    lines and records may be of any length, and large records are streamed.
    """
    spark = files.sparkSession
    paths = materialize(files.select("path").dropna().distinct())
    index = materialize_to_parquet(
        map_partition_rows(
            paths.repartition(get_shuffle_partitions(spark)),
            _index_responses,
            INDEX_SCHEMA,
        ),
        "arc-index",
    )
    duplicates = _find_duplicate_payloads(
        index.where(F.col("payload_bytes") >= min_revisit_bytes), precedence
    )
    grouped_by_path = repartition_and_group(
        paths.unionByName(duplicates, allowMissingColumns=True), "path"
    )
    qualified_output_dir = folders.qualify_path(spark, output_dir)

    def convert_group(file_duplicates: pa.Table) -> pa.Table:
        return _convert_file(qualified_output_dir, file_duplicates)

    return materialize_to_parquet(
        grouped_by_path.applyInArrow(convert_group, REPORT_SCHEMA), "warc-files"
    )


def require_no_corruption(report: DataFrame) -> DataFrame:
    """Return the ``convert_arc_files`` report unchanged, or raise ValueError if it lists any corrupt record."""
    if corrupt_record := report.select("arc_path", F.inline("damage")).first():
        raise ValueError(
            f"{corrupt_record.arc_path} is damaged at byte {corrupt_record.offset}: {corrupt_record.reason}"
        )
    return report


def _find_duplicate_payloads(
    index: DataFrame, precedence: Sequence[Column | str]
) -> DataFrame:
    sort_key = F.struct(*precedence, "path", "offset")
    original = F.min_by(
        F.struct("record_id", "url", "date", "path", "offset"), sort_key
    ).alias("original")
    originals = (
        index.groupBy("payload_digest")
        .agg(original, F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    is_duplicate = (F.col("path") != F.col("original.path")) | (
        F.col("offset") != F.col("original.offset")
    )
    duplicates = join_aggregate(index, originals, ["payload_digest"]).where(
        is_duplicate
    )
    return duplicates.select(
        "path", "offset", "original.record_id", "original.url", "original.date"
    )


def _to_warc_fields(
    path: str, record: ArcRecord
) -> tuple[dict[str, str | None], bytes, int]:
    """Return an ARC record's WARC headers, its HTTP status line and headers, and its payload length in bytes."""
    url = record.fields["url"]
    ip = record.fields["ip"]
    scheme = url.partition(":")[0].lower()
    http_head, payload = (
        warc.split_http_response(record.pieces())
        if scheme in ("http", "https")
        else (b"", record.pieces())
    )
    payload_bytes, payload_digest = warc.compute_content_digest(payload)
    record_key = f"{path.rpartition('/')[2]}#{record.offset} {url} {record.fields['date']} {payload_digest}"
    content_type = quote(record.fields["content_type"], f"{punctuation} ")
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": record.date.isoformat().replace("+00:00", "Z"),
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
    }
    if scheme != "filedesc":
        headers |= {
            "WARC-Type": "response" if http_head or scheme == "dns" else "resource",
            "WARC-Target-URI": quote(url, punctuation),
            "WARC-IP-Address": None if ip in ("-", "0.0.0.0") else ip,
            "WARC-Payload-Digest": payload_digest,
            "Content-Type": (
                warc.HTTP_RESPONSE_CONTENT_TYPE
                if http_head
                else headers["Content-Type"]
            ),
        }
    return headers, http_head, payload_bytes


def _index_responses(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        with open_file(file["path"]) as stream:
            for record in read_arc(stream):
                if isinstance(record, CorruptRecord):
                    continue
                headers, http_head, payload_bytes = _to_warc_fields(
                    file["path"], record
                )
                if headers["WARC-Type"] == "response":
                    yield {
                        "path": file["path"],
                        "offset": record.offset,
                        "record_id": headers["WARC-Record-ID"],
                        "url": headers["WARC-Target-URI"],
                        "date": headers["WARC-Date"],
                        "http_head": http_head.decode("latin-1"),
                        "payload_bytes": payload_bytes,
                        "payload_digest": headers["WARC-Payload-Digest"],
                    }


def _build_revisit_headers(original: dict) -> dict[str, str]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }


def _convert_file(output_dir: str, duplicates: pa.Table) -> pa.Table:
    arc_path = duplicates["path"][0].as_py()
    originals_by_offset = {
        row["offset"]: row for row in duplicates.drop_null().to_pylist()
    }
    stem = arc_path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    # Append a hash of the path, because files in different directories may share a name.
    warc_path = f"{output_dir}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, arc_path).hex[:12]}.warc.gz"
    n_records = 0
    corrupt_records = []
    warcinfo_id = None
    with open_file(arc_path) as source, new_file(warc_path) as output:
        for record in read_arc(source):
            if isinstance(record, CorruptRecord):
                corrupt_records.append((record.offset, record.reason))
                continue
            headers, http_head, _ = _to_warc_fields(arc_path, record)
            if headers["WARC-Type"] == "warcinfo":
                warcinfo_id = headers["WARC-Record-ID"]
            else:
                headers["WARC-Warcinfo-ID"] = warcinfo_id
            if record.offset in originals_by_offset:
                output.write(
                    warc.format_record(
                        headers
                        | _build_revisit_headers(originals_by_offset[record.offset]),
                        http_head,
                    )
                )
            else:
                output.writelines(
                    warc.iter_record_chunks(
                        headers,
                        record.pieces(),
                        warc.compute_content_digest(record.pieces()),
                    )
                )
            n_records += 1
    return pa.table(
        {
            "arc_path": [arc_path],
            "path": [warc_path],
            "n_records": [n_records],
            "n_revisits": [len(originals_by_offset)],
            "damage": pa.array([corrupt_records], CORRUPT_RECORDS_TYPE),
        }
    )
