"""Tests for ARC parsing and ARC-to-WARC conversion. All crawl data and corruption cases are synthetic."""

import gzip
import hashlib
from io import BufferedReader, BytesIO
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitewarden.llm import arc
from sitewarden.llm.arc import CorruptRecord, read_arc
from sitewarden.llm.archives import (
    list_archive_files,
    convert_arc_files,
    require_no_corruption,
)
from sitewarden.llm.warc import format_record, list_captures, parse_records, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE = "<p>é</p>".encode().ljust(100)


def record(
    version, url, block, date="19961104142103", content_type="text/html", extra_length=0
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block) + extra_length}\n".encode()
        + block
        + b"\n"
    )


def make_version_record(version):
    block = f"{version} 0 test\nURL and so on\n".encode()
    return record(version, "filedesc://old.arc", block, content_type="text/plain")


def parse_archive_chunks(*chunks):
    records = read_arc(BufferedReader(BytesIO(b"".join(chunks))))
    return [
        item.reason if isinstance(item, CorruptRecord) else item.block
        for item in records
    ][1:]


@settings(deadline=None)
@given(
    st.sampled_from([1, 2]),
    st.sampled_from([bytes, gzip.compress]),
    st.lists(
        st.one_of(
            st.binary(), st.just(record(1, "http://inner/", b"looks like a record"))
        )
    ),
)
def test_declared_lengths_delimit_arbitrary_bytes(version, pack, blocks):
    records = [
        make_version_record(version),
        *(record(version, "http://a.example/x y", block) for block in blocks),
    ]
    assert parse_archive_chunks(*map(pack, records)) == blocks


def test_version_block_sets_header_format_of_subsequent_records():
    data = (
        make_version_record(2)
        + record(2, "http://a/", b"2")
        + make_version_record(1)
        + record(1, "http://b/", b"1")
    )
    _, v2_record, _, v1_record = read_arc(BufferedReader(BytesIO(data)))
    assert (
        v2_record.fields.items()
        > {"content_type": "text/html", "filename": "old.arc", "status": "200"}.items()
    )
    assert (v1_record.version, v1_record.fields["content_type"]) == (1, "text/html")


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (b"stray\nlines\n", "bad_header"),
        (record(1, "http://a/", b"some body", date="19961399000000"), "bad_date"),
        (record(1, "http://a/", b"some body", extra_length=-3), "wrong_length"),
        (record(1, "http://a/", b"some body", extra_length=20), "wrong_length"),
        (record(1, "http://a/", b"some body", extra_length=5000), "wrong_length"),
        (record(1, "http://a/", b"some body", extra_length=10**12), "wrong_length"),
    ],
)
def test_parsing_resumes_after_corrupt_record(broken, reason):
    valid = record(1, "http://a/", b"good")
    assert parse_archive_chunks(
        make_version_record(1), valid, broken, valid, valid
    ) == [b"good", reason, b"good", b"good"]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_streams_large_blocks_and_recovers_from_oversized_length(pack, monkeypatch):
    monkeypatch.setattr(arc, "READ_BYTES", 64)
    blocks = [bytes(range(256)) * n for n in (3, 0, 5)]
    first, *rest = (record(1, "http://a/", block) for block in blocks)
    chunks = list(
        map(
            pack,
            [
                make_version_record(1),
                first,
                record(1, "http://b/", b"x", extra_length=900),
                *rest,
            ],
        )
    )
    assert parse_archive_chunks(*chunks) == [blocks[0], "wrong_length", *blocks[1:]]
    *_, last = read_arc(BufferedReader(BytesIO(b"".join(chunks))))
    assert set(map(len, last.pieces())) == {64}


def test_megabyte_url_round_trips_with_payload(spark, tmp_path, out):
    urls = ["http://a.example/" + "x" * 1_000_000, "http://a.example/copy"]
    (tmp_path / "long.arc").write_bytes(
        make_version_record(2)
        + b"".join(record(2, url, HTTP_HEADER + PAGE) for url in urls)
    )
    report_df = require_no_corruption(
        convert_arc_files(list_archive_files(spark, str(tmp_path)), out)
    )
    captures_df = (
        list_captures(report_df)
        .orderBy("record_type")
        .select("url", "payload_bytes", "original_headers")
    )
    assert captures_df.collect() == [
        (urls[0], 100, None),
        (urls[1], 100, {"content-type": "text/html"}),
    ]


def test_truncated_gzip_member_preserves_earlier_records():
    members = map(
        gzip.compress,
        (
            make_version_record(1),
            record(1, "http://a/", b"a"),
            record(1, "http://b/", PAGE),
        ),
    )
    assert parse_archive_chunks(b"".join(members)[:-20]) == [b"a", "broken_gzip"]


def test_detects_modified_warc_block():
    data = gzip.decompress(format_record({"WARC-Type": "resource"}, b"payload"))
    with pytest.raises(ValueError, match="damaged"):
        list(
            parse_records(BufferedReader(BytesIO(data.replace(b"payload", b"PAYLOAD"))))
        )


def test_conversion_deduplicates_payloads_and_is_idempotent(spark, tmp_path, out):
    large_payload = bytes(range(256)) * 30_000
    v1_records = [
        make_version_record(1),
        record(
            1, "http://a.example/late copy", HTTP_HEADER + PAGE, date="20010101000000"
        ),
        record(1, "http://a.example/small", HTTP_HEADER + PAGE[:99]),
        record(1, "http://a.example/empty", HTTP_HEADER),
        record(1, "ftp://a.example/large", large_payload, content_type="no-type"),
    ]
    v2_records = [
        make_version_record(2),
        record(2, "http://b.example/original", HTTP_HEADER + PAGE),
        record(2, "http://b.example/tie", HTTP_HEADER + PAGE),
        record(2, "http://b.example/small", HTTP_HEADER + PAGE[:99]),
    ]
    (tmp_path / "one.arc").write_bytes(b"".join(v1_records) + b"junk")
    (tmp_path / "two words.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (tmp_path / "empty.arc").write_bytes(b"")
    edge_cases_df = spark.createDataFrame(
        [(None,), (str(tmp_path / "empty.arc"),)], "path string"
    )
    files_df = list_archive_files(spark, str(tmp_path))
    files_df = (
        files_df.union(files_df).union(edge_cases_df).withColumn("offset", F.lit("x"))
    )

    report_df = convert_arc_files(files_df, out)
    counts = sorted(
        (row.n_records, row.n_revisits, row.damage) for row in report_df.collect()
    )
    assert counts == [
        (0, 0, []),
        (4, 1, []),
        (5, 1, [(len(b"".join(v1_records)), "bad_header")]),
    ]
    with pytest.raises(ValueError, match="one.arc is damaged"):
        require_no_corruption(report_df)
    rows = read_warc(report_df).withColumn("seconds", F.unix_seconds("date")).collect()
    by_url = {
        row.url.partition("//")[2]: row for row in rows if row.record_type != "warcinfo"
    }
    original = by_url["b.example/original"]
    assert {
        url: (row.record_type, row.refers_to, row.payload)
        for url, row in by_url.items()
    } == {
        "a.example/late%20copy": ("revisit", original.record_id, b""),
        "a.example/small": ("response", None, PAGE[:99]),
        "a.example/empty": ("response", None, b""),
        "a.example/large": ("resource", None, large_payload),
        "b.example/original": ("response", None, PAGE),
        "b.example/tie": ("revisit", original.record_id, b""),
        "b.example/small": ("response", None, PAGE[:99]),
    }
    assert (
        by_url["b.example/tie"].payload_digest
        == f"sha256:{hashlib.sha256(PAGE).hexdigest()}"
    )
    assert (original.seconds, original.http_headers) == (
        847117263,
        {"content-type": "text/html"},
    )
    assert len({row.record_id for row in rows}) == 9

    first_run_output = {path: path.read_bytes() for path in Path(out).iterdir()}
    convert_arc_files(files_df, out)
    assert {path: path.read_bytes() for path in Path(out).iterdir()} == first_run_output


def test_empty_input_produces_no_records(spark, out):
    assert (
        read_warc(
            convert_arc_files(spark.createDataFrame([], "path string"), out)
        ).count()
        == 0
    )
