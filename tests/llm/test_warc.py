"""Tests for lossless WARC round trips and corrupt record detection."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.corpus import connect_corpus_db, generate_text, table
from tests.support import assert_rows, collect_sorted_rows
from tritally.llm import jobs, jobs_sql, warc_format
from tritally.llm.warc import read_warc, write_warc
from tritally.llm.warc_format import compress_record, read_records, format_sha1_digest

PAGE_SCHEMA = "page_id bigint, url string, html string"
VALID_MEMBER = compress_record({"WARC-Type": "resource"}, b"intact", 6)


def member(headers: str, block: bytes = b"body") -> bytes:
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


# Deliberately corrupt gzip members, keyed by a substring of the expected error message.
CORRUPT_MEMBERS = {
    "Content-Length says": [member("Content-Length: 3"), member("Content-Length: 5")],
    "lacks": [member("Content-Length: -4"), gzip.compress(b"HTTP/1.1\r\n\r\n")],
    "block does not": [
        member(f"Content-Length: 4\r\nWARC-Block-Digest: {format_sha1_digest(b'')}")
    ],
    "payload does not": [
        member(f"Content-Length: 4\r\nWARC-Payload-Digest: {format_sha1_digest(b'')}")
    ],
    "do not end": [gzip.compress(b"WARC/1.1\r\n")],
    "incorrect": [VALID_MEMBER[:-8] + bytes(8), b"no gzip at all"],
}


def summary(records_df):
    id_headers = "headers['warc-page-id']", "headers['warc-refers-to-page-id']"
    return records_df.selectExpr(
        *(f"bigint({header})" for header in id_headers), "record_type", "payload"
    )


@given(
    st.lists(st.binary() | st.just(b"\r\n\r\nWARC/1.1\r\n" + VALID_MEMBER)),
    st.integers(1, 300),
)
@settings(deadline=None)
def test_blocks_round_trip_with_any_read_buffer_size(blocks, read_bytes):
    members = [compress_record({"WARC-Type": "resource"}, block, 1) for block in blocks]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc_format, "READ_BYTES", read_bytes)
        records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(r.payload, r.size, r.error) for r in records] == [
        (block, len(compressed), None) for block, compressed in zip(blocks, members)
    ]


def test_reader_consumes_stream_lazily():
    large_member = compress_record(
        {}, random.Random(0).randbytes(10 * warc_format.READ_BYTES), 1
    )
    stream = io.BytesIO(VALID_MEMBER + large_member)
    next(read_records(stream))
    assert stream.tell() <= warc_format.READ_BYTES


def test_parses_folded_headers_and_sha256_digests():
    digest = hashlib.sha256(b"body").hexdigest()
    headers = (
        f"content-length:4\r\nNote: one\r\n\ttwo\r\nWARC-Block-Digest: sha256:{digest}"
    )
    (record,) = read_records(io.BytesIO(member(headers)))
    assert (record.headers["note"], record.payload, record.error) == (
        "one two",
        b"body",
        None,
    )


@pytest.mark.parametrize("message", CORRUPT_MEMBERS)
def test_reader_recovers_after_corrupt_record(message):
    for corrupt_member in CORRUPT_MEMBERS[message]:
        before, corrupt, after, truncated = read_records(
            io.BytesIO(VALID_MEMBER + corrupt_member + VALID_MEMBER + VALID_MEMBER[:-9])
        )
        assert message in corrupt.error and "ends inside" in truncated.error
        assert before.payload == after.payload == b"intact"


def test_edge_case_pages_round_trip(spark, cluster_plans, tmp_path):
    long_text = generate_text(300_000, 1, "ru")
    output_dir = tmp_path / "a b%20"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://x/\r\nA: é", "\r\n\r\n\0"),
        (4, "u", long_text),
    ]
    rows += [(None, "u", "same"), *[(5, "u", "same")] * 2]
    rows += [(n, "v", "same") for n in range(6, 40)]
    manifest = write_warc(
        table(spark, rows, PAGE_SCHEMA), str(output_dir), file_bytes=1500
    ).collect()
    records_df = read_warc(spark, str(output_dir))
    assert_rows(
        summary(records_df),
        [
            (1, None, "response", b""),
            (2, 1, "revisit", b""),
            (3, None, "response", b"\r\n\r\n\0"),
            (4, None, "response", long_text.encode()),
            *[(5, None, "response", b"same")] * 2,
            *((n, 5, "revisit", b"") for n in range(6, 40)),
        ],
    )
    assert {file.name: file.stat().st_size for file in output_dir.iterdir()} == {
        row.file: row.bytes for row in manifest
    }
    records_by_id = {
        record.headers["warc-record-id"]: record for record in records_df.collect()
    }
    assert {"about:blank", "http://x/%0D%0AA:%20%C3%A9"} <= {
        row.url for row in records_by_id.values()
    }
    for record_id, record in records_by_id.items():
        compressed = (output_dir / Path(record.file).name).read_bytes()[
            record.offset :
        ][: record.size]
        assert record_id.encode() in gzip.decompress(compressed)
        original = records_by_id[record.headers.get("warc-refers-to", record_id)]
        assert original.record_type == "response"
        assert original.payload_digest == record.payload_digest


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(n, "u", "abcd"[: 3 + n // 2]) for n in range(4)], PAGE_SCHEMA
    )
    write_warc(pages_df, str(tmp_path / "new"), min_revisit_bytes=4)
    record_types = [
        row[2] for row in collect_sorted_rows(summary(read_warc(spark, str(tmp_path))))
    ]
    assert record_types == ["response", "response", "response", "revisit"]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "new"))


@pytest.mark.parametrize("streamed", [("file",), ()])
def test_corrupt_record_fails_job_unless_skipped(
    spark, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr("tritally.llm.warc.ARROW_SCHEMES", streamed)
    (tmp_path / "cut.warc.gz").write_bytes(VALID_MEMBER + VALID_MEMBER[:30])
    (tmp_path / "empty.warc.gz").touch()
    with pytest.raises(
        PySparkException, match=f"cut.warc.gz at byte {len(VALID_MEMBER)}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    records_df = read_warc(spark, str(tmp_path), skip_damaged=True)
    assert_rows(
        records_df.selectExpr("offset", "error IS NULL"),
        [(0, True), (len(VALID_MEMBER), False)],
    )


def test_empty_table_round_trips(spark, tmp_path):
    assert_rows(write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "new")), [])
    assert_rows(read_warc(spark, str(tmp_path / "new")), [])


def test_round_trip_job_matches_sql(spark, medium_dir):
    result_df = jobs.warc_round_trip(spark, medium_dir)
    expected = connect_corpus_db(medium_dir).sql(jobs_sql.WARC_ROUND_TRIP)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def test_round_trip_job_handles_oversized_headers_and_empty_payloads(spark, tmp_path):
    rows = [
        (1, "é" * 200_000, "same"),
        (2, "é" * 300_000, "same"),
        (3, None, None),
        (4, "u", ""),
    ]
    table(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected, first_id_by_payload = [], {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_rows(
        jobs.warc_round_trip(spark, str(tmp_path), output=f"{tmp_path}/out"), expected
    )
    header_limited_df = read_warc(
        spark, f"{tmp_path}/out", skip_damaged=True, max_header_bytes=100_000
    )
    assert header_limited_df.filter("error IS NOT NULL").count() == 2
