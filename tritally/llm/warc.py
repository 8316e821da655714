"""Write pages to WARC archives and read them back, with one record stream per task.

Archives are streamed through Arrow's file systems: a shared mount, HDFS, S3, Google Cloud Storage
or Azure. Any other store is read through Spark, which loads a whole file into the task's memory.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tritally.llm.batches import CHUNK_BYTES, Batches, chunks
from tritally.llm.frames import document_key, salted_join_groups, text_or_empty
from tritally.llm.warc_format import (
    MAX_HEADER_BYTES,
    WarcError,
    compress_record,
    serialize_headers,
    read_records,
    format_sha1_digest,
)
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.files import FileSystemPath
from tritally.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Non-alphanumeric characters that are allowed unescaped in a URI.
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")

RECORD_SCHEMA = (
    "file string, offset bigint, size bigint, headers map<string, string>,"
    " http_headers map<string, string>, payload binary, error string"
)


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression_level: int = 6,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to the new directory ``path``; return ``(file, records, bytes)``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    a ``response`` record and the others are ``revisit`` records referring to it. The ids are stored
    in the ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID`` headers. A task rolls over to a new file
    after ``file_bytes`` and renames each file into place once complete, so retries are idempotent.

    The payload is the full HTML in UTF-8, or empty for null. A null URL becomes ``about:blank``,
    and characters not allowed in a URI are percent-encoded. Rows with a null id are dropped, and
    duplicate rows produce identical records. Other columns are ignored, and empty input produces
    an empty directory.
    """
    require_positive(file_bytes=file_bytes)
    valid_pages = pages.where(F.col(id_column).isNotNull()).select(
        document_key(id_column, html_column).alias("page"),
        F.coalesce(url_column, F.lit("about:blank")).cast("binary").alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    )
    path = FileSystemPath(pages.sparkSession, path).create_folder()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        fs, output_dir = _resolve_filesystem(path)
        rows = (
            row for chunk in chunks(batches, "payload") for row in chunk.to_pylist()
        )
        members = (
            _serialize_page_record(date, compression_level, **row) for row in rows
        )
        for file_index, first_member in enumerate(members):
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
            num_records = size = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as out:
                for member in chain([first_member], members):
                    num_records, size = num_records + 1, size + out.write(member)
                    if size >= file_bytes:
                        break
            fs.move(temp_path, f"{output_dir}/{file_name}")
            yield pa.record_batch(
                {"file": [file_name], "records": [num_records], "bytes": [size]}
            )

    return materialize(
        SkewAwareLookup(
            _find_duplicate_payloads(valid_pages, min_revisit_bytes), "page"
        )
        .join(valid_pages, "left")
        .sortWithinPartitions("page", "url")
        .mapInArrow(write_files, "file string, records bigint, bytes bigint")
    )


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page, original)`` for pages that duplicate the payload of a lower-id page."""
    digests = materialize(
        pages.where(F.length("payload") >= min_bytes).select(
            "page", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    groups = materialize(
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page.id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    dupes = salted_join_groups(digests, groups, ["digest"], "copies").where(
        "page.id > original.id"
    )
    return materialize(dupes.select("page", "original").distinct())


def _serialize_page_record(
    date: str, level: int, page: dict, url: bytes, payload: bytes, original: dict | None
) -> bytes:
    digest = format_sha1_digest(payload)

    def make_record_id(page_id: object) -> str:
        return (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {digest}')}>"
        )

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, URI_SAFE_CHARS),
        "WARC-Page-ID": quote(str(page["id"])),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original["id"]),
            "WARC-Refers-To-Target-URI": quote(original["url"], URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": quote(str(original["id"])),
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    return compress_record(headers, block, level)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    skip_damaged: bool = False,
    max_header_bytes: float = MAX_HEADER_BYTES,
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` into a DataFrame with one row per record.

    A task reads a file sequentially, decompresses one gzip member per record, delimits the block by
    its Content-Length and verifies the block and payload digests, one record at a time.

    Returns ``(file, offset, size, headers, http_headers, payload, error)``, where ``offset`` and
    ``size`` locate the member, followed by ``record_type``, ``url`` and ``payload_digest``. Header
    names are lowercased, and a missing header is null. A corrupt record fails the job; with
    ``skip_damaged`` it becomes a row with an ``error``. Headers exceeding ``max_header_bytes``
    count as corrupt, to guard against untrusted archives. Empty files and directories give no rows.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(path).select("path", "content")
    if FileSystemPath(spark, path).scheme() in ARROW_SCHEMES:
        paths = materialize(files.select("path"))
        files = paths.repartition(max(paths.count(), 1))
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, stream in _open_files(batches):
            with stream:
                for record in read_records(stream, max_header_bytes):
                    if record.error and not skip_damaged:
                        raise WarcError(
                            f"{file} at byte {record.offset}: {record.error}"
                        )
                    rows.append({"file": file, **vars(record)})
                    buffered_bytes += record.size + len(record.payload)
                    if buffered_bytes >= 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    headers = F.col("headers")
    return files.mapInArrow(read_files, RECORD_SCHEMA).select(
        "*",
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-payload-digest"].alias("payload_digest"),
    )


def _open_files(batches: Batches) -> Iterator[tuple[str, pa.NativeFile]]:
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            if "content" in batch.column_names:
                yield path, pa.BufferReader(batch["content"][row_index].as_buffer())
            else:
                fs, fs_path = _resolve_filesystem(path)
                yield path, fs.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow file system and path."""
    if urlsplit(path).scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return arrow_fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), "/:@")
    )
