"""Write pages as WARC files and make whole-file gzip archives seekable.

An archive compressed as one gzip stream can only be read sequentially. ``normalize_archives`` decompresses
it once, rewrites each record as a separate gzip member, and writes a sidecar index of their offsets.
Records can then be fetched individually, and multiple tasks can read one archive in parallel.
"""

import gzip
import hashlib
import io
import itertools
import json
import posixpath
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.llm.batches import map_partitions
from framecast.llm.task_files import (
    commit_manifest,
    create_file,
    create_output_folder,
    open_file,
    read_manifest,
    repartition_by_file,
)
from framecast.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    format_http_header,
    payload_digest,
    read_records,
    split_response,
)
from framecast.operators.joins import join_dimension
from framecast.sources.files import Folder
from framecast.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, target_uri string"
CONTENT_SCHEMA = (
    "fields map<string, string>, http_fields map<string, string>, payload binary"
)
BATCH_BYTES = 1 << 22


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _rows_to_columns(rows: list[dict]) -> dict[str, list]:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _with_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and, if the payload is a duplicate, the ``original`` page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("bigint").alias("page_id")
    page = F.struct(page_id, "url", F.sha2(payload, 256).alias("sha256"))
    hashed_pages = pages.select(page.alias("page"), payload.alias("payload"))
    eligible = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes).select(
            "page", "page.sha256"
        )
    )
    first_page = F.min(F.struct(F.isnull("page.page_id"), "page"))["page"]
    originals = eligible.groupBy("sha256").agg(
        first_page.alias("original"), F.count("*").alias("copies")
    )
    duplicates = join_dimension(
        eligible, originals.filter(F.col("copies") > 1), ["sha256"], "inner"
    )
    duplicates = (
        duplicates.filter(F.col("page") != F.col("original"))
        .select("page", "original")
        .distinct()
    )
    return hashed_pages.join(materialize(duplicates), "page", "left")


def _record_id(page: dict) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(page)).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _format_page_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page["page_id"],
    }
    if not original:
        return format_record(fields, format_http_header(len(payload)) + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_FIELD: original["page_id"],
    }
    return format_record(fields | revisit_fields, format_http_header(len(payload)))


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 6,
) -> DataFrame:
    """Write a record for each ``page_id``, ``url`` and ``html`` into whole-file gzip archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets a response
    record and the others get revisit records. Null ids rank last and ties are broken by URL. A null ``html``
    is treated as empty, a null ``url`` becomes ``about:blank``, and duplicate rows produce duplicate records.
    Output rolls over to a new archive once it reaches ``archive_bytes`` uncompressed. Returns the ``path`` of
    each archive, or no rows for empty input.
    """
    folder = create_output_folder(pages.sparkSession, path)
    uri = folder.uri()
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = (_format_page_record(**row, date=date) for row in _iter_rows(batches))
        for file_index, first_record in enumerate(records):
            name = (
                f"pages-{TaskContext.get().partitionId():08d}-{file_index:06d}.warc.gz"
            )
            with (
                create_file(uri, name) as file,
                gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
            ):
                size = 0
                for record in itertools.chain([first_record], records):
                    if (size := size + stream.write(record)) >= archive_bytes:
                        break
            yield {"path": [posixpath.join(uri, name)]}

    return commit_manifest(
        map_partitions(
            _with_original_pages(pages, min_revisit_bytes),
            write_partition,
            "path string",
        ),
        folder,
    )


def find_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path`` of every non-empty ``.warc.gz`` file in a folder."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def _normalize_archive(source: str, folder_uri: str, level: int) -> dict:
    """Rewrite one archive and build its index in a single pass."""
    stem = re.sub(
        r"[^A-Za-z0-9-]", "-", posixpath.basename(source).removesuffix(".warc.gz")
    )
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    count, offset, error = 0, 0, None
    with (
        open_file(source) as file,
        gzip.GzipFile(fileobj=file, mode="rb") as decompressed,
        create_file(folder_uri, name + INDEX_SUFFIX) as index,
        create_file(folder_uri, name) as archive,
    ):
        try:
            for record in read_records(decompressed):
                length = archive.write(gzip.compress(record.to_bytes(), level, mtime=0))
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                    "record_type": record.fields.get("warc-type"),
                    "record_id": record.fields.get("warc-record-id"),
                    "target_uri": record.fields.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                count, offset = count + 1, offset + length
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": source,
        "archive": name,
        "n_records": count,
        "size": offset,
        "error": error,
    }


def normalize_archives(archives: DataFrame, path: str, *, level: int = 6) -> DataFrame:
    """Rewrite each archive in the ``path`` column of ``archives`` to a new folder, with one gzip member per record.

    Record bytes are preserved regardless of the source's member boundaries. Returns a row for each distinct
    ``source``, with the new ``archive``, its ``n_records`` and its ``size``. For a corrupt source, records
    before the corruption are kept and ``error`` is set. An empty source produces an empty archive.
    """
    folder = create_output_folder(archives.sparkSession, path)
    uri = folder.uri()

    def normalize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _rows_to_columns([_normalize_archive(row["path"], uri, level)])
            for row in _iter_rows(batches)
        )

    sources = repartition_by_file(archives.select("path").dropna().distinct(), "path")
    schema = (
        "source string, archive string, n_records bigint, size bigint, error string"
    )
    return commit_manifest(map_partitions(sources, normalize_partition, schema), folder)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the location, type, id and target URI of each record in a committed folder of normalized archives."""
    read_manifest(spark, path)
    return (
        spark.read.schema(INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(path)
    )


def fetch_records(entries: DataFrame, path: str) -> DataFrame:
    """Add each record's ``fields``, ``http_fields`` and ``payload`` to any subset of ``read_index``'s rows."""
    uri = Folder(entries.sparkSession, path).uri()

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for name, archive_entries in itertools.groupby(
            _iter_rows(batches), lambda entry: entry["archive"]
        ):
            with (
                open_file(posixpath.join(uri, name)) as file,
                io.BufferedReader(file, 1 << 20) as archive,
            ):
                for entry in archive_entries:
                    archive.seek(entry["offset"])
                    (record,) = read_records(
                        io.BytesIO(gzip.decompress(archive.read(entry["length"])))
                    )
                    http_fields, payload = split_response(record)
                    yield entry | {
                        "fields": record.fields,
                        "http_fields": http_fields,
                        "payload": payload,
                    }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer, size = [], 0
        for record in iter_records(batches):
            buffer.append(record)
            if (
                size := size + record["length"] + len(record["payload"])
            ) >= BATCH_BYTES:
                yield _rows_to_columns(buffer)
                buffer, size = [], 0
        if buffer:
            yield _rows_to_columns(buffer)

    return map_partitions(entries, fetch_partition, f"{INDEX_SCHEMA}, {CONTENT_SCHEMA}")
