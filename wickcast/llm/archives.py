"""Convert legacy ARC crawls to WARC with payload deduplication.

The first pass indexes the records in each file, and grouping the index by payload hash identifies
duplicate captures. The second pass streams each ARC file into its WARC file. Payloads are never
shuffled, and each task holds one record in memory at a time.
"""

import gzip
import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickcast.llm.archive_records import (
    ArcRecord,
    CorruptArchiveError,
    iter_arc_records,
    sha1_label,
    split_http,
    serialize_warc_record,
    iter_warc_records,
)
from wickcast.llm.batches import SLICE_BYTES
from wickcast.llm.joins import salted_join
from wickcast.session import get_target_parallelism, materialize

# Standard WARC profile URI for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = (
    "path string, record_no long, record_id string, url string, date string, http_head string,"
    " payload_bytes long, payload_sha256 binary"
)
_MANIFEST_SCHEMA = (
    "arc_path string, warc_path string, captures long, revisits long, fault string"
)
_RECORDS_SCHEMA = (
    "path string, record_type string, record_id string, refers_to string, url string, date string,"
    " payload_digest string, http_head string, payload_bytes long, payload binary"
)
_CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)
# Hadoop URI schemes that correspond to Arrow's ``s3`` scheme.
_HADOOP_S3_SCHEME = re.compile("^s3[an]://")


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
) -> DataFrame:
    """Write a ``.warc.gz`` into ``target`` for every ``.arc`` and ``.arc.gz`` under ``source``.

    Version blocks become ``warcinfo`` records, HTTP captures become ``response`` records and other
    captures become ``resource`` records. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first capture ordered by ``precedence`` (over the columns of ``index_arc``)
    keeps the payload, and the rest become ``revisit`` records that reference it. Returns a manifest
    with one row per file. IDs are derived from the records and their positions, so reruns and task
    retries are idempotent.

    Empty payloads get no special handling, and large ones are not truncated. A missing IP address
    or content type (``-``) is omitted. NULL precedence sorts last, and ties are broken by path and
    record number. Duplicate records become revisits. Corrupt sections are skipped up to the next
    header, and a decompression error skips the rest of the file. The manifest reports each file's
    first error in ``fault`` and is empty if there are no input files.
    """
    files_df = _list_files(spark, source, "*.{arc,arc.gz}")
    revisits = find_revisits(
        materialize(index_arc(files_df)), min_revisit_bytes, precedence
    )
    file_revisits_df = revisits.groupBy("path").agg(
        F.collect_list(F.struct("record_no", "original")).alias("revisits")
    )
    create_directory(target)
    conversions_df = files_df.join(file_revisits_df, "path", "left").repartition(
        get_target_parallelism(spark)
    )
    return materialize(
        _flat_map(conversions_df, partial(_convert_file, target), _MANIFEST_SCHEMA)
    )


def index_arc(files_df: DataFrame) -> DataFrame:
    """Return one metadata row per capture, without its payload, for the ARC files in ``path``."""

    def index_file(path: str) -> Iterator[tuple]:
        for record_no, record_id, record in _iter_records_with_ids(path, faults=[]):
            if not record.url.startswith("filedesc:"):
                header, payload = split_http(record.block)
                metadata = (
                    path,
                    record_no,
                    record_id,
                    _quote_url(record.url),
                    record.date,
                )
                yield *metadata, header.decode("latin-1"), len(payload), hashlib.sha256(
                    payload
                ).digest()

    return _flat_map(files_df, index_file, _INDEX_SCHEMA)


def find_revisits(
    index_df: DataFrame, min_bytes: int, precedence: Column | str
) -> DataFrame:
    """Return captures with duplicate payloads, each with a reference to its ``original``.

    Payloads are compared by SHA-256 because files with SHA-1 collisions exist on the web.
    """
    captures_df = index_df.where(F.col("payload_bytes") >= min_bytes)
    original = F.struct("record_id", "url", "date").alias("original")
    sort_key = F.struct(
        F.struct(F.isnull(precedence), precedence), "path", "record_no", original
    )
    originals_df = (
        captures_df.groupBy("payload_sha256")
        .agg(
            F.min(sort_key)["original"].alias("original"),
            F.count("*").alias("captures"),
        )
        .where("captures > 1")
    )
    locations_df = captures_df.select(
        "payload_sha256", "path", "record_no", "record_id"
    )
    return (
        salted_join(
            locations_df, originals_df, ["payload_sha256"], "record_id", "inner"
        )
        .where("record_id != original.record_id")
        .select("path", "record_no", "original")
    )


def read_warc(
    spark: SparkSession, directory: str, include_payloads: bool = True
) -> DataFrame:
    """Read the WARC files under ``directory`` into one row per record.

    ``payload`` is NULL if ``include_payloads`` is false. ``payload_bytes`` counts the bytes stored
    in the record itself, so it is 0 for a revisit. A corrupt file or a payload that does not match
    its SHA-1 digest raises an error.
    """

    def read_file(path: str) -> Iterator[tuple]:
        field_names = (
            "type",
            "record-id",
            "refers-to",
            "target-uri",
            "date",
            "payload-digest",
        )
        with _open_archive(path) as stream:
            for fields, block in iter_warc_records(stream):
                record_type, *metadata, digest = (
                    fields.get(f"warc-{name}") for name in field_names
                )
                header, payload = split_http(block)
                should_verify = record_type in ("response", "resource") and (
                    digest or ""
                ).startswith("sha1:")
                if should_verify and digest != sha1_label(payload):
                    raise CorruptArchiveError(
                        f"a payload in {path} does not match {digest}"
                    )
                content = (
                    header.decode("latin-1"),
                    len(payload),
                    payload if include_payloads else None,
                )
                yield path, record_type, *metadata, digest, *content

    return _flat_map(
        _list_files(spark, directory, "*.{warc,warc.gz}"), read_file, _RECORDS_SCHEMA
    )


def with_originals(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to."""
    originals_df = records_df.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits = records_df.where("refers_to IS NOT NULL")
    return records_df.where("refers_to IS NULL").unionByName(
        salted_join(revisits, originals_df, ["refers_to"], "record_id"),
        allowMissingColumns=True,
    )


def create_directory(path: str) -> None:
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path)


@contextmanager
def writing(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file hidden from Spark, then rename it to ``path`` on success."""
    fs, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".{uuid.uuid4().hex}.open")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _convert_file(
    target: str, path: str, revisits: list[dict] | None
) -> Iterator[tuple]:
    originals = {
        revisit["record_no"]: revisit["original"] for revisit in revisits or ()
    }
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    capture_count, warcinfo_id, faults = 0, None, []
    with writing(posixpath.join(target, filename)) as stream:
        for record_no, record_id, record in _iter_records_with_ids(path, faults):
            common_fields = {"WARC-Record-ID": record_id, "WARC-Date": record.date}
            if record.url.startswith("filedesc:"):
                fields, block = _build_warcinfo_record(record, filename)
                warcinfo_id = record_id
            else:
                fields, block = _build_capture_record(
                    record, warcinfo_id, originals.get(record_no)
                )
                capture_count += 1
            # One gzip member per record lets a reader seek to any record.
            stream.write(
                gzip.compress(
                    serialize_warc_record(common_fields | fields, block), 1, mtime=0
                )
            )
    yield path, posixpath.join(target, filename), capture_count, len(originals), next(
        iter(faults), None
    )


def _build_warcinfo_record(record: ArcRecord, filename: str) -> tuple[dict, bytes]:
    version = record.block.strip().splitlines()[0].decode(errors="replace")
    block = f"format: WARC 1.1\r\nconverted-from: {record.url}\r\narc-version: {version}\r\n"
    content_type = "application/warc-fields"
    return {
        "WARC-Type": "warcinfo",
        "WARC-Filename": filename,
        "Content-Type": content_type,
    }, block.encode()


def _build_capture_record(
    record: ArcRecord, warcinfo_id: str, original: dict | None
) -> tuple[dict, bytes]:
    header, payload = split_http(record.block)
    fields = {
        "WARC-Type": "response" if header else "resource",
        "WARC-Target-URI": _quote_url(record.url),
        "WARC-IP-Address": record.ip.strip("-"),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": sha1_label(payload),
        "Content-Type": (
            "application/http; msgtype=response"
            if header
            else record.content_type.strip("-")
        ),
    }
    if original is None:
        return fields, record.block
    return (
        fields
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        header,
    )


def _iter_records_with_ids(
    path: str, faults: list[str]
) -> Iterator[tuple[int, str, ArcRecord]]:
    """Yield records with their numbers and generated IDs. Append corruption errors to ``faults``."""
    try:
        with _open_archive(path) as stream:
            for record_no, record in enumerate(iter_arc_records(stream, faults)):
                record_key = f"{path} {record_no} {record.url} {record.date}"
                yield record_no, f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", record
    except _CORRUPTION_ERRORS as error:
        faults.append(str(error))


def _quote_url(url: str) -> str:
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]")


def _list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.load(
        directory, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[tuple]], ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            out for batch in batches for row in batch.to_pylist() for out in func(**row)
        )
        for output_rows in _batch_by_size(results):
            yield pa.record_batch(list(zip(*output_rows)), schema=schema)

    return df.mapInArrow(process_partition, ddl)


def _batch_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield batches of about ``SLICE_BYTES`` to bound task memory when payloads are large."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    path = _HADOOP_S3_SCHEME.sub("s3://", path)
    return FileSystem.from_uri(
        quote(path, safe=":/@") if ":/" in path else posixpath.abspath(path)
    )


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_stream(fs_path, compression=None) as stream:
        yield gzip.open(stream) if path.endswith(".gz") else io.BufferedReader(stream)
