"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

A first pass indexes the ARC records, and Spark selects the original capture of each payload across all files.
A second pass streams each ARC file into a WARC file. Payloads are never shuffled, and a task holds one record at
a time. The unit of work is the file, which crawlers roll over at 100 MB or 1 GB.
"""

import hashlib
import io
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, try_to_timestamp
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadproof.llm.archive_records import (
    ArchiveError,
    ArcRecord,
    digest,
    read_arc,
    read_warc,
    split_http,
    encode_warc_record,
)
from loadproof.llm.frames import store
from loadproof.llm.task_files import open_file, write_file
from loadproof.operators.joins import lookup_join, repartition_by_hash
from loadproof.sources.storage import join_path, qualify_path

# The profile that the WARC standard defines for a revisit of an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CAPTURE_SCHEMA = "path string, offset long, url string, date string, http_head string, digest string, payload_bytes long"
_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, refers_to string, "
    "payload_digest string, http_head string, payload binary"
)
_RECORD_TYPES = ("warcinfo", "response", "resource", "revisit")

_BATCH_BYTES = 4 << 20


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.arc*"
) -> DataFrame:
    """Recursively list the ``path`` of every file matching ``pattern``, without reading file contents."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("path"))


def convert_arc_files(
    files: DataFrame,
    output: str,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
) -> DataFrame:
    """Write a compressed WARC file into ``output`` for each distinct ARC ``path``, a URI that may end in ``.gz``.

    Version blocks become warcinfo records, HTTP captures become responses, and all others become resources.
    Responses with identical payloads of at least ``min_revisit_bytes`` (by default including empty payloads) are
    deduplicated: the one with the lowest ``precedence`` value is kept, and the others become revisits of it.
    ``precedence`` is an expression over a capture's ``url``, ``date`` and ``http_head``; nulls sort last, and ties
    are broken by path and offset. Record ids and file names depend only on the input, so task retries and reruns
    are idempotent.

    Returns each WARC ``path`` with its ``arc_path`` and record counts by type. If an ARC file is malformed, the
    records before the error are converted and ``problem`` holds the error message. A file that cannot be read or
    decompressed fails the job. Null paths and other columns are ignored, and empty input returns an empty result.
    """
    output_dir = qualify_path(files.sparkSession, output)
    paths = store(files.select("path").dropna().distinct(), "arc-files")
    captures = _read_files(paths, _read_arc_captures, _CAPTURE_SCHEMA).where(
        col("payload_bytes") >= min_revisit_bytes
    )
    rank = col(precedence) if isinstance(precedence, str) else precedence
    captures = store(
        captures.select("digest", "path", "offset", "url", "date", rank.alias("rank")),
        "captures",
    )

    original_capture = F.min(
        struct(isnull("rank"), "rank", "path", "offset", "url", "date")
    )
    revisits = (
        lookup_join(
            captures.select("digest", "path", "offset"),
            captures.groupBy("digest").agg(original_capture.alias("o")),
            "digest",
        )
        .where("path != o.path OR offset != o.offset")
        .select(
            "path",
            "offset",
            struct("o.path", "o.offset", "o.url", "o.date").alias("original"),
        )
    )

    def convert(
        key: tuple[pa.Scalar, ...], _: pa.Table, file_revisits: pa.Table
    ) -> pa.Table:
        originals_by_offset = dict(
            zip(
                file_revisits["offset"].to_pylist(),
                file_revisits["original"].to_pylist(),
            )
        )
        return _convert_file(key[0].as_py(), output_dir, originals_by_offset)

    by_file = (
        repartition_by_hash(paths, "path")
        .groupBy("path")
        .cogroup(repartition_by_hash(revisits, "path").groupBy("path"))
    )
    counts_schema = ", ".join(f"{record_type} long" for record_type in _RECORD_TYPES)
    return store(
        by_file.applyInArrow(
            convert, f"path string, arc_path string, {counts_schema}, problem string"
        ),
        "warc-files",
    )


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read each ``path`` into one row per record, with its main header fields, ``http_head`` and ``payload``.

    A revisit's payload is empty; ``refers_to`` is the ``record_id`` of the original. A malformed record or a digest
    mismatch fails the job. Null paths are ignored, and duplicate paths are read once.
    """
    records = _read_files(files, _read_warc_records, _RECORD_SCHEMA)
    return records.withColumn("date", try_to_timestamp("date"))


def _read_files(
    files: DataFrame, read_file: Callable[[str], Iterator[tuple]], schema: str
) -> DataFrame:
    """Distribute the distinct paths across tasks and return the rows that ``read_file`` yields for each."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_file(path)
        )
        for row_batch in _batch_rows(rows):
            yield pa.record_batch(
                [list(column) for column in zip(*row_batch)], schema=arrow_schema
            )

    return (
        repartition_by_hash(files.select("path").dropna(), "path")
        .distinct()
        .mapInArrow(read_partition, schema)
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, str | bytes))
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _read_arc_captures(path: str) -> Iterator[tuple]:
    # Suppress parse errors here: the conversion pass hits the same malformed record and reports it.
    with io.BufferedReader(open_file(path), 1 << 20) as stream, suppress(ArchiveError):
        for record in read_arc(stream):
            if record.is_http:
                head, payload = split_http(record.content)
                capture = path, record.offset, record.url, record.date
                yield *capture, head.decode("latin-1"), digest(payload), len(payload)


def _read_warc_records(path: str) -> Iterator[tuple]:
    field_names = (
        "record-id",
        "type",
        "target-uri",
        "date",
        "refers-to",
        "payload-digest",
    )
    with io.BufferedReader(open_file(path), 1 << 20) as stream:
        for fields, block in read_warc(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            head, payload = split_http(block) if is_http else (b"", block)
            yield path, *(
                fields.get(f"warc-{name}") for name in field_names
            ), head.decode("latin-1"), payload


def _convert_file(
    path: str, output_dir: str, originals_by_offset: dict[int, dict]
) -> pa.Table:
    """Write one WARC file and return a summary row. Records at offsets in ``originals_by_offset`` become revisits."""
    # Add a hash of the path, since files in different folders may share a name.
    stem = re.sub(
        r"[^\w.-]", "_", path.rpartition("/")[2].partition(".arc")[0], flags=re.ASCII
    )
    filename = f"{stem}-{hashlib.sha1(path.encode()).hexdigest()[:16]}.warc.gz"
    counts, error_message = Counter(), None

    def convert_records() -> Iterator[bytes]:
        nonlocal error_message
        with io.BufferedReader(open_file(path), 1 << 20) as stream:
            try:
                for record in read_arc(stream):
                    fields, block = _to_warc_record(
                        record, path, filename, originals_by_offset.get(record.offset)
                    )
                    counts[fields["WARC-Type"]] += 1
                    yield encode_warc_record(fields, block)
            except ArchiveError as error:
                error_message = str(error)

    write_file(join_path(output_dir, filename), convert_records())
    summary = {
        "path": [join_path(output_dir, filename)],
        "arc_path": [path],
        **{record_type: [counts[record_type]] for record_type in _RECORD_TYPES},
    }
    return pa.table(summary | {"problem": pa.array([error_message], pa.string())})


def _to_warc_record(
    record: ArcRecord, path: str, filename: str, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to the header fields and content block of the equivalent WARC record."""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": _record_id(path, record.offset),
        "WARC-Date": record.date,
    }
    if record.describes_file:
        warcinfo = f"format: WARC File Format 1.1\r\ndescription: converted from {_escape_url(record.url)}\r\n"
        fields |= {
            "WARC-Type": "warcinfo",
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        return fields, warcinfo.encode()

    fields["WARC-Target-URI"] = _escape_url(record.url)
    fields["WARC-IP-Address"] = (
        None if record.address in ("0.0.0.0", "-") else record.address
    )
    if not record.is_http:
        content_type = (
            record.content_type
            if "/" in record.content_type
            else "application/octet-stream"
        )
        return (
            fields
            | {
                "Content-Type": content_type,
                "WARC-Payload-Digest": digest(record.content),
            },
            record.content,
        )

    head, payload = split_http(record.content)
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": digest(payload),
    }
    if original is None:
        return fields | {"WARC-Type": "response"}, record.content
    return (
        fields
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["path"], original["offset"]),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        },
        head,
    )


def _record_id(path: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode characters that are invalid in a URI, leaving the rest as the crawler recorded it."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=")
