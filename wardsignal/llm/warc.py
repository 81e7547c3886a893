"""Read and write WARC 1.1 archives as a table with one row per record ID and chunk number.

Neither the writer nor the reader buffers a whole record. The writer compresses chunk rows as a
stream. The reader yields one row per chunk with the cumulative payload size and SHA-1, so a
record's last row describes the full payload and no step has to reassemble its chunks.

Tasks open the files through ``pyarrow.fs``, so the folder must be accessible to all executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardsignal.llm.batches import Batches
from wardsignal.llm.tables import materialize, deduplicate_by_id, choose_task_count
from wardsignal.sources import files
from wardsignal.sources.outputs import replacing

CHUNK_BYTES = 2**20
PAGE_PREFIX = "urn:wardsignal:page:"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_PART_FILE_PATTERN = re.compile(r"\.?part-[0-9]+\.warc\.gz")
_HEADER_BYTES = 512
_MAX_LINE_BYTES = 64 * 2**20
_BATCH_BYTES = 8 * 2**20
_GZIP_LEVEL = 3
# SHA-1 is vulnerable to collision attacks, so payloads are deduplicated by SHA-256.
_PAYLOAD_HASH_SQL = "unhex(sha2(payload, 256))"

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "chunk_no": pa.int32(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
    }
)


def build_page_records(
    pages: DataFrame,
    *,
    revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    heavy_groups: int = 100_000,
) -> tuple[DataFrame, DataFrame]:
    """Build the records and chunks for ``write_archives`` from ``page_id``, ``url`` and ``html``.

    Among pages with an identical payload of at least ``revisit_bytes``, the one with the largest ID
    becomes the response and the others become revisits of it. A null ``html`` is an empty payload.
    Rows with a null ID are dropped, and duplicate IDs keep the row with the greatest ``html``.

    Revisits need no chunks. Their chunks are dropped for the ``heavy_groups`` payloads with the
    most duplicate bytes, a list small enough to broadcast. The writer skips the remaining revisit
    chunks, so this limit does not affect the archives.
    """
    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    payloads = deduplicate_by_id(typed_pages, "page_id", "payload").withColumn(
        "record_id", F.concat(F.lit(PAGE_PREFIX), "page_id")
    )
    page_metadata = materialize(
        payloads.selectExpr(
            *(
                "page_id",
                "record_id",
                "url",
                "bigint(length(payload)) AS payload_bytes",
            ),
            *("sha1(payload) AS payload_digest", f"{_PAYLOAD_HASH_SQL} AS content"),
        )
    )
    duplicate_groups = materialize(
        page_metadata.where(F.col("payload_bytes") >= revisit_bytes)
        .groupBy("content")
        .agg(
            F.max("page_id").alias("original"),
            F.count("*").alias("copies"),
            F.expr("sum(payload_bytes) - max(payload_bytes) AS copied_bytes"),
        )
        .where("copies > 1")
    )
    records = page_metadata.join(duplicate_groups, "content", "left").selectExpr(
        *("record_id", "url", "payload_bytes", "payload_digest"),
        f"concat('{PAGE_PREFIX}', nullif(original, page_id)) AS refers_to",
    )
    top_groups = duplicate_groups.orderBy(F.desc("copied_bytes"), "original").limit(
        heavy_groups
    )
    is_duplicate = F.expr(f"{_PAYLOAD_HASH_SQL} = content AND page_id != original")
    payloads_to_chunk = payloads.join(
        F.broadcast(top_groups), is_duplicate, "left_anti"
    )
    chunk_numbers_sql = (
        f"sequence(0, int(greatest(length(payload) - 1, 0) div {chunk_bytes}))"
    )
    chunk_data_sql = f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"
    chunks = payloads_to_chunk.selectExpr(
        "*", f"explode({chunk_numbers_sql}) AS chunk_no"
    )
    return records, chunks.selectExpr(
        "record_id", "chunk_no", f"{chunk_data_sql} AS data"
    )


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    folder: str,
    *,
    file_bytes: int = 256 * 2**20,
    captured: datetime | None = None,
) -> DataFrame:
    """Write ``.warc.gz`` files, one gzip member per record, and return the record count per file.

    ``records`` has ``record_id``, ``url``, ``payload_bytes``, ``payload_digest`` (hex SHA-1) and
    ``refers_to``, which marks a record as a revisit with no payload. ``chunks`` has ``record_id``,
    ``chunk_no`` and ``data``. The job fails if a response's chunks do not match its size and
    digest. A null ``url`` is written as ``about:blank``.

    The target file size is ``file_bytes`` before compression. A file is renamed to its final name
    only once complete, so task retries do not duplicate records. The output replaces any archives
    from a previous run in ``folder``, which must not contain other files.
    """
    spark = records.sparkSession
    if not all(map(_PART_FILE_PATTERN.match, files.list_dir(spark, folder))):
        raise FileExistsError(f"will not replace {folder}: it holds other files")
    output_dir = files.qualify_path(spark, folder)
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches, *, target: str) -> Batches:
        rows = (row for batch in batches for row in _iter_rows(batch))
        for file_index, file_rows in groupby(rows, itemgetter("file")):
            name = f"part-{file_index:06d}.warc.gz"
            record_count = _write_file(target, name, file_rows, date)
            yield pa.record_batch(
                {"file": [f"{output_dir}/{name}"], "records": [record_count]}
            )

    total_bytes = (
        records.agg(F.sum(F.col("payload_bytes") + _HEADER_BYTES)).first()[0] or 0
    )
    num_files = choose_task_count(spark, total_bytes, CHUNK_BYTES, file_bytes)
    sorted_rows = (
        records.selectExpr(
            "record_id",
            "url",
            "payload_bytes",
            "payload_digest",
            "refers_to",
            "-1 AS chunk_no",
        )
        .unionByName(
            chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
        )
        .selectExpr("*", f"int(pmod(xxhash64(record_id), {num_files})) AS file")
        .repartitionById(num_files, "file")
        .sortWithinPartitions("file", "record_id", "chunk_no")
    )
    with replacing(spark, folder) as staging_dir:
        writer = partial(
            write_partition, target=_prepare_output_folder(spark, staging_dir)
        )
        return materialize(sorted_rows.mapInArrow(writer, "file string, records long"))


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder through Spark and fail fast if ``pyarrow.fs`` cannot access it."""
    hadoop_fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    access_error = ValueError(
        f"tasks write with pyarrow.fs, which cannot reach {folder}"
    )
    try:
        arrow_fs, path = _resolve_file_system(folder)
        file_type = arrow_fs.get_file_info(path).type
    except (OSError, pa.ArrowException) as error:
        raise access_error from error
    if file_type != FileType.Directory:
        raise access_error
    return folder


def read_chunks(
    spark: SparkSession, folder: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the payloads of all ``.warc`` and ``.warc.gz`` files in ``folder``, one row per chunk.

    Each row has ``record_id``, ``chunk_no``, ``data``, ``bytes_so_far``, ``digest_so_far`` and
    ``is_last``, plus the header fields ``record_type``, ``url``, ``refers_to`` and
    ``declared_digest`` (SHA-1 only). The payload of an HTTP message is its body as stored. A
    record with no payload yields one empty chunk. A corrupt or non-WARC file fails the job.
    """

    def read_partition(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = _resolve_file_system(path)
            with io.BufferedReader(
                fs.open_input_stream(fs_path, compression=None)
            ) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                yield from _to_record_batches(_iter_chunk_rows(stream, chunk_bytes))

    # Only list the files: Spark does not open them when the ``content`` column is pruned.
    listing = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        listing.load(folder)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))
    )


def read_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record of ``read_chunks``, with ``payload_bytes`` and ``payload_digest``.

    Both are computed from the stored payload. A revisit takes them from the record it ``refers_to``
    (null if that record is missing). ``is_intact`` compares the digest with the one in the header.
    """
    last_chunks = materialize(chunks.where("is_last").drop("data"))
    payload_metadata = last_chunks.where("record_type != 'revisit'").selectExpr(
        "record_id AS holder",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
    )
    return (
        last_chunks.selectExpr(
            "*", "if(record_type = 'revisit', refers_to, record_id) AS holder"
        )
        .join(payload_metadata, "holder", "left")
        .selectExpr(
            *(
                "record_id",
                "record_type",
                "url",
                "refers_to",
                "payload_bytes",
                "payload_digest",
            ),
            "payload_digest = declared_digest AS is_intact",
        )
    )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    rows_per_slice = math.ceil(len(batch) * _BATCH_BYTES / max(batch.nbytes, 1)) or 1
    for start in range(0, len(batch), rows_per_slice):
        yield from batch.slice(start, rows_per_slice).to_pylist()


def _write_file(
    folder: str, name: str, rows: Iterable[dict[str, Any]], date: str
) -> int:
    fs, fs_path = _resolve_file_system(folder)
    temp_path = f"{fs_path}/.{name}.{TaskContext.get().taskAttemptId()}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for _, record_rows in groupby(rows, itemgetter("record_id")):
            compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
            for data in _serialize_record(next(record_rows), record_rows, date):
                stream.write(compressor.compress(data))
            stream.write(compressor.flush())
            record_count += 1
    if fs.get_file_info(f"{fs_path}/{name}").is_file:
        # A previous attempt of this task already committed the same records.
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, f"{fs_path}/{name}")
    return record_count


def _serialize_record(
    record: dict[str, Any], chunks: Iterable[dict[str, Any]], date: str
) -> Iterator[bytes]:
    if record["chunk_no"] >= 0:
        raise ValueError(
            f"there are chunks of {record['record_id']}, but no such record"
        )
    yield _build_header(record, date)
    if record["refers_to"] is None:
        size, digest = 0, hashlib.sha1()
        for chunk in chunks:
            size += len(chunk["data"])
            digest.update(chunk["data"])
            yield chunk["data"]
        if (size, digest.hexdigest()) != (
            record["payload_bytes"],
            record["payload_digest"],
        ):
            raise ValueError(
                f"the chunks of {record['record_id']} do not match its digest"
            )
    yield b"\r\n\r\n"


def _build_header(record: dict[str, Any], date: str) -> bytes:
    """Build the WARC and HTTP headers that precede a record's payload."""
    size = record["payload_bytes"]
    is_revisit = record["refers_to"] is not None
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {size}\r\n\r\n"
    )
    digest = base64.b32encode(bytes.fromhex(record["payload_digest"])).decode()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else size),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record['refers_to']}>",
        }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def _iter_chunk_rows(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    while (fields := _read_header(stream)) is not None:
        record = {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "declared_digest": _sha1_to_hex(fields.get("warc-payload-digest", "")),
        }
        size = int(fields["content-length"])
        in_http_header = fields.get("content-type", "").startswith("application/http")
        while in_http_header and size:
            line = stream.readline(min(size, _MAX_LINE_BYTES))
            size = size - len(line)
            in_http_header = bool(line.strip())

        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            stop = min(start + chunk_bytes, size)
            data = stream.read(stop - start)
            if len(data) < stop - start:
                raise ValueError(f"record {record['record_id']} is cut short")
            digest.update(data)
            progress = {"bytes_so_far": stop, "digest_so_far": digest.hexdigest()}
            yield record | progress | {
                "chunk_no": chunk_no,
                "data": data,
                "is_last": stop == size,
            }


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's header fields keyed by lowercase name, or None at end of file."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, but found {line[:40]!r}")
    fields, name = {}, ""
    while (text := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip():
        if name and text[0] in " \t":
            value = f"{fields[name]} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
        fields[name] = value.strip()
    if not text or not fields.keys() >= {
        "warc-record-id",
        "warc-type",
        "content-length",
    }:
        raise ValueError(f"a WARC header is cut short: {fields}")
    return fields


def _sha1_to_hex(labelled_digest: str) -> str | None:
    algorithm, _, digest = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex() if len(digest) == 32 else digest
    )


def _to_record_batches(rows: Iterable[dict[str, Any]]) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["data"]) + _HEADER_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
