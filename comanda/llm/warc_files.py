"""Write pages as WARC 1.1 files and read records from arbitrary WARC files.

Tasks stream the files one record at a time through Arrow filesystems, so the folder must be
accessible to Arrow from every executor, such as a mounted disk, S3, GCS or HDFS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, UUID, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from comanda.llm.frames import join_as_struct, store
from comanda.storage.files import SharedPath

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
    }
)

# Values defined by the WARC specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "application/http"
_FIELDS = "application/warc-fields"

_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://(?:[^/?#@]*@)?([^/?#]*))?/?([^#]*)")
_BATCH_BYTES = 8 << 20
_MAX_LINE_BYTES = 1 << 24


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) to an empty folder and return page counts per file.

    Each page produces a response record plus concurrent request and metadata records; the metadata
    holds the page ID. Identical payloads of at least `min_revisit_bytes` are deduplicated: only the
    page with the largest ID (then URL) is stored, and the others become revisit records that refer
    to it. Each record is a separate gzip member.

    Null HTML is treated as empty, a null URL becomes `about:blank`, and a null ID sorts first and
    is omitted from the metadata. Duplicate rows produce duplicate records, and other columns are
    ignored. Files are renamed into place once complete, and task retries write the same files.
    """
    output_dir = SharedPath(pages.sparkSession, folder)
    if output_dir.has_children():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.make_folder()

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    url = F.coalesce(F.col("url"), F.lit("about:blank"))
    captures = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    ).withColumn("key", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    originals = (
        captures.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url", "key")).alias("page"),
            F.count("*").alias("pages"),
        )
        .where(F.col("pages") > 1)
        .select("digest", "page.url", "page.key")
    )
    is_original = F.coalesce("original.key", "key") == F.col("key")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_files, str(output_dir), date, file_bytes)
    return store(
        join_as_struct(
            captures, "original", store(originals), {"digest": F.col("digest")}
        )
        .withColumn("payload", F.when(is_original, F.col("payload")))
        .sortWithinPartitions("page_id", "key")
        .mapInArrow(write_partition, "file string, pages bigint")
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Recursively read all `.warc` and `.warc.gz` files in a folder as `RECORD_SCHEMA` rows.

    `head` holds a record's HTTP start line and headers or its named fields, and `payload` holds the
    rest of its block as sent. If `payloads` is false, only the payload size and SHA-1 are kept. A
    corrupt file yields the records before the corruption, followed by a `damaged` record with the
    error message in `head`.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )
    return files.mapInArrow(
        partial(_read_files, payloads), from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    fs, root = _resolve_filesystem(folder)
    chunks = (batch[i : i + 64] for batch in batches for i in range(0, len(batch), 64))
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for file_index, first_page in enumerate(pages):
        name = f"part-{task.partitionId():05d}-{file_index:03d}.warc.gz"
        temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            headers = {
                "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{folder}/{name}').urn}>"
            }
            headers |= {"WARC-Date": date, "WARC-Filename": name}
            size = file.write(
                _serialize_record(
                    "warcinfo", headers, _FIELDS, b"software: comanda\r\n"
                )
            )
            num_pages = 0
            for page in chain([first_page], pages):
                size, num_pages = (
                    size + file.write(_serialize_capture(page, date)),
                    num_pages + 1,
                )
                if size >= file_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"file": [f"{folder}/{name}"], "pages": [num_pages]})


def _serialize_capture(page: dict, date: str) -> bytes:
    url = quote(page["url"], safe=_URI_CHARACTERS)
    response, request, metadata = (
        {
            "WARC-Record-ID": _record_id(page["key"], n),
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        for n in range(3)
    )
    request["WARC-Concurrent-To"] = metadata["WARC-Concurrent-To"] = response[
        "WARC-Record-ID"
    ]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    response["WARC-Payload-Digest"] = f"sha1:{digest}"
    record_type = "revisit" if page["payload"] is None else "response"
    if record_type == "revisit":
        response["WARC-Profile"] = _REVISIT_PROFILE
        response["WARC-Refers-To"] = _record_id(page["original"]["key"], 0)
        response["WARC-Refers-To-Target-URI"] = quote(
            page["original"]["url"], safe=_URI_CHARACTERS
        )
        response["WARC-Refers-To-Date"] = date

    host, path = _HOST_AND_PATH.match(url).groups("")
    http_request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    http_response = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    ).encode() + (page["payload"] or b"")
    fields = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    return (
        _serialize_record(
            "request", request, f"{_HTTP}; msgtype=request", http_request.encode()
        )
        + _serialize_record(
            record_type, response, f"{_HTTP}; msgtype=response", http_response
        )
        + _serialize_record("metadata", metadata, _FIELDS, fields.encode())
    )


def _record_id(key: str, record_index: int) -> str:
    """Return the ID of a page's response (0), request (1) or metadata (2) record."""
    return f"<{UUID(f'{key[:-1]}{record_index}', version=3).urn}>"


def _serialize_record(
    record_type: str, headers: dict[str, str], content_type: str, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        **headers,
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0
    )


def _read_files(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _iter_file_records(file):
            size += row.get("payload_bytes", 0) + len(row["head"] or "") + 512
            rows.append(
                row
                | {"file": file, "payload": row.get("payload") if payloads else None}
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_file_records(file: str) -> Iterator[dict]:
    """Yield records until EOF or corruption. Storage errors propagate so the task is retried."""
    fs, path = _resolve_filesystem(file)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as reader:
        stream = gzip.open(reader) if path.endswith(".gz") else reader
        try:
            while headers := _read_headers(stream):
                yield _parse_record(headers, _read_block(stream, headers))
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {
                "record_type": "damaged",
                "record_id": f"<{file}>",
                "head": str(error),
            }


def _read_headers(stream: io.IOBase) -> dict[str, list[str]]:
    """Read the next record's headers, keyed by lowercase name. Return an empty dict at EOF."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {line[:20]!r}")
    headers: dict[str, list[str]] = {}
    values: list[str] = [""]
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip():
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = headers.setdefault(name.lower(), [])
            values.append(value.strip())
    if not {"warc-record-id", "content-length"} <= headers.keys():
        raise ValueError("a record lacks its id or length")
    return headers


def _read_block(stream: io.IOBase, headers: dict[str, list[str]]) -> bytes:
    remaining = int(headers["content-length"][0])
    chunks = []
    while remaining > 0 and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError("a record does not have its stated length")
    return b"".join(chunks)


def _parse_record(headers: dict[str, list[str]], block: bytes) -> dict:
    first_values = {name: values[0] for name, values in headers.items()}
    content_type = first_values.get("content-type", "").lower()
    if content_type.startswith(_HTTP):
        head, payload = (*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b"")[:2]
    else:
        head, payload = (
            (block, b"") if content_type.startswith(_FIELDS) else (None, block)
        )
    return {
        "record_type": first_values.get("warc-type", "").lower(),
        "record_id": first_values["warc-record-id"],
        "concurrent_to": headers.get("warc-concurrent-to", []),
        "refers_to": first_values.get("warc-refers-to"),
        "target_uri": first_values.get("warc-target-uri", "").strip("<>") or None,
        "date": first_values.get("warc-date"),
        "head": None if head is None else head.decode(errors="replace"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
    }
