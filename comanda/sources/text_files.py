"""Read directories of text files with unknown schemas, by line or as whole files."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from comanda.storage.files import SharedPath

log = logging.getLogger(__name__)

_BYTE_ORDER_MARK_BYTES = 3


class TextFolder(NamedTuple):
    """A local or object store directory of text files, read recursively.

    A file's name is its path relative to the directory, and its upload time is its modification
    time. If `labelled` is set, the path encodes both: `@<microseconds>+<percent-encoded name>`.

    For CSV files, set `multiline` if quoted fields may contain line breaks (each file is then read
    by a single task), and `with_origin` if rows include upload_id, line_no and uploaded_at.
    """

    path: str
    multiline: bool = False
    labelled: bool = False
    with_origin: bool = False


def as_text_folder(folder: TextFolder | str) -> TextFolder:
    """Wrap a path in a `TextFolder` with default options, unless it already is one."""
    return folder if isinstance(folder, TextFolder) else TextFolder(str(folder))


def read_lines(
    reader: DataFrameReader | DataStreamReader, folder: TextFolder
) -> DataFrame:
    """Read one row per line, with `file`, `modified_at`, `block` and `text` columns.

    Large files are split into blocks, and each block's lines stay together and in order.
    """
    return _read(reader, folder, lineSep="\n")


def read_whole_files(spark: SparkSession, folder: TextFolder) -> DataFrame:
    """Read one row per non-empty file, with `file`, `modified_at` and `text` columns."""
    return _read(spark.read, folder, wholetext="true").drop("block")


def with_file_metadata(files_df: DataFrame, folder: TextFolder) -> DataFrame:
    """Add `file_name` and `uploaded_at`. Paths are decoded per row, so pass one row per file."""
    root = f"{SharedPath(files_df.sparkSession, folder.path)}/"
    uri = F.replace(F.col("file"), F.lit(":///"), F.lit(":/"))
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    rel_path = F.when(
        path.startswith(root), F.substr(path, F.lit(len(root) + 1))
    ).otherwise(path)
    uploaded_at = F.col("modified_at")
    if folder.labelled:
        uploaded_at = F.timestamp_micros(
            F.substring_index(_extract_label(rel_path), "+", 1).cast("bigint")
        )
    return files_df.withColumns(
        {"file_name": _extract_file_name(rel_path, folder), "uploaded_at": uploaded_at}
    )


def list_possibly_empty_files(spark: SparkSession, folder: TextFolder) -> DataFrame:
    """Return the `file_name` of each possibly empty file, since Spark reads no rows from those.

    Tasks use PyArrow file systems to list the directory, then its subdirectories in parallel.
    If PyArrow cannot access the directory, log a warning and return an empty DataFrame.
    """
    uri = SharedPath(spark, folder.path).arrow_uri
    max_bytes = _BYTE_ORDER_MARK_BYTES
    try:
        _, root = FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError) as error:
        log.warning("empty files in %s cannot be reported: %s", folder.path, error)
        return spark.range(0).select(F.lit("").alias("file_name"))

    def list_paths(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for batch in batches:
            for entry in fs.get_file_info(batch["path"].to_pylist()):
                listing = [entry] if entry.is_file else []
                if entry.type == FileType.Directory:
                    listing = fs.get_file_info(
                        FileSelector(entry.path, recursive=recursive)
                    )
                paths = [
                    e.path
                    for e in listing
                    if (e.size <= max_bytes if e.is_file else not recursive)
                ]
                yield pa.record_batch({"path": pa.array(paths, pa.string())})

    rel_path = F.substr("path", F.lit(len(root) + 2))
    return (
        spark.range(1, numPartitions=1)
        .select(F.lit(root).alias("path"))
        .mapInArrow(partial(list_paths, False), "path string")
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(partial(list_paths, True), "path string")
        .filter((rel_path != "") & ~rel_path.rlike("(^|/)[_.]"))
        .select(_extract_file_name(rel_path, folder).alias("file_name"))
    )


def _extract_label(path: Column) -> Column:
    return F.replace(F.substr(path, F.lit(2)), F.lit("/@"))


def _extract_file_name(path: Column, folder: TextFolder) -> Column:
    return (
        F.url_decode(F.substring_index(_extract_label(path), "+", -1))
        if folder.labelled
        else path
    )


def _read(
    reader: DataFrameReader | DataStreamReader, folder: TextFolder, **options: str
) -> DataFrame:
    return reader.load(
        folder.path, "text", recursiveFileLookup="true", **options
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )
