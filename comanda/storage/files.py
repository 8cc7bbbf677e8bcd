"""File operations through the session's Hadoop file systems, so that any cluster URI works."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

DATA_DIR = "data"
COMPLETION_MARKER = "_COMPLETE"

# Spark treats names starting with "_" or "." as hidden metadata files, not data.
_VISIBLE_FILES_GLOB = "[!_.]*"

_MAX_MOVE_THREADS = 32
_FILES_PER_MOVE = 8


class SharedPath:
    """A file or directory accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, uri: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(str(uri))
        self._spark = spark
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._uri.rsplit("/", 1)[-1]

    @property
    def arrow_uri(self) -> str:
        """The URI in the format PyArrow file systems expect, for use on executors."""
        return quote(self._uri.replace("s3a://", "s3://", 1), safe="/:@")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def children(self, pattern: str = _VISIBLE_FILES_GLOB) -> list[SharedPath]:
        """List the directory entries that match a glob pattern, sorted by name."""
        names = sorted(entry.getPath().getName() for entry in self._entries(pattern))
        return [self / name for name in names]

    def has_children(self) -> bool:
        """Return whether the directory has any visible entries, without fetching their names."""
        return len(self._entries(_VISIBLE_FILES_GLOB)) > 0

    def has_parquet_files(self) -> bool:
        """Return whether the directory or its partition directories contain a Parquet file."""
        partition_dirs = (
            self / entry.getPath().getName() for entry in self._entries("*=*")
        )
        return any(
            len(folder._entries("*.parquet"))
            for folder in chain([self], partition_dirs)
        )

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file."""
        self._files.create(self._path, False).close()

    def move_to(self, target: SharedPath) -> None:
        """Rename the file within its file system."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def set_modified(self, epoch_millis: int) -> bool:
        """Set the modification time and return whether the file system applied it."""
        self._files.setTimes(self._path, epoch_millis, -1)
        return self.modified() == epoch_millis

    def _entries(self, pattern: str) -> Sequence:
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return self._files.listStatus(self._path, glob_filter) if self.exists() else []


class OwnedFolder(SharedPath):
    """A new, uniquely named directory. Only these can be deleted, and only by their creator."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def write_complete(
    parent: SharedPath, label: str, write_fn: Callable[[str], None]
) -> OwnedFolder:
    """Call `write_fn` on `DATA_DIR` in a new directory and add `COMPLETION_MARKER` on success."""
    staging_dir = OwnedFolder(parent, label)
    try:
        write_fn(str(staging_dir / DATA_DIR))
    except Exception:
        staging_dir.remove()
        raise
    (staging_dir / COMPLETION_MARKER).touch()
    return staging_dir


def list_completed_writes(
    parent: SharedPath, label: str = "*"
) -> dict[str, SharedPath]:
    """Map labels to the directories under `parent` that `write_complete` finished in any run."""
    completed_dirs = [
        path
        for path in parent.children(f"{label}-*")
        if (path / COMPLETION_MARKER).exists()
    ]
    return {path.name.rsplit("-", 1)[0]: path for path in completed_dirs}


def add_files_idempotently(
    target_dir: SharedPath,
    staging_root: SharedPath,
    load_id: str,
    write_fn: Callable[[str], None],
) -> SharedPath:
    """Add a load's files to `target_dir` exactly once per `load_id`.

    Files are staged under `staging_root` and then moved, so a repeated or interrupted load moves
    only the missing files. Return the emptied staging directory, which remains as a record of
    the load.
    """
    existing_dir = list_completed_writes(staging_root, load_id).get(load_id)
    staging_dir = existing_dir or write_complete(staging_root, load_id, write_fn)
    move_missing_files(staging_dir / DATA_DIR, target_dir)
    return staging_dir


def move_missing_files(source_dir: SharedPath, target_dir: SharedPath) -> None:
    """Move the files not yet in `target_dir`, in parallel because a rename may require a copy."""
    target_dir.make_folder()

    def move_batch(files: Sequence[SharedPath]) -> None:
        for file in files:
            if not (destination := target_dir / file.name).exists():
                file.move_to(destination)

    with ThreadPoolExecutor(_MAX_MOVE_THREADS) as pool:
        list(pool.map(move_batch, batched(source_dir.children(), _FILES_PER_MOVE)))
