"""Directory and small-file utilities for any Hadoop file system: local, HDFS or object store."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


def subpath(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return posixpath.join(folder, *parts)


def _get_fs_and_path(spark: SparkSession, path: str):
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        fs_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.isFile(fs_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, fs_path = _get_fs_and_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(fs_path)]


def describe(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return a path's file count, size in bytes and modification time for change detection."""
    fs, fs_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(fs_path)
    modified_at = fs.getFileStatus(fs_path).getModificationTime()
    return summary.getFileCount(), summary.getLength(), modified_at


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    fs, fs_path = _get_fs_and_path(spark, path)
    with closing(fs.create(fs_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, fs_path = _get_fs_and_path(spark, path)
    with closing(fs.open(fs_path)) as stream:
        return bytes(stream.readAllBytes())


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, used as shared storage for intermediate results.

    It must be accessible to all executors and outlive them. If none is configured, only a local
    session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Generate a unique path under the shared directory."""
    return subpath(shared_folder(spark), f"wardline-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path under the shared directory."""
    return output_dir or new_folder(spark)


def session_folder(spark: SparkSession) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    folder = new_folder(spark)
    fs, fs_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it when the context exits."""
    folder = new_folder(spark)
    try:
        yield folder
    finally:
        fs, fs_path = _get_fs_and_path(spark, folder)
        fs.delete(fs_path, True)


@dataclass(frozen=True)
class Versions:
    """Versioned subdirectories `<label>=<n>` that become visible only once committed.

    The commit marker is an empty file written after the data. Its creation is atomic on every file
    system, so readers never see partial output from an interrupted writer.
    """

    spark: SparkSession
    folder: str
    label: str

    def path(self, version: int) -> str:
        return subpath(self.folder, f"{self.label}={version}")

    def any_begun(self) -> bool:
        """Return whether any version directory exists, committed or not."""
        fs, pattern = _get_fs_and_path(
            self.spark, subpath(self.folder, f"{self.label}=*")
        )
        return bool(fs.globStatus(pattern))

    def finished(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(
            int(name) for name in list_names(self.spark, self._marks) if name.isdigit()
        )

    def finish(self, version: int) -> None:
        write_bytes(self.spark, subpath(self._marks, str(version)))

    @property
    def _marks(self) -> str:
        return subpath(self.folder, f"_finished_{self.label}")
