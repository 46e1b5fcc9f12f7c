"""Small-file I/O and folder listing for any Hadoop file system available to the session."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating any missing parent folders."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it is missing or on a checksum or EOF error."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return b""
        raise


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority resolved by the session."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class FolderAllocator:
    """Allocates unique folder names under ``parent`` and deletes only folders it allocated."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent
        self._made: set[str] = set()

    def new_name(self, prefix: str) -> str:
        """Allocate a unique folder name starting with ``prefix``."""
        self._made.add(name := f"{prefix}-{uuid.uuid4().hex}")
        return name

    def remove(self, keep: Iterable[str] = ()) -> None:
        """Delete the folders allocated by this instance, except those in ``keep``."""
        for name in self._made.difference(keep):
            self._delete(name)
            self._made.remove(name)

    def remove_inside(self, name: str, entries: Iterable[str]) -> None:
        """Delete ``entries`` from the folder ``name`` if this instance allocated it."""
        for entry in entries if name in self._made else ():
            self._delete(f"{name}/{entry}")

    def _delete(self, name: str) -> None:
        fs, hadoop_path = _resolve_filesystem(self._spark, f"{self._parent}/{name}")
        fs.delete(hadoop_path, True)


def names(spark: SparkSession, folder: str, stem: str) -> Iterator[str]:
    """Return a lazy iterator over the entry names in ``folder`` that start with ``stem``."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return (
        name
        for entry in entries
        if (name := entry.getPath().getName()).startswith(stem)
    )


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the Spark part files in ``folder``."""
    return sorted(names(spark, folder, "part-"))
