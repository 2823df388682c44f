"""Path and small-file utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_MAX_METADATA_BYTES = 4096


def join_path(base_path: str, *parts: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


def partition_path(base_path: str, **partition_spec: object) -> str:
    """Return the Hive-style ``column=value`` path of a table partition."""

    def escape_value(value: object) -> str:
        escaped = _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )
        return escaped or "__HIVE_DEFAULT_PARTITION__"

    return join_path(
        base_path,
        *(
            f"{column}={escape_value(value)}"
            for column, value in partition_spec.items()
        ),
    )


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equivalent, even if one is relative or has no scheme."""
    resolved = (get_fs_and_path(spark, path) for path in (first, second))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def first_visible_name(spark: SparkSession, folder: str) -> str | None:
    """Return the first entry name not hidden from Spark readers, without a full listing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def move_file(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file within the same file system."""
    fs, hadoop_path = get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}.")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    return (
        read_bytes(spark, path, _MAX_METADATA_BYTES).decode()
        if exists(spark, path)
        else None
    )


def write_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move_file(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a whole file, after checking that it is no larger than ``max_bytes``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}.")
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes.")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def get_parquet_file_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a Parquet file's size in bytes and row group count, reading only its footer."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = get_fs_and_path(spark, path)
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return input_file.getLength(), reader.getRowGroups().size()


class TemporaryDirectory:
    """A uniquely named directory under ``parent``, deleted by ``remove`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join_path(parent, f"tonewire-{uuid.uuid4().hex}")
        self._file_system, self._location = get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory under ``parent``, hidden from readers and deleted on exit."""
    path = join_path(parent, f"_staging-{uuid.uuid4().hex}")
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
