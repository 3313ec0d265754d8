"""File operations for table storage on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def _path_class(spark: SparkSession):
    """Look up Hadoop's Path by its full name to avoid a classpath search per package segment."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_file_system(file_system):
    """Bypass the local file system's checksum layer, which does not support concatenation."""
    return (
        file_system.getRawFileSystem()
        if file_system.getScheme() == "file"
        else file_system
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority of its file system."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
    file_system, hadoop_path = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file so that it appears whole or not at all. Fails if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, which must not exist. Its parent folder must already exist."""
    file_system, hadoop_path = _resolve_path(spark, target)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_path(spark, source)[1], hadoop_path
    ):
        raise FileExistsError(f"{target} was written by another run")


def can_concatenate(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system supports native concat. HDFS does it without moving data."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    return _get_raw_file_system(file_system).hasPathCapability(
        hadoop_path, _CONCAT_CAPABILITY
    )


def concatenate(spark: SparkSession, folder: str, names: list[str]) -> str:
    """Concatenate files into a new file in ``folder`` and return its path. May delete the inputs."""
    output_path = f"{folder}/joined-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, output_path)
    sources = (_resolve_path(spark, f"{folder}/{name}")[1] for name in names)
    non_empty_sources = [
        source for source in sources if file_system.getFileStatus(source).getLen()
    ]
    parts = spark.sparkContext._gateway.new_array(
        _path_class(spark), len(non_empty_sources)
    )
    for index, source in enumerate(non_empty_sources):
        parts[index] = source
    _get_raw_file_system(file_system).create(hadoop_path).close()
    _get_raw_file_system(file_system).concat(hadoop_path, parts)
    return output_path


class TempFolderManager:
    """Allocates unique temporary folder paths and deletes only the folders it allocated."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def new(self, parent: str, label: str) -> str:
        """Allocate and return a unique folder path under ``parent``."""
        path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._paths.add(path)
        return path

    def paths(self) -> set[str]:
        """Return the allocated paths that have not been removed."""
        return set(self._paths)

    def remove(self, spark: SparkSession, paths: set[str]) -> None:
        """Delete the folders in ``paths`` that this manager allocated."""
        for path in self._paths & paths:
            file_system, hadoop_path = _resolve_path(spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.discard(path)
