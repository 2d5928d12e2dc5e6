"""Utilities for folder listings and small marker files on any Hadoop-compatible file system."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing."""

    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def name(self) -> str:
        return base_name(self.path)


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving a relative path against the working directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List non-hidden entries sorted by name. A file returns its own entry; a missing path returns an empty list."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = [
        FileEntry(
            status.getPath().toString(),
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in fs.listStatus(hadoop_path)
    ]
    return sorted(
        (entry for entry in entries if not entry.name.startswith(("_", "."))),
        key=lambda entry: entry.name,
    )


def find_by_suffix(spark: SparkSession, folder: str, suffix: str) -> list[FileEntry]:
    """Recursively find files and folders whose names end in ``suffix``, without descending into matches."""
    matches = []
    for entry in list_folder(spark, folder):
        if entry.name.endswith(suffix):
            matches.append(entry)
        elif entry.is_folder:
            matches.extend(find_by_suffix(spark, entry.path, suffix))
    return matches


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ValueError if an output path has non-hidden entries other than part files from a previous write."""
    for entry in list_folder(spark, path):
        if not entry.name.startswith("part-"):
            raise ValueError(
                f"Will not replace {path}: {entry.name} is not part of an earlier output."
            )
