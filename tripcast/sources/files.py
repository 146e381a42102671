"""Small-file I/O and listing helpers for any file system Spark is configured for (local, HDFS, object stores)."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def names_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the files and directories that match the glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a directory recursively."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def overwrite_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Overwrite a small file. This is not atomic, so readers may see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    overwrite_bytes(spark, f"{path}.draft", content)
    fs, temp_path = _resolve_path(spark, f"{path}.draft")
    if not fs.rename(temp_path, _resolve_path(spark, path)[1]):
        raise OSError(f"Could not create {path}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def delete_directory(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only for temporary directories that the caller created in this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)
