"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Options for all file streams. Process backlogs in micro-batches of bounded size, and effectively disable the file
# age limit: by default Spark skips files more than a week older than the latest one it has seen.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 1024**3), "maxFileAge": "36500d"}


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write ``content`` to a small text file."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def get_data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each Spark part file directly under ``folder``, keyed by file name."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    sizes = {status.getPath().getName(): status.getLen() for status in statuses}
    return {name: size for name, size in sizes.items() if name.startswith("part-")}


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, target_path = get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")
