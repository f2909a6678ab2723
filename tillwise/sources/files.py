"""Small-file utilities for any file system that Spark can access."""

import json
import re
import uuid

from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import StorageError

_BYTES_PER_TASK = 8 * 1024 * 1024


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_file_listing(scan: DataFrame):
    return (
        scan._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .selectedPartitions()
    )


def get_min_split_bytes(scan: DataFrame) -> int:
    """Return the split size in bytes for a plain file scan. Spark splits only larger files."""
    spark = scan.sparkSession
    file_partition_cls = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.FilePartition"
    )
    return file_partition_cls.maxSplitBytes(
        spark._jsparkSession, _get_file_listing(scan)
    )


def scan_split_files(scan: DataFrame) -> DataFrame | None:
    """Return a scan of at least the files that ``scan`` splits, with the same split boundaries.

    Returns None if no file is split. Uses file sizes only and reads no data.
    """
    split_bytes = get_min_split_bytes(scan)
    large_files = scan.where(f"_metadata.file_size > {split_bytes}")
    if not _get_file_listing(large_files).totalNumberOfFiles():
        return None
    # Spark chooses a smaller split size if the large files alone would leave cores idle.
    return large_files if get_min_split_bytes(large_files) == split_bytes else scan


def estimate_task_count(scan: DataFrame) -> int:
    """Estimate a task count for a plain file scan from its size and the default parallelism.

    Spark launches a task for every 32 files however small they are, so task overhead dominates.
    """
    size_bytes = int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return max(
        3 * scan.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_PER_TASK,
    )


def resolve_executor_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use on executors."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def resolve_executor_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve an output folder created by the driver, for use on executors.

    Fails if a local folder is missing on this host: it is not shared, so output would be lost.
    """
    fs, path = resolve_executor_path(uri)
    if uri.startswith("file:") and fs.get_file_info(path).type != FileType.Directory:
        raise StorageError(f"{path} is not shared with the executors")
    return fs, path


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_subfolder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise StorageError(f"{path} was written by someone else in the meantime")
