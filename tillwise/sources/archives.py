"""Convert between directories and archive tables, with one ``(file_name, content)`` row per file."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.scratch import new_scratch_dir
from tillwise.sources.files import (
    qualify_path,
    resolve_executor_folder,
    estimate_task_count,
)
from tillwise.sources.versions import get_current_paths


def unescape_file_names(df: DataFrame) -> DataFrame:
    """URL-decode ``file_name``, which both Spark's file metadata and ``extract_archive`` encode."""
    decode_sql = "url_decode(replace(file_name, '+', '%2B'))"
    decoded_name = F.expr(f"IF(contains(file_name, '%'), {decode_sql}, file_name)")
    return df.withColumn("file_name", decoded_name)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory as an archive table. File contents are read only if selected."""
    files = spark.read.format("binaryFile").load(get_current_paths(spark, folder))
    archive = unescape_file_names(files.select("_metadata.file_name", "content"))
    return archive.coalesce(estimate_task_count(files))


def _escape_file_name(name: str) -> str:
    """URL-encode a file name, including a leading '.' or '_', which would hide it from Spark."""
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=""))


def extract_archive(archive: DataFrame) -> str:
    """Extract an archive table on the executors to a new shared directory and return its path.

    Files are written atomically, so task retries and speculative execution are safe. Special
    characters in file names are URL-encoded; ``unescape_file_names`` decodes them.
    """
    spark = archive.sparkSession
    output_dir = new_scratch_dir(spark, "files")
    uri = qualify_path(spark, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_executor_folder(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, f"{path}/{_escape_file_name(name)}")
            yield batch.select(["file_name"])

    written_files = archive.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()
    return output_dir
