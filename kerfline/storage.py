"""Path and small-file helpers that use the Hadoop API to support any file system Spark reads."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_RAW_LOCAL_FILESYSTEM = "org.apache.hadoop.fs.RawLocalFileSystem"


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it is missing."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Fetch the listing as one string: a JVM call per entry is slow for large directories.
    jvm = spark._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, path = resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_json(spark: SparkSession, location: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Create or replace a small JSON file via rename, so readers never see a partial write."""
    file_system, path = resolve_path(spark, location)
    folder, _, name = location.rpartition("/")
    _, temp_path = resolve_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    is_local = file_system.getUri().getScheme() == "file"
    if is_local:
        # Use the raw file system: a checksum sidecar file can't be replaced in the same rename.
        checksum_fs = file_system
        file_system = getattr(spark._jvm, _RAW_LOCAL_FILESYSTEM)()
        file_system.initialize(checksum_fs.getUri(), checksum_fs.getConf())
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not (is_local and file_system.rename(temp_path, path)):
        _rename_with_overwrite(
            spark, file_system.makeQualified(temp_path), file_system.makeQualified(path)
        )


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller created."""
    file_system, path = resolve_path(spark, location)
    file_system.delete(path, True)


def _rename_with_overwrite(
    spark: SparkSession, source: JavaObject, target: JavaObject
) -> None:
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, options)
