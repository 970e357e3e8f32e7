"""File operations not covered by the DataFrame API, for any Hadoop file system available to the session."""

import os
import re
from contextlib import closing

from pyspark.sql import SparkSession

from tickertone.runtime import new_run_dir

# Writer options that disable per-file checksum files on local disks, for outputs with many small files.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_LOCAL_FILE_URI_PATTERN = re.compile(r"file:(?://)?(/(?!/).*)", re.DOTALL)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    matches = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    # Fetch all paths as one string, since each JVM call costs far more than listing a file.
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(matches).mkString("\0")
        if matches
        else ""
    )
    return sorted(filter(None, joined.split("\0")))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return bool(file_system.globStatus(path))


def resolve_file_pattern(spark: SparkSession, file: str) -> str:
    """Return a glob pattern that makes Spark read exactly this file. Raise `FileNotFoundError` if it is missing."""
    file_system, path = _resolve(spark, file)
    if not file_system.exists(path):
        raise FileNotFoundError(file)
    if path.getName().startswith(("_", ".")):
        # Spark treats these files as hidden and silently skips them, so read from a renamed copy.
        file = f"{new_run_dir(spark)}/copy{path.getName()}"
        copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(file_system, path, *_resolve(spark, file), False, file_system.getConf())
    return escape_glob(file)


def escape_glob(file: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def write_if_absent(spark: SparkSession, file: str, text: str) -> None:
    """Write a small UTF-8 file unless it already exists."""
    file_system, path = _resolve(spark, file)
    if not file_system.exists(path):
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())


def move_to_dir(spark: SparkSession, file: str, folder: str) -> None:
    """Move a file into an existing directory on the same file system."""
    file_system, source = _resolve(spark, file)
    _, target = _resolve(spark, f"{folder}/{source.getName()}")
    if not file_system.rename(source, target):
        raise OSError(f"could not move {file} into {folder}")


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the OS path of a location on a local or mounted disk, or None for any other file system."""
    # Parse absolute `file:` URIs directly, since a JVM call costs far more than a rename.
    if match := _LOCAL_FILE_URI_PATTERN.fullmatch(location):
        return match[1]
    file_system, path = _resolve(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def rename_with_overwrite(spark: SparkSession, file: str, new_name: str) -> None:
    """Rename a file in a single operation, overwriting the destination if it exists."""
    if local_path := mounted_path(spark, file):
        # Checksum files are not moved, since they cannot be renamed atomically with the data file.
        os.replace(local_path, mounted_path(spark, new_name))
        return
    file_system, source = _resolve(spark, file)
    _, target = _resolve(spark, new_name)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(file_system.getUri(), file_system.getConf()).rename(
        source, target, options
    )


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
