"""Binary files in the cluster's shared folder, written and read inside tasks."""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, folder: str) -> str:
    """A folder's URI with its file system: without one, Spark means the cluster's default, not the machine's own."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder's URI, and the path in it."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (pafs.LocalFileSystem(), uri) if uri.startswith("/") else pafs.FileSystem.from_uri(uri)


def write_file(uri: str, write) -> None:
    """Write a file under a temporary name, then move it into place.

    ``write`` gets the open stream. A task that runs twice leaves one whole file.
    """
    fs, path = filesystem(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(part, compression=None) as stream:
        write(stream)
    fs.move(part, path)
