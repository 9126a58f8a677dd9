"""Files in shared storage, read and written inside tasks through Arrow's file systems."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

from ballotlens.session import scratch_path


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder URI (local and mounted paths, hdfs, s3, gs) and the folder's path in it."""
    if "://" not in uri and uri.startswith("file:"):
        uri = "file://" + uri[len("file:") :]
    return pafs.FileSystem.from_uri(uri)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared work folder, created before tasks write to it."""
    uri = scratch_path(spark, name)
    store, path = open_store(uri)
    store.create_dir(path, recursive=True)
    return uri
