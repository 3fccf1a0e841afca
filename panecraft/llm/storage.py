"""Shared-storage files that Spark's own writers have no format for."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and the path there (local, HDFS, S3, GCS or ABFS)."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[fs.FileSystem, str, str]:
    """A name in ``folder`` that no other task, nor another attempt of this one, uses.

    An attempt that is lost leaves its file behind unlisted; only files named
    in the rows that a finished job returned count as written.
    """
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return store, f"{path.rstrip('/')}/{name}", f"{folder.rstrip('/')}/{name}"
