"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import panecraft

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to every executor, once per Spark application.

    Functions passed to ``mapInArrow`` are imported by name on the workers, so
    that what they keep between batches (loaded vocabularies, encoded words)
    lives as long as the worker process.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(panecraft.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="panecraft-package-"), "panecraft_package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith((".py", ".txt", ".sql")):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
