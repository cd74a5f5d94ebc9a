"""Outputs that a later run replaces as a whole.

A run writes a new version into a folder of its own below ``<root>/versions``.
When that is complete, the run writes the version's name into the next numbered
file of ``<root>/current``.  Readers follow the last name, so they see the old
output until the new one is whole, and a run that stops half-way changes
nothing.  Earlier versions stay, for readers that still use them and to go back
to, until the owner of the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    """The path as the cluster's file system knows it, and that file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _published(spark: SparkSession, root: str) -> list[tuple[int, str | None]]:
    """Number and version of each file in ``current``, oldest first; one that was never finished names no version."""
    folder, fs = _hadoop(spark, f"{root}/current")
    found = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        name = status.getPath().getName()
        if name.isdigit():
            stream = fs.open(status.getPath())
            text = bytes(stream.readAllBytes()).decode()
            stream.close()
            found.append((int(name), text[:-1] if text.endswith("\n") else None))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version of the output at ``root``, or None."""
    names = [name for _, name in _published(spark, root) if name]
    return f"{root}/versions/{names[-1]}" if names else None


def new_version(root: str) -> str:
    """A folder for a new version; nobody reads it before it is published."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Makes ``version``, a complete folder made by ``new_version``, the current one.

    Of two runs that publish at once, one fails, as neither knows the other's output.
    """
    number = max((n for n, _ in _published(spark, root)), default=0) + 1
    path, fs = _hadoop(spark, f"{root}/current/{number:08d}")
    stream = fs.create(path, False)
    stream.write(f"{version.rpartition('/')[2]}\n".encode())
    stream.close()
