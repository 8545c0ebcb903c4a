"""Versioned table folders: readers see a whole version or the one before it.

A load writes all its tables below ``versions/NAME``, a folder of its own, and
publishes them together by creating one empty file named ``published/NAME``.
Names count up, and readers take the greatest. Creating an empty file either
happens or not, on file systems and object stores alike, so a load that stops
at any point leaves readers with what they had. Old versions stay until
someone deletes their folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the versions published below ``root``, oldest first."""
    files, folder = _folder(spark, f"{root}/published")
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def new_version(spark: SparkSession, root: str) -> str:
    """A name for the next version, taken by no other load."""
    before = published_versions(spark, root)
    number = int(before[-1].split("-")[0]) + 1 if before else 1
    return f"{number:09d}-{uuid.uuid4().hex}"


def version_path(root: str, name: str) -> str:
    """The folder of a version's tables."""
    return f"{root}/versions/{name}"


def publish(spark: SparkSession, root: str, name: str) -> None:
    """Make a version, all of whose tables are written, the one that readers see."""
    files, folder = _folder(spark, f"{root}/published")
    files.mkdirs(folder)
    if not files.createNewFile(_folder(spark, f"{root}/published/{name}")[1]):
        raise FileExistsError(f"version {name} was published before")


def current_path(spark: SparkSession, root: str) -> str:
    """The folder of the tables that readers see; an error if nothing was published."""
    names = published_versions(spark, root)
    if not names:
        raise FileNotFoundError(f"no published version below {root}")
    return version_path(root, names[-1])
