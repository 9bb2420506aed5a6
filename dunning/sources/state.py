"""Versioned state tables on a shared file system.

A job that reads its own previous output (the first-seen registry, a running
contact summary) must never overwrite the files it is reading. Each update is
written as a new version folder beside the previous ones; Spark's committer
writes ``_SUCCESS`` only after every task has committed, and readers only ever
see versions that carry it. Nothing is deleted: a failed attempt leaves an
uncommitted folder that readers ignore. A version is written once, unless the
caller replaces it: then a newer attempt of the same version takes its place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files in a folder; none if it doesn't exist."""
    fs, folder = _fs(spark, path)
    return {f.getPath().getName() for f in fs.listStatus(folder)} if fs.exists(folder) else set()


class VersionedTable:
    """A folder of committed Parquet versions named ``v=<label>/<attempt>``.

    Labels sort in version order (dates in ISO form, zero-padded numbers).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, str] | None = None

    def _committed_attempts(self) -> dict[str, str]:
        # One writer per table is assumed, so the folder is listed once and own commits are added.
        if self._known is None:
            self._known = self._list_committed()
        return dict(self._known)

    def _list_committed(self) -> dict[str, str]:
        fs, root = _fs(self.spark, self.root)
        if not fs.exists(root):
            return {}
        found: dict[str, str] = {}
        for version in fs.listStatus(root):
            name = version.getPath().getName()
            if not (version.isDirectory() and name.startswith("v=")):
                continue
            attempts = sorted(a.getPath().toString() for a in fs.listStatus(version.getPath())
                              if a.isDirectory())
            for attempt in attempts:
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt, _SUCCESS)
                if fs.exists(marker):
                    found[name[2:]] = attempt        # the newest attempt comes last
        return found

    def committed(self) -> dict[str, str]:
        """Committed labels and their folders."""
        return self._committed_attempts()

    def versions(self) -> list[str]:
        """Labels of the committed versions, oldest first."""
        return sorted(self._committed_attempts())

    def latest(self, before: str | None = None) -> str | None:
        """The newest committed label, or the newest strictly before ``before``."""
        labels = [v for v in self.versions() if before is None or v < before]
        return labels[-1] if labels else None

    def path(self, label: str) -> str:
        """Folder of the committed version ``label``."""
        attempts = self._committed_attempts()
        if label not in attempts:
            raise KeyError(f"no committed version {label!r} under {self.root}")
        return attempts[label]

    def read(self, label: str, schema: StructType | None = None) -> DataFrame:
        """Version ``label``; pass ``schema`` when the version may hold no rows."""
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(label))

    def commit(self, df: DataFrame, label: str,
               partition_by: list[str] | None = None, replace: bool = False) -> DataFrame:
        """Write ``df`` as version ``label``; return it re-read.

        A version that is already committed is kept and returned, or with ``replace``
        superseded by a newer attempt; ``df`` may read the attempt it supersedes.

        Re-reading cuts the lineage, so a long chain of versions never grows a
        plan, and the result no longer depends on the inputs' files.
        """
        if replace or label not in self._committed_attempts():
            path = f"{self.root}/v={label}/t{time.time_ns():020d}-{uuid.uuid4().hex}"
            writer = df.write.partitionBy(*partition_by) if partition_by else df.write
            writer.parquet(path)
            self._known = {**(self._known or self._list_committed()), label: path}
        return self.read(label, df.schema)


class AddedRows:
    """A table kept as the rows that each version added, so that saving one costs only what it adds.

    Readers get the versions together, through ``combine`` where rows of several versions
    belong to one. When ``compact_after`` versions have come together, all but the newest, which
    a rerun may still replace, are also saved as one. Nothing is rewritten in place: a
    compacted version that is older than something it covers is no longer used.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 combine: Callable[[DataFrame], DataFrame] = lambda rows: rows, compact_after: int = 30):
        self.spark, self.schema, self.combine, self.compact_after = spark, schema, combine, compact_after
        self.versions = VersionedTable(spark, root)
        self.compacted = VersionedTable(spark, f"{root.rstrip('/')}/compacted")

    def labels(self) -> list[str]:
        """Labels of the committed versions, oldest first."""
        return self.versions.versions()

    def out_of_order(self) -> bool:
        """Whether a version was written after a later one."""
        written = [path.rsplit("/", 1)[-1] for _, path in sorted(self.versions.committed().items())]
        return written != sorted(written)

    def _base(self, held: dict[str, str]) -> str | None:
        """The newest compacted version that stands for the first of the held ones."""
        for label, path in sorted(self.compacted.committed().items(), reverse=True):
            covered = [p.rsplit("/", 1)[-1] for v, p in held.items() if v <= label]
            if label in held and max(covered) < path.rsplit("/", 1)[-1]:
                return label
        return None

    def read(self, before: str | None = None) -> DataFrame:
        """All rows, or those of the versions before a label."""
        held = {v: p for v, p in self.versions.committed().items() if before is None or v < before}
        base = self._base(held)
        paths = [p for v, p in sorted(held.items()) if base is None or v > base]
        if base is not None:
            paths.append(self.compacted.path(base))
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.combine(self.spark.read.schema(self.schema).parquet(*paths))

    def commit(self, rows: DataFrame, label: str, replace: bool = False) -> None:
        """Save what version ``label`` adds; a committed one is kept, or with ``replace`` superseded."""
        if label in self.labels() and not replace:
            return
        self.versions.commit(rows, label, replace=replace)
        held = self.versions.committed()
        base = self._base(held)
        *older, newest = [v for v in sorted(held) if base is None or v > base]
        if len(older) >= self.compact_after:
            self.compacted.commit(self.read(before=newest), older[-1], replace=True)
