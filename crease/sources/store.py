"""Versioned Parquet tables: publish a new version only after it validates.

A table lives in a root folder as numbered version folders (``v=000001``,
``v=000002`` ...).  A version is written completely by Spark's commit
protocol, re-read and checked, and only then marked with a ``_VALIDATED``
file.  Readers take the highest validated version, so a failed or stopped run
leaves the previous table readable, a rerun simply writes the next version,
and nothing is ever deleted or overwritten in place.  The file-system calls go
through Hadoop's ``FileSystem`` so the same code works on HDFS or object stores.

A ``PartitionedTable`` is changed by parts: its versions hold only a list of the
files' folders, so a change writes the partitions it touches and leaves the rest.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import checkpoint_dir

VALID_MARKER = "_VALIDATED"
PARTS_MARKER = "_LISTS_PARTS"
_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    jvm, fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), VALID_MARKER)
            found.append((int(m.group(1)), bool(fs.exists(marker))))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the highest validated version of the table at ``root``."""
    valid = [v for v, ok in _versions(spark, root) if ok]
    return f"{root.rstrip('/')}/v={valid[-1]:06d}" if valid else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current (highest validated) version of a table."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no validated version of the table at {root}")
    if exists(spark, f"{path}/{PARTS_MARKER}"):
        table = PartitionedTable(root, []).read(spark)
        return table.drop(*[c for c in table.columns if c.startswith("_")])
    return spark.read.parquet(path)


class ValidationError(RuntimeError):
    """A staged table version failed its checks and was not published."""


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    _, fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    _, fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def next_version_path(spark: SparkSession, root: str) -> str:
    """Path of the next unused version folder under ``root``."""
    taken = [v for v, _ in _versions(spark, root)]
    return f"{root.rstrip('/')}/v={(max(taken) + 1 if taken else 1):06d}"


def mark_valid(spark: SparkSession, path: str) -> None:
    """Make a fully written version visible to readers."""
    jvm, fs, jpath = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(jpath, VALID_MARKER), False).close()


def publish_version(df: DataFrame, root: str,
                    checks: Callable[[DataFrame], list[str]] | None = None,
                    partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``.

    ``checks`` receives the written version, read back, and returns a list of
    failures; any failure raises ``ValidationError`` and the version stays
    unmarked, invisible to readers.  Returns the published version's path.
    """
    spark = df.sparkSession
    path = next_version_path(spark, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    staged = spark.read.parquet(path)
    failures = checks(staged) if checks else []
    if failures:
        raise ValidationError(f"{path}: " + "; ".join(failures))
    mark_valid(spark, path)
    return path


def keep(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and kept as Parquet in the checkpoint folder.

    A checkpoint holds whole rows one after another, which takes about six times the space
    for ball rows.
    """
    path = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/crease-kept/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class PartitionedTable:
    """A table whose partitions are replaced together, in one step.

    Rows lie under ``root/parts``, each change in a new folder of its own.  A version
    of the table lists the partition folders that make it up.  A change writes its
    rows, checks the table as it would become, and then marks the next version, so a
    reader sees all of a change or nothing of it, and a stopped change leaves no trace
    but unlisted files.  The list is as long as Spark's own listing of the table.

    ``partitions`` are whole-number columns of the rows.  ``read_current`` reads such a
    table too; there, partition columns starting with an underscore are left out.
    """

    def __init__(self, root: str, partitions: list[str]):
        self.root = root.rstrip("/")
        self.partitions = list(partitions)

    def _current(self, spark: SparkSession) -> tuple[list[tuple[str, str]], int | None]:
        """The (partition, change) folders of the current version, and its last update."""
        path = current_version(spark, self.root)
        if path is None:
            return [], None
        rows = spark.read.parquet(path).collect()
        return ([(r["partition"], r["change"]) for r in rows if r["partition"] is not None],
                max((r["update_id"] for r in rows if r["update_id"] is not None), default=None))

    def _open(self, spark: SparkSession, parts: list[tuple[str, str]], schema) -> DataFrame:
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"no rows in the table at {self.root}")
            return spark.createDataFrame([], schema)
        reader = spark.read.option("basePath", f"{self.root}/parts")
        reader = reader.schema(schema) if schema is not None else reader
        table = reader.parquet(*[f"{self.root}/parts/{change}/{partition}" for partition, change in parts])
        return table.select(*schema.fieldNames()) if schema is not None else table.drop("change")

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The current rows with their partition columns; a table without any rows can
        only be read with its ``schema``."""
        return self._open(spark, self._current(spark)[0], schema)

    def applied(self, spark: SparkSession, update_id: int) -> bool:
        """Whether the update numbered ``update_id``, or a later one, is in the table."""
        last = self._current(spark)[1]
        return last is not None and last >= update_id

    def _folder(self):
        value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), value(c)) for c in self.partitions])

    def _folders(self, rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.select(self._folder()).distinct().collect()}

    def change(self, rows: DataFrame, replaced: DataFrame | None = None, whole: bool = False,
               update_id: int | None = None, checks: Callable[[DataFrame], list[str]] | None = None) -> None:
        """Add ``rows`` and take out what the partitions listed in ``replaced`` held
        before, or with ``whole`` everything that the table held.

        ``checks`` receives the table as it would become; if it returns failures, the
        table stays as it is and ``ValidationError`` is raised.
        """
        spark = rows.sparkSession
        parts, last = self._current(spark)
        gone = self._folders(replaced) if replaced is not None else set()
        name = f"change=c{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.partitions).parquet(f"{self.root}/parts/{name}")
        written = spark.read.schema(rows.schema).parquet(f"{self.root}/parts/{name}")
        parts = [] if whole else [p for p in parts if p[0] not in gone]
        parts += [(folder, name) for folder in sorted(self._folders(written))]
        if checks and (failures := checks(self._open(spark, parts, written.schema))):
            raise ValidationError(f"{self.root}: " + "; ".join(failures))
        # A row without a folder carries the update's number even if no partition is left.
        listed = [(*p, None) for p in parts] + [(None, None, last if update_id is None else update_id)]
        path = next_version_path(spark, self.root)
        (spark.createDataFrame(listed, "partition string, change string, update_id long")
         .coalesce(1).write.parquet(path))
        touch(spark, f"{path}/{PARTS_MARKER}")
        mark_valid(spark, path)
