"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory, which becomes part of the table when a numbered commit file referencing
it is renamed into place. An interrupted run leaves at most an orphaned directory. Committed directories are
never overwritten or deleted, so a table can be rebuilt from its own previous version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargeatlas.session import scratch_folder


@dataclass(frozen=True)
class Version:
    """A table version: its data directories, schema and commit metadata (``notes``)."""

    table: str
    folders: list[str]
    schema: dict[str, Any]
    notes: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """Named tables under a root directory on any Hadoop file system. Assumes a single writer per table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Fully qualified root URI, which resolves to the same location in every application.
        self.location = self._files.makeQualified(self._path(self.root)).toString()
        self._commits_seen: dict[str, int] = {}

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> TableStore:
        """Open the store at ``target``, or create one in the shared scratch directory if no target is given."""
        return cls(spark, target or scratch_folder(spark, "tables"))

    def draft(self, table: str, df: DataFrame, **writer_options: Any) -> Version:
        """Stage a DataFrame as a draft version that is invisible to readers until published."""
        folder = uuid.uuid4().hex
        df.write.options(**writer_options).parquet(f"{self.root}/{table}/{folder}")
        return Version(table, [folder], df.schema.jsonValue())

    @contextmanager
    def passing_draft(self, table: str, df: DataFrame) -> Iterator[Version]:
        """Yield a temporary draft, and delete its directory on normal exit unless it was published."""
        draft = self.draft(table, df)
        yield draft
        current = self.current(table)
        if not current or draft.folders[0] not in current.folders:
            self._files.delete(self._path(self.paths(draft)[0]), True)

    def publish(self, version: Version, **notes: Any) -> DataFrame:
        """Atomically commit ``version`` as the current version and return its rows."""
        pending_path = self._path(
            f"{self.root}/{version.table}/_commits/{uuid.uuid4().hex}.pending"
        )
        commit_path = self._commit(version.table, self._last_commit(version.table) + 1)
        stream = self._files.create(pending_path, False)
        try:
            stream.write(json.dumps(asdict(replace(version, notes=notes))).encode())
        finally:
            stream.close()
        if self._files.exists(commit_path) or not self._files.rename(
            pending_path, commit_path
        ):
            raise OSError(
                f"another writer has just published {version.table} in {self.root}"
            )
        return self.rows(version)

    def write(self, table: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        return self.publish(self.draft(table, df), **notes)

    def append(self, table: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Append to the table, creating it if needed, and return all of its rows."""
        return self.extend(self.draft(table, df), **notes)

    def extend(self, version: Version, **notes: Any) -> DataFrame:
        """Publish a draft beside the table's current rows instead of in their place."""
        current = self.current(version.table)
        return self.publish(
            (
                replace(current, folders=current.folders + version.folders)
                if current
                else version
            ),
            **notes,
        )

    def export(self, table: str, df: DataFrame) -> str:
        """Export to the plain Parquet directory ``table``, for tools that read directly by path.

        The data is staged and then renamed into place, and the previous export is archived under ``_former``. The
        swap is not atomic: the directory is missing between the renames, or until the next run if interrupted.
        """
        if self.exists(table):
            raise ValueError(
                f"{self.root} holds the versions of {table}; export to another folder"
            )
        export_path = f"{self.root}/{table}"
        export_id = f"{table}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/_pending/{export_id}")
        if self._files.exists(self._path(export_path)):
            self._move(export_path, f"{self.root}/_former/{export_id}")
        self._move(f"{self.root}/_pending/{export_id}", export_path)
        return export_path

    def read(self, table: str) -> DataFrame:
        version = self.current(table)
        if version is None:
            raise FileNotFoundError(f"{table} has not been published in {self.root}")
        return self.rows(version)

    def rows(self, version: Version) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *self.paths(version)
        )

    def paths(self, version: Version) -> list[str]:
        return [f"{self.root}/{version.table}/{folder}" for folder in version.folders]

    def locations(self, version: Version) -> list[str]:
        """Return the fully qualified URIs of the version's data directories."""
        return [
            f"{self.location}/{version.table}/{folder}" for folder in version.folders
        ]

    def exists(self, table: str) -> bool:
        return self._last_commit(table) > 0

    def notes(self, table: str) -> dict[str, Any]:
        """Return the current version's commit metadata, or an empty dict if the table does not exist."""
        version = self.current(table)
        return version.notes if version else {}

    def current(self, table: str) -> Version | None:
        commit_id = self._last_commit(table)
        if not commit_id:
            return None
        stream = self._files.open(self._commit(table, commit_id))
        try:
            return Version(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def unused_paths(self, table: str) -> list[str]:
        """List the directories of old versions and unpublished drafts. Retention is left to the caller."""
        current = self.current(table)
        in_use = {"_commits", *(current.folders if current else ())}
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(f"{self.root}/{table}"))
        )
        return [f"{self.root}/{table}/{name}" for name in sorted(set(names) - in_use)]

    def _move(self, source: str, destination: str) -> None:
        self._files.mkdirs(self._path(destination).getParent())
        if not self._files.rename(self._path(source), self._path(destination)):
            raise OSError(f"{source} could not be moved to {destination}")

    def _commit(self, table: str, commit_id: int) -> Any:
        return self._path(f"{self.root}/{table}/_commits/{commit_id:012d}.json")

    def _last_commit(self, table: str) -> int:
        """Find the latest commit ID by exponential search from the cached one. IDs are contiguous, so no listing is needed."""
        latest_id = self._commits_seen.get(table, 0)
        step = 1
        while step:
            if self._files.exists(self._commit(table, latest_id + step)):
                latest_id, step = latest_id + step, 2 * step
            else:
                step //= 2
        self._commits_seen[table] = latest_id
        return latest_id
