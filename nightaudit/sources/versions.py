"""Commit log for publishing folders of Parquet files atomically. Supports one writer at a time.

Each commit adds a numbered log entry listing the current folders. A hint file points to the latest entry, so
resolving the current state takes a constant number of reads regardless of history length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from nightaudit.sources.storage import Location, ManagedFolder


class Version(NamedTuple):
    """A folder holding a full snapshot if ``is_full``, and otherwise a delta on top of earlier versions.

    ``follows`` is the upstream table version or streaming batch ID that these rows reflect.
    ``buckets`` is the number of bucket subfolders, or 0 if the version is not bucketed.
    """

    number: int
    is_full: bool
    folder: str
    follows: int | None = None
    buckets: int = 0


class VersionLog:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def current(self) -> list[Version]:
        """Return the latest full snapshot and later deltas, oldest first, or an empty list if nothing is published."""
        return self._newest()[1]

    def history(self) -> Iterator[Version]:
        """Yield all published versions, newest first, reading the log lazily."""
        entry_id, versions = self._newest()
        while versions:
            yield from reversed(versions)
            entry_id -= len(versions)
            versions = self._versions_in(entry_id)

    def start(
        self,
        is_full: bool,
        number: int | None = None,
        follows: int | None = None,
        buckets: int = 0,
    ) -> Draft:
        """Start a draft of the next version in a new folder."""
        number = (
            number or max((version.number for version in self.current()), default=0) + 1
        )
        folder = ManagedFolder(
            self.spark, self.path, f"v{number:08d}-{'full' if is_full else 'changes'}"
        )
        return Draft(
            self, folder, Version(number, is_full, folder.path, follows, buckets)
        )

    def publish(self, version: Version) -> None:
        entry_id, current_versions = self._newest()
        manifest = [
            v._replace(folder=v.folder.rpartition("/")[2])._asdict()
            for v in [*current_versions, version]
        ]
        self._file(entry_id + 1).write_text(
            json.dumps(manifest[-1:] if version.is_full else manifest)
        )
        self._file("hint").write_text(json.dumps([entry_id + 1]))

    def _newest(self) -> tuple[int, list[Version]]:
        # The hint is stale if a writer failed before updating it, but it is never ahead of the log.
        (entry_id,) = self._read("hint") or [0]
        while self._read(entry_id + 1):
            entry_id += 1
        return entry_id, self._versions_in(entry_id)

    def _versions_in(self, entry_id: int) -> list[Version]:
        manifest = self._read(entry_id) if entry_id else []
        return [
            Version(**fields | {"folder": f"{self.path}/{fields['folder']}"})
            for fields in manifest
        ]

    def _read(self, name: int | str) -> Any:
        return self._file(name).read_json()

    def _file(self, name: int | str) -> Location:
        return Location(self.spark, f"{self.path}/_log/{name}.json")


@dataclass(frozen=True)
class Draft:
    """A staged version that is not yet visible to readers."""

    log: VersionLog
    folder: ManagedFolder
    version: Version

    def publish(self) -> None:
        self.log.publish(self.version)

    def discard(self) -> None:
        self.folder.discard()
