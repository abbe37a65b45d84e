"""Versioned output directories that are updated atomically, without overwriting any files.

A writer puts its files in a new subdirectory and then publishes a small numbered manifest that
references them. Readers follow the latest manifest, so they never see a partial result, and a
failed run leaves the previous version current. Old versions are not deleted; retention is up to
the owner of the directory.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablerecon.errors import LocationError
from tablerecon.sources.filesystem import HadoopPath
from tablerecon.sources.scratch import store


class VersionedDirectory:
    """A reader's or writer's snapshot of a versioned directory, taken when it is opened."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = HadoopPath(spark, path)
        self._notes = self.root / "_versions"
        self.in_use = self._notes.exists()
        manifest_names = self._notes.names() if self.in_use else []
        self.version = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )
        self.latest: dict[str, Any] | None = (
            json.loads((self._notes / manifest_names[-1]).read_text())
            if manifest_names
            else None
        )

    def require_latest(self) -> dict[str, Any]:
        """Return the latest manifest, or raise ``LocationError`` if there is none."""
        if self.latest is None:
            raise LocationError(f"nothing has been published at {self.root.path}")
        return self.latest

    def current(self, part: str) -> HadoopPath:
        """Return the subdirectory that the latest manifest lists under ``part``."""
        if part not in self.require_latest():
            raise LocationError(f"what was published at {self.root.path} has no {part}")
        return self.root / self.latest[part]

    def require_writable(self) -> None:
        """Fail fast, before any expensive work, if the directory is not writable."""
        self._notes.make_folder()

    def new_subfolder(self) -> str:
        """Generate a unique subdirectory name for files of the next version."""
        return f"v{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def path_of(self, subdir: str) -> str:
        return (self.root / subdir).path

    def publish(self, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as the next version. Fails if a concurrent writer committed first."""
        temp_path = self._notes / f"_draft-{uuid.uuid4().hex}"
        temp_path.write_text(json.dumps(manifest, indent=1))
        temp_path.move_to(self._notes / f"{self.version + 1:08d}.json")
        self.version += 1
        self.latest = manifest


class PendingVersion:
    """Stages tables and publishes them atomically as the next version of a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedDirectory(spark, path)
        self._folder.require_writable()
        self._subfolder = self._folder.new_subfolder()
        self._parts: dict[str, str] = {}

    def store(self, df: DataFrame, part: str, table: str = "") -> DataFrame:
        """Write ``df`` as a part, or as one table of a part, and return it read from storage."""
        self._parts[part] = f"{self._subfolder}/{part}"
        return store(df, self._folder.path_of(f"{self._parts[part]}/{table}"))

    def publish(self, **metadata: Any) -> None:
        self._folder.publish(self._parts | metadata)
