"""Atomic publishing of multiple datasets, so that readers never see a mix of old and new versions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from jobloom.sources.files import Location, read_json, write_json

POINTER_FILE = "current.json"


class ReleaseStore:
    """Versioned dataset folders with a pointer file that identifies the current release.

    A release is written to an unreferenced folder and becomes visible when a single rename replaces the pointer file.
    Readers of an earlier release are unaffected, and a failure before the rename leaves the previous release current.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def current(self) -> str | None:
        """Return the current release folder, if any. Call once and read all datasets from it for a consistent view."""
        version = self._number()
        return self._path(version) if version else None

    def has_draft(self) -> bool:
        """Return whether a release has been started but not yet published."""
        return Location(self._spark, self._path(self._number() + 1)).exists()

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the next release folder, and make it current if the block exits without an error."""
        version = self._number() + 1
        yield self._path(version)
        write_json(
            self._spark,
            f"{self._folder}/{POINTER_FILE}",
            {"release": version, "folder": f"release-{version}"},
        )

    def superseded(self, keep: int = 2) -> list[str]:
        """Return the folders older than the last ``keep`` releases, which a retention policy may delete."""
        old_paths = map(self._path, range(1, self._number() - max(keep, 1) + 1))
        return [path for path in old_paths if Location(self._spark, path).exists()]

    def _number(self) -> int:
        if not Location(self._spark, self._folder).is_folder():
            return 0
        return read_json(self._spark, f"{self._folder}/{POINTER_FILE}").get(
            "release", 0
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/release-{version}"
