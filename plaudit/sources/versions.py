"""A write-then-publish commit protocol that never overwrites or deletes data that readers may be using.

Every write goes to a new numbered subdirectory and is committed by creating an empty marker file
in it. An interrupted run leaves an uncommitted directory, which readers and later runs ignore.
No atomic rename is needed, so this also works on object stores. One writer at a time is assumed.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import SparkSession

from plaudit.sources.files import Folder

PUBLISH_MARKER = "_PUBLISHED"
# Directories use Hive-style partition names, so a multi-version scan can identify each row's version.
VERSION_COLUMN = "_version"
_VERSION_DIR_PATTERN = re.compile(
    rf"{VERSION_COLUMN}=(\d+)-load(-?\d+)-(full|replacing|adding)(?:-since(\d+))?"
)


class UnreadableTableError(RuntimeError):
    """Raised when a path does not contain the expected published output."""


class WriteMode(StrEnum):
    """How a write applies to earlier versions: full snapshot, upsert or append."""

    FULL = "full"
    REPLACING = "replacing"
    ADDING = "adding"


@dataclass(frozen=True, order=True)
class Version:
    """Metadata for one write: its sequence number, load ID and write mode.

    A version covers all writes from ``since`` through ``number``. The two are equal unless it
    compacts earlier deltas.
    """

    number: int
    load: int
    kind: WriteMode
    since: int

    @property
    def span(self) -> int:
        return self.number - self.since + 1

    @property
    def name(self) -> str:
        name = f"{VERSION_COLUMN}={self.number:06d}-load{self.load}-{self.kind}"
        return f"{name}-since{self.since:06d}" if self.span > 1 else name


def _versions(dir_names: list[str]) -> list[Version]:
    matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, dir_names))
    return sorted(
        Version(int(m[1]), int(m[2]), WriteMode(m[3]), int(m[4] or m[1]))
        for m in matches
    )


class VersionedFolder:
    """The version history of one path.

    With ``sole_writer``, the history is cached after the first successful write, avoiding further directory listings.
    """

    def __init__(self, spark: SparkSession, path: str, sole_writer: bool = False):
        self._root = Folder(spark, path)
        # Spark treats this directory as hidden, so reading the root path directly finds no files
        # instead of returning superseded and uncommitted rows.
        self._folder = self._root.child("_versions")
        self.base_path = self._folder.path
        self._sole_writer = sole_writer
        self._up_to_date = False
        self._published: list[Version] = []
        self._last_number = 0

    def path_of(self, version: Version) -> str:
        return f"{self._folder.path}/{version.name}"

    def published(self) -> list[Version]:
        """Return the committed versions, oldest first. Raise if the path exists but has no version directories."""
        if not self._up_to_date:
            self._look()
        return list(self._published)

    @contextmanager
    def publishing(
        self, load: int, mode: WriteMode, since: int | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write, and publish it if the block exits without an error."""
        if not self._up_to_date:
            self._look()
        self._up_to_date = False
        self._last_number += 1
        version = Version(self._last_number, load, mode, since or self._last_number)
        yield version
        self._folder.touch(f"{version.name}/{PUBLISH_MARKER}")
        self._published.append(version)
        self._up_to_date = self._sole_writer

    def _look(self) -> None:
        all_versions = _versions(self._folder.names())
        if not all_versions and self._root.exists():
            raise UnreadableTableError(
                f"{self._root.path} exists but holds no version folders"
            )
        # Markers are never deleted, so only list them if a directory is new or uncommitted.
        if all_versions != self._published:
            self._published = _versions(self._folder.names_holding(PUBLISH_MARKER))
        self._last_number = all_versions[-1].number if all_versions else 0
