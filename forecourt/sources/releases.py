"""Atomic output: write to a new versioned folder, then publish it with a marker file.

Parquet folders are not transactional, and an overwrite deletes the old data before the new data is
complete, so jobs never overwrite their previous output. An interrupted job leaves a folder without
a marker, which readers ignore. Each root supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import SparkSession

from forecourt.sources import files

_PUBLISHED_MARKER = "_PUBLISHED"

# Matches all job outputs in a release, excluding the marker file.
OUTPUT_GLOB = "[^_.]*"


class ReleaseStore:
    """Manages the `release-<number>-<attempt>` folders under a root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def published(self) -> list[str]:
        """List the published release folders, oldest first."""
        return [self._release_of(marker) for marker in self._find(_PUBLISHED_MARKER)]

    def last_number(self) -> int:
        """Return the number of the latest published release, or -1 if there is none."""
        published = self.published()
        return int(published[-1].rsplit("-", 2)[1]) if published else -1

    def outputs(self, pattern: str) -> list[str]:
        """List published outputs whose release-relative paths match `pattern`, oldest first."""
        published = set(self.published())
        return [
            path for path in self._find(pattern) if self._release_of(path) in published
        ]

    def current(self, pattern: str) -> list[str]:
        """List the published outputs matching `pattern`, keeping the latest per folder name."""
        return list(
            {basename(folder): folder for folder in self.outputs(pattern)}.values()
        )

    def unused(self, in_use: Collection[str]) -> list[str]:
        """List the paths that are safe to delete if only the `in_use` outputs are needed.

        These are older releases with no output in use, including failed attempts, and the unused
        outputs of retained releases. Possibly in-progress releases are skipped. Nothing is deleted.
        """
        latest = max(self.published(), default="")
        retained = {latest, *map(self._release_of, in_use)}
        older = [
            path
            for path in files.find(self.spark, self.root, "release-*")
            if path < latest
        ]
        outputs = [
            path
            for path in self.outputs(OUTPUT_GLOB)
            if self._release_of(path) in retained
        ]
        return sorted({*older, *outputs} - {*retained, *in_use})

    @contextmanager
    def new(self, release_number: int | None = None) -> Iterator[str]:
        """Yield a new release folder path, and publish it if the block exits without an error."""
        if release_number is None:
            release_number = self.last_number() + 1
        folder = f"{self.root}/release-{release_number:010d}-{uuid.uuid4().hex[:8]}"
        yield folder
        files.create_file(self.spark, f"{folder}/{_PUBLISHED_MARKER}")

    def _find(self, pattern: str) -> list[str]:
        return files.find(self.spark, self.root, f"release-*/{pattern}")

    def _release_of(self, path: str) -> str:
        return "/".join(path.split("/")[: self.root.count("/") + 2])
