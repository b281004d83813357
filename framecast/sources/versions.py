"""Versioned storage with atomic commits, so readers never see a partial write."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from framecast.sources.files import Folder

COMMIT_MARKER = "_COMMITTED"
CURRENT_MARKER = "_CURRENT"
FULL = "full"

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{8})-(?P<label>since-(?P<since>[0-9]{8})|.+)"
)


class Versions:
    """A directory of numbered versions, such as ``00000001-full`` and ``00000002-patch``.

    Every write goes to a new subdirectory, which becomes visible once its commit marker exists. An
    interrupted job therefore leaves the data unchanged, and a job can read the data it is overwriting.
    Versions are never deleted. A ``full`` version supersedes all earlier ones, and ``since-<number>``
    supersedes those from that number on. The ``_CURRENT`` file lists the live versions for external tools.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def live(self) -> list[str]:
        """Return the version paths of the current snapshot, oldest first. Superseded versions are not opened."""
        paths, superseded_from = [], None
        for version in reversed(self._all()):
            if (
                superseded_from is None or version["number"] < superseded_from
            ) and self._is_committed(version):
                paths.append(self.folder.child(version.string))
                superseded_from = version["since"] or superseded_from
                if version["label"] == FULL:
                    break
        return paths[::-1]

    def is_from(self, source: str) -> bool:
        """Return whether a snapshot exists and its oldest version was committed with this ``source``."""
        paths = self.live()
        return (
            bool(paths)
            and Folder(self.folder.spark, paths[0]).read_text(COMMIT_MARKER) == source
        )

    def has(self, label: str) -> bool:
        """Return whether a version with this label was ever committed."""
        return any(
            version["label"] == label and self._is_committed(version)
            for version in self._all()
        )

    @contextmanager
    def new(self, label: str = FULL, source: str = "") -> Iterator[str]:
        """Yield the path of a new version, and commit it if the context exits without an error.

        ``source`` identifies the inputs the version was built from.
        """
        last_number = max(
            (int(version["number"]) for version in self._all()), default=0
        )
        name = f"{last_number + 1:08d}-{label}"
        yield self.folder.child(name)
        self.folder.write_text(f"{name}/{COMMIT_MARKER}", source)
        self.folder.write_text(
            CURRENT_MARKER,
            "".join(f"{posixpath.basename(path)}\n" for path in self.live()),
        )

    def new_since(self, path: str) -> AbstractContextManager[str]:
        """Like ``new``, but the version supersedes the one at ``path`` and all later ones."""
        oldest = _VERSION_NAME_PATTERN.fullmatch(posixpath.basename(path))
        label = (
            FULL
            if oldest["label"] == FULL
            else f"since-{oldest['since'] or oldest['number']}"
        )
        return self.new(label, Folder(self.folder.spark, path).read_text(COMMIT_MARKER))

    def _all(self) -> list[re.Match]:
        return [
            match
            for name in self.folder.names()
            if (match := _VERSION_NAME_PATTERN.fullmatch(name))
        ]

    def _is_committed(self, version: re.Match) -> bool:
        return self.folder.has(version.string, COMMIT_MARKER)
