"""Atomic, versioned output: each job run publishes a new version of its output folder.

A version is committed once its marker file exists. Readers use the latest committed
version, so a rerun replaces the output atomically, an interrupted run has no visible
effect, and existing files are never modified.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from ordermill.sources.folder import Folder

COMMIT_MARKER = "_COMPLETE"
_VERSION_NAME = re.compile(r"(\d{8})-[0-9a-f]{8}")


@contextmanager
def publish(folder: Folder) -> Iterator[Folder]:
    """Yield a new version folder and commit it if the block succeeds."""
    version = folder / f"{next_version_number(folder):08d}-{uuid.uuid4().hex[:8]}"
    yield version
    version.write_text(COMMIT_MARKER, "")


def next_version_number(folder: Folder) -> int:
    """Return the sequence number for the folder's next version."""
    return max(map(sequence_number, _list_version_folders(folder)), default=0) + 1


def sequence_number(version: Folder) -> int:
    """Parse the 1-based sequence number from a version's folder name."""
    return int(_VERSION_NAME.fullmatch(version.name)[1])


def is_complete(version: Folder) -> bool:
    """Return whether the version has a commit marker."""
    return (version / COMMIT_MARKER).exists()


def iter_complete_versions(folder: Folder) -> Iterator[Folder]:
    """Iterate over the folder's committed versions, newest first."""
    return filter(is_complete, reversed(_list_version_folders(folder)))


def latest_version(folder: Folder) -> Folder | None:
    """Return the latest committed version, or None if there is none."""
    return next(iter_complete_versions(folder), None)


def _list_version_folders(folder: Folder) -> list[Folder]:
    return [child for child in folder.children() if _VERSION_NAME.fullmatch(child.name)]
