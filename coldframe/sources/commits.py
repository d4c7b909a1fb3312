"""A commit protocol that uses numbered output folders to make writes atomic without deleting data.

Each write goes to a new folder such as ``commit=0000000007-append``. It becomes visible once the manifest
``_versions/0000000007.json`` references it, so readers ignore partial output from failed jobs. The manifest also lists
every other active folder, which avoids listing the table's history. Each location supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from coldframe.sources.files import Location

COMMIT = "commit"


@dataclass(frozen=True)
class Version:
    """A table snapshot as of a commit. ``mark`` is a value recorded by commit ``marked``, such as its last id."""

    number: int = 0
    folders: Sequence[str] = ()
    keeps_initial_rows: bool = True
    mark: int | None = None
    marked: int = 0


def _version_file(location: Location, commit_number: int) -> Location:
    return location / f"_versions/{commit_number:010d}.json"


def get_latest_version(location: Location) -> Version:
    """Find the latest version by exponential search, which relies on version numbers being contiguous."""
    upper = 1
    while _version_file(location, upper).exists():
        upper *= 2
    latest = (
        bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda n: not _version_file(location, n).exists(),
        )
        - 1
    )
    return (
        Version(**json.loads(_version_file(location, latest).read_text()))
        if latest
        else Version()
    )


def generate_folder_name(location: Location, commit_number: int, kind: str) -> str:
    """Return a commit folder name that does not collide with one left by a failed attempt."""
    folder = f"{COMMIT}={commit_number:010d}-{kind}"
    while (location / folder).exists():
        folder += "-again"
    return folder


def describe_folder(folder: str) -> tuple[int, str]:
    """Parse the commit number and kind from a folder name."""
    commit_number, kind, *_ = (
        folder.removeprefix(f"{COMMIT}=").partition("/")[0].split("-")
    )
    return int(commit_number), kind


def publish(location: Location, folder: str, version: Version) -> None:
    """Write the manifest that makes the version visible to readers. Call only after ``folder`` is fully written."""
    manifest = _version_file(location, version.number)
    temp_file = location / f"_versions/{folder}.draft"
    if manifest.exists():
        raise FileExistsError(f"another writer has changed {location.path}")
    temp_file.write_text(json.dumps(asdict(version)))
    temp_file.rename(manifest.path)
