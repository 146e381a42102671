"""Publish versioned outputs atomically, so that a failed job never exposes partial results.

Each write goes to a new directory, `<path>/_versions/version=<n>`, and commits by adding `_manifest.json` to it.
Readers use the highest version that has a manifest. Data files are never overwritten or deleted, so the previous
version stays readable during a write. They are never renamed either, as a rename is a copy on object stores.
Parquet readers skip directories that start with an underscore, so reading `<path>` directly cannot mix in rows
from old versions. Assumes a single writer at a time.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tripcast.sources import files

VERSION = "version"
_MANIFEST_FILE = "_manifest.json"
# Stores a recently committed version number to avoid listing older versions.
_VERSION_HINT_FILE = "_recent"

log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A single version of an output: its number, directory and manifest."""

    number: int
    folder: str
    manifest: dict[str, Any]


def versions_root(path: str) -> str:
    """Return the directory containing all versions of the output at `path`."""
    return f"{path}/_versions"


def version_path(path: str, version_number: int) -> str:
    """Return the directory of the given version of the output at `path`."""
    return f"{versions_root(path)}/{VERSION}={version_number}"


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """List all version numbers, including uncommitted ones, newest first."""
    dir_names = files.names_matching(spark, f"{versions_root(path)}/{VERSION}=[0-9]*")
    return sorted((int(name.partition("=")[2]) for name in dir_names), reverse=True)


def read_manifest(spark: SparkSession, version_dir: str) -> dict[str, Any]:
    """Read the manifest of the committed version in `version_dir`."""
    return json.loads(files.read_bytes(spark, f"{version_dir}/{_MANIFEST_FILE}"))


def find_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    for version_number in _list_recent_versions(spark, path):
        version_dir = version_path(path, version_number)
        if files.exists(spark, f"{version_dir}/{_MANIFEST_FILE}"):
            return Version(
                version_number, version_dir, read_manifest(spark, version_dir)
            )
    return None


def current_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version, or raise `FileNotFoundError` if nothing was published at `path`."""
    version = find_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return version


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield a new version to write to, and commit it only if the `with` block succeeds."""
    version_number = max(_list_recent_versions(spark, path), default=0) + 1
    version = Version(version_number, version_path(path, version_number), {})
    yield version
    files.write_bytes(
        spark,
        f"{version.folder}/{_MANIFEST_FILE}",
        json.dumps(version.manifest, indent=1).encode(),
    )
    files.overwrite_bytes(
        spark,
        f"{versions_root(path)}/{_VERSION_HINT_FILE}",
        f"{version_number}\n".encode(),
    )


def save_document(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Publish a small JSON document, such as a vocabulary."""
    with publishing(spark, path) as version:
        version.manifest.update(content)


def load_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the latest version of a JSON document."""
    return current_version(spark, path).manifest


def publish_report(
    spark: SparkSession, path: str, summary: str, **metrics: Any
) -> None:
    """Log a job's summary and publish it with its metrics as a JSON document."""
    log.info(summary)
    save_document(spark, path, {"summary": summary, **metrics})


def _list_recent_versions(spark: SparkSession, path: str) -> list[int]:
    """List versions from the version hint onward, newest first, or all if the hint is missing or partially written."""
    hint_path = f"{versions_root(path)}/{_VERSION_HINT_FILE}"
    try:
        content = (
            files.read_bytes(spark, hint_path)
            if files.exists(spark, hint_path)
            else b""
        )
    except Py4JJavaError:
        content = b""
    if not content.endswith(b"\n"):
        return list_versions(spark, path)
    version_numbers = [int(content)]
    while files.exists(spark, version_path(path, version_numbers[0] + 1)):
        version_numbers.insert(0, version_numbers[0] + 1)
    return version_numbers
