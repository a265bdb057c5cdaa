"""Versioned output directories that are never overwritten.

Each write goes to a new version directory and becomes visible only once its commit marker exists::

    ledger/version=00000001.full.5c1f09ab/...
    ledger/version=00000002.batch-0.77d0e2f4/...
    ledger/_published/00000001.full.5c1f09ab

An interrupted job leaves an uncommitted directory that readers ignore, so the previous version stays
readable and the job can be retried safely. Nothing is deleted. Concurrent writers are not supported.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.filesystem import create_file, list_names_descending

FULL_SNAPSHOT_LABEL = "full"

_log = logging.getLogger(__name__)


def get_version_label(version: str) -> str:
    """Extract the label from a version name."""
    return version.split(".")[1]


def get_version_number(version: str) -> int:
    """Extract the 1-based sequence number from a version name."""
    return int(version.split(".")[0])


class VersionedFolder:
    """A directory of numbered versions on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> Iterator[str]:
        """Iterate over the published versions, newest first."""
        return list_names_descending(self.spark, f"{self.path}/_published", "[0-9]*")

    def location(self, version: str) -> str:
        """Return the directory that contains a version's files."""
        return f"{self.path}/version={version}"

    def latest(self) -> str:
        """Return the directory of the latest published version."""
        version = next(self.versions(), None)
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return self.location(version)

    @contextmanager
    def new_version(self, label: str = FULL_SNAPSHOT_LABEL) -> Iterator[str]:
        """Yield the directory for a new version, and publish it unless the block raises."""
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"A label may hold only letters, digits and hyphens: {label!r}"
            )
        version_number = get_version_number(next(self.versions(), "0")) + 1
        version = f"{version_number:08}.{label}.{uuid.uuid4().hex[:8]}"
        yield self.location(version)
        create_file(self.spark, f"{self.path}/_published/{version}")
        _log.info("Published %s", self.location(version))
