"""Directory operations on any file system supported by the session's Hadoop configuration.

Output is written to a hidden staging directory and then renamed, so readers never see a partial
write. Like a streaming checkpoint, this requires atomic renames and a single writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class Folder:
    """A directory path that may not exist yet. `folder / "name"` returns a subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI of the directory."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        if not self.exists():
            self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """List the entry names that start with `prefix`; empty if the directory does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        if not entries:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        # Fetch the paths as one string, "{parent/a,parent/b}", to avoid a Py4J call per path.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        names = f",{listing}".split(f",{paths[0].getParent()}/")[1:]
        return sorted(name for name in names if name.startswith(prefix))

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a staging subdirectory that Spark ignores. Unpublished data is deleted on exit."""
        staging = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            self._file_system.delete(staging._hadoop_path, True)

    def temporary(self) -> Folder:
        """Create an empty subdirectory that is deleted when the application exits."""
        folder = (self / f"step-{uuid.uuid4().hex}").create()
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    def publish_as(self, target: Folder) -> None:
        """Rename this directory to `target`, unless an earlier attempt already published it."""
        if target.exists():
            logger.warning("%s is already published and stays as it is", target.path)
            return
        Folder(self.spark, target.path.rpartition("/")[0]).create()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def replace(self, target: Folder) -> None:
        """Archive any existing `target`, then rename this directory to it."""
        target.set_aside()
        self.publish_as(target)

    def set_aside(self) -> None:
        """Archive this directory, if it exists, by renaming it to a sibling that readers ignore."""
        if self.exists():
            parent, _, name = self.path.rpartition("/")
            self.publish_as(
                Folder(self.spark, f"{parent}/_earlier-{name}-{uuid.uuid4().hex}")
            )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
