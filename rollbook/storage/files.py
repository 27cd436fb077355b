"""Driver-side file access through the Hadoop FileSystem API, for any file system that Spark supports."""

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rollbook.storage.task_files import TaskLocation, generate_unique_name

_SCHEME_AND_HOST_PATTERN = "^[^:]+:(?://[^/]*)?+"


@dataclass(frozen=True)
class Location:
    """A file or folder path from ``resolve_location``. Not serializable; use ``for_tasks`` to pass it to executors."""

    uri: str
    spark: SparkSession
    filesystem: JavaObject

    def __truediv__(self, name: object) -> "Location":
        return replace(self, uri=f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self.filesystem.exists(self._path)

    def make_folder(self) -> None:
        self.filesystem.mkdirs(self._path)

    def path_within(self, uri: Column) -> Column:
        """Return a file's path relative to this folder. Strips segments by count, as they may be percent-encoded."""
        depth = len(re.findall("[^/]+", re.sub(_SCHEME_AND_HOST_PATTERN, "", self.uri)))
        return F.regexp_replace(
            uri, f"{_SCHEME_AND_HOST_PATTERN}(?:/+[^/]+){{{depth}}}/+", ""
        )

    def read_json(self) -> dict:
        with closing(self.filesystem.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, content: dict) -> None:
        """Atomically write a new JSON file."""
        temp_path = _hadoop_path(
            self.spark, f"{self.uri}.draft-{generate_unique_name()}"
        )
        with closing(self.filesystem.create(temp_path, False)) as stream:
            stream.write(json.dumps(content, indent=2).encode())
        if self.exists() or not self.filesystem.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has made {self.uri}.")

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Create a temporary subfolder and delete it on exit."""
        folder = self / f"temporary-{generate_unique_name()}"
        folder.make_folder()
        try:
            yield folder
        finally:
            self.filesystem.delete(folder._path, True)

    def for_tasks(self) -> TaskLocation:
        """Return the equivalent Arrow location, resolving Hadoop mount points because Arrow is unaware of them."""
        path = self._path
        if not self.exists():
            return (
                replace(self, uri=path.getParent().toString()).for_tasks()
                / path.getName()
            )
        resolved_uri = self.filesystem.resolvePath(path).toUri()
        # Hadoop and Arrow use different URI schemes for S3.
        scheme = "s3" if resolved_uri.getScheme() == "s3a" else resolved_uri.getScheme()
        filesystem, root = FileSystem.from_uri(
            f"{scheme}://{resolved_uri.getAuthority() or ''}/"
        )
        return TaskLocation(
            self.uri,
            filesystem,
            (root.rstrip("/") + resolved_uri.getPath()).rstrip("/"),
        )

    @property
    def _path(self) -> JavaObject:
        return _hadoop_path(self.spark, self.uri)


def resolve_location(spark: SparkSession, path: str) -> Location:
    """Resolve a path as Spark does, against the cluster's default file system and working directory."""
    hadoop_path = _hadoop_path(spark, str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return Location(filesystem.makeQualified(hadoop_path).toString(), spark, filesystem)


def make_timestamp_name() -> str:
    """Return the current UTC timestamp as a folder name that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)
