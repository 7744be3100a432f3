"""File utilities for any filesystem the Spark session can access (HDFS, S3, local)."""

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def literally(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path as a literal."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class SharedPath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically in every session."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def claim(self) -> Callable[[], None]:
        """Check that this path does not exist and return a callback that deletes it recursively."""
        if self.exists():
            raise FileExistsError(self.path)
        return lambda: self._files.delete(self._path, True)

    def make_temporary(self) -> Callable[[], None]:
        """Create this directory, which must not exist, and register it for deletion on exit.

        Return a cleanup callback that deletes it earlier.
        """
        delete = self.claim()
        self.make_folder()
        self._files.deleteOnExit(self._path)

        def cleanup() -> None:
            delete()
            self._files.cancelDeleteOnExit(self._path)

        return cleanup

    def names(self) -> list[str]:
        """List this directory's entry names, sorted, including empty files that Spark skips."""
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not len(paths):
            return []
        # Fetch the listing as one "{path,path}" string, because a JVM call per file is slow.
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically by renaming a temporary file. The path must not exist yet."""
        temp_file = SharedPath(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, destination: "SharedPath") -> None:
        """Rename this file or directory, failing if the destination exists."""
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise FileExistsError(destination.path)
