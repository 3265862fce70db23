"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> SharedPath:
        """Return the child path ``name``."""
        return SharedPath(self._spark, f"{self.location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def is_file(self) -> bool:
        """Return whether this path is an existing file rather than a directory."""
        return self._files.isFile(self._path)

    def has_data(self) -> bool:
        """Return whether this path contains anything other than Spark's hidden metadata files."""
        if not self.exists():
            return False
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Move this file or directory to ``target`` on the same file system."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.location} to {target.location}")

    def remove(self) -> None:
        """Recursively delete this path. Intended for working directories created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path when the application exits. Intended for working directories created by this run."""
        self._files.deleteOnExit(self._path)
