"""Hadoop file system operations that Spark's readers and writers don't provide."""

from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession


class Location:
    """A file or directory on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")(str(path))
        self._system = self._path.getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def stamp(self) -> tuple[int, int]:
        """Return the size and modification time, used as a fingerprint to detect table changes."""
        return self.size(), self._system.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths in this directory that match a glob."""
        statuses = self._system.globStatus(self._hadoop("Path")(self._path, pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path in this directory that matches a glob, or None."""
        statuses = self._system.globStatus(self._hadoop("Path")(self._path, pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write the file atomically, failing if it already exists."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, destination: "Location") -> None:
        """Move this file or directory to ``destination``, which must not exist."""
        no_overwrite = self._spark.sparkContext._gateway.new_array(
            self._hadoop("Options$Rename"), 0
        )
        file_context = self._hadoop("FileContext").getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(self._path, destination._path, no_overwrite)

    def _hadoop(self, name: str) -> JavaClass:
        return _get_java_class(self._spark._jvm, f"org.apache.hadoop.fs.{name}")


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    """Look up a JVM class. Cached because searching the classpath is slower than most file operations."""
    return getattr(jvm, name)
