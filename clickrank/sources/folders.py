"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, relative_path: str) -> bool:
        return self._fs.exists(self._to_path(self._path, relative_path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM, because a long-running stream lists hundreds of entries per batch.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rsplit("/", 1)[-1] for path in listing.splitlines())

    def touch(self, name: str) -> None:
        """Atomically create an empty file. Fails if it already exists."""
        self._fs.create(self._to_path(self._path, name), False).close()

    def create_for_this_run(self) -> Callable[[], None]:
        """Create the directory, which must not exist, and mark it for deletion on application exit.

        Returns a cleanup callback that deletes it sooner.
        """
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

        def remove() -> None:
            self._fs.delete(self._path, True)
            self._fs.cancelDeleteOnExit(self._path)

        return remove
