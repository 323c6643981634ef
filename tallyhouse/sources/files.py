"""File system utilities built on Spark's Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self.spark = spark
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(location))
        self._system = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self.location = self._system.makeQualified(root).toString()
        self._temporaries = []

    def path(self, name: str) -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._resolve(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._system.globStatus(self._resolve(pattern)) or []
        return [
            status.getPath().toString().removeprefix(self.path(""))
            for status in statuses
        ]

    def is_folder(self, name: str) -> bool:
        """Return whether ``name`` is an existing directory."""
        return self._system.isDirectory(self._resolve(name))

    def stamp(self, name: str) -> str | None:
        """Return a path's size and modification time (non-recursive), or None if it is missing."""
        if not self.exists(name):
            return None
        status = self._system.getFileStatus(self._resolve(name))
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        target = self._resolve(name)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(self.path(name))

    def create_temporary(self, prefix: str) -> str:
        """Create an empty directory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        temp_dir = self._resolve(name)
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        self._temporaries.append(temp_dir)
        return self.path(name)

    def remove_temporaries(self) -> None:
        """Delete the directories created by :meth:`create_temporary` on this instance."""
        while self._temporaries:
            self._system.delete(self._temporaries.pop(), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
