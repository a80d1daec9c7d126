"""Small-file operations on any Hadoop-compatible file system configured for the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder and its parents, if they are missing."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether an entry exists, without listing the folder."""
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def file_sizes(self) -> dict[str, int]:
        """Return each entry's size in bytes, excluding hidden entries that Spark ignores."""
        entries = (
            (entry.getPath().getName(), entry)
            for entry in self._fs.listStatus(self._path)
        )
        return {name: entry.getLen() for name, entry in entries if name[0] not in "._"}

    def read_text(self, name: str) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file; see ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` rather than overwriting."""
        target_path = self._path.suffix(f"/{name}")
        temp_path = self._path.suffix(f"/.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. A run may only delete folders it owns."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self.create()
        self._fs.deleteOnExit(self._path)
