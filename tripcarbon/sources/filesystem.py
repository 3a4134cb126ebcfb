"""Folder and small-file operations using the Hadoop FileSystem API, to support any URI that Spark can read."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        self.make_folder(target.rpartition("/")[0] or ".")
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"Cannot move {source} to {target}")

    def move_into(self, source: str, target: str) -> None:
        """Move the contents of one partitioned folder into another, merging partitions that exist in both."""
        for name in self.names(source):
            if "=" in name and self.exists(f"{target}/{name}"):
                self.move_into(f"{source}/{name}", f"{target}/{name}")
            else:
                self.move(f"{source}/{name}", f"{target}/{name}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def discard(self, temp_folder: str) -> None:
        """Recursively delete a folder. Use only for uniquely named folders that the caller created in this run."""
        self._fs.delete(self._path(temp_folder), True)

    def discard_on_exit(self, temp_folder: str) -> None:
        """Like ``discard``, but defer deletion until the application exits."""
        self._fs.deleteOnExit(self._path(temp_folder))
