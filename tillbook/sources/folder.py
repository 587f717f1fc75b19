"""Utilities to list, rename, read and write small files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Part files and marker files created by this process, as (path, modification time).
_own_files: set[tuple[str, int]] = set()


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path = self._location.toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def partitions(self) -> dict[int, str]:
        """Map each partition number to its `<column>=<number>` directory path, in numeric order."""
        subdirs = {
            int(name.partition("=")[2]): name for name in self.names() if "=" in name
        }
        return {number: f"{self.path}/{subdirs[number]}" for number in sorted(subdirs)}

    def size(self, name: str) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._entry(name)).getLen()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def add_parts(
        self, write_fn: Callable[[str], None], prefix: str, extension: str
    ) -> None:
        """Stage part files with `write_fn`, then move them to `<prefix>-<number>.<extension>`."""
        temp_dir = TemporaryFolder(self._spark, self.path)
        try:
            staging = Folder(self._spark, f"{temp_dir.path}/parts")
            write_fn(staging.path)
            parts = [name for name in staging.names() if name.startswith("part-")]
            for index, name in enumerate(
                sorted(filter(staging.size, parts), key=_part_position)
            ):
                new_name = f"{prefix}-{index:07d}.{extension}"
                self.rename(f"{staging.path}/{name}", new_name)
                _own_files.add(self._identity(new_name))
        finally:
            temp_dir.discard()

    def add_marker(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._entry(name), False).close()
        _own_files.add(self._identity(name))

    def withdraw(self, name: str, archive_dir: "Folder") -> None:
        """Remove a file from the directory.

        Only files created by this process are deleted. All others are moved to `archive_dir`.
        """
        if (file_key := self._identity(name)) in _own_files:
            self._files.delete(self._entry(name), False)
            _own_files.remove(file_key)
        else:
            self._files.mkdirs(archive_dir._location)
            self.rename(name, f"{archive_dir.path}/{name}")

    def _identity(self, name: str) -> tuple[str, int]:
        status = self._files.getFileStatus(self._entry(name))
        return f"{self.path}/{name}", status.getModificationTime()

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory under `parent` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillbook-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


def _part_position(name: str) -> tuple[int, int]:
    """Parse (partition, counter) from Spark's `part-<partition>-<job>-c<counter>.<extension>`."""
    tokens = name.partition(".")[0].split("-")
    return int(tokens[1]), int(tokens[-1].removeprefix("c"))
