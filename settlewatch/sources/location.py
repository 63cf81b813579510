"""Path utilities for any file system Spark is configured to use, such as HDFS or a shared mount."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession


def escape_path_segment(text: str) -> str:
    """Escape text as a single path segment, matching how Spark unescapes partition values."""
    return "".join(quote(char, safe="") if char.isascii() else char for char in text)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last path segment."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent folder of a path built with the ``/`` operator."""
        return Location(self.spark, self.path.rpartition("/")[0])

    def qualified(self) -> "Location":
        """Return this location with a scheme and an absolute path, so it resolves identically in every process."""
        file_system, path = self._resolve()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def sql_literal(self) -> str:
        """Return the qualified path as a SQL string literal."""
        return "'" + re.sub(r"['\\]", r"\\\g<0>", self.qualified().path) + "'"

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, prefix: str = "") -> list[str]:
        """List the entry names in this folder that start with ``prefix``, with the prefix removed."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        entry_names = (
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )
        return [
            name.removeprefix(prefix) for name in entry_names if name.startswith(prefix)
        ]

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's path, size and modification time in milliseconds."""
        file_system, path = self._resolve()
        folders = [path]
        while folders:
            for entry in file_system.listStatus(folders.pop()):
                if entry.isDirectory():
                    folders.append(entry.getPath())
                else:
                    yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()

    def make_folder(self) -> "Location":
        """Create this folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def temporary_folder(self) -> "Location":
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = (self / f"settlewatch-{uuid.uuid4().hex}").make_folder()
        file_system, path = folder._resolve()
        file_system.deleteOnExit(path)
        return folder

    def draft(self) -> "Location":
        """Return a unique staging path inside this folder that Spark's readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file. Fails if the file already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file. Fails if the file already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename a staged file or folder to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(
                f"cannot rename {self.path} to {target.path}; is another job writing there?"
            )

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
