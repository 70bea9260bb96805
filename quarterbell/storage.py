"""File utilities backed by the Hadoop file system that Spark uses for a path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        fs = self._path(location).getFileSystem(self._settings)
        self._is_posix = fs.getUri().getScheme() == "file"
        self._files = fs.getRawFileSystem() if self._is_posix else fs

    def qualify(self, path: str) -> str:
        """Return the absolute form of ``path``, with its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size_and_time(self, path: str) -> tuple[int, int]:
        """Return the total bytes of a file or directory, and its modification time in epoch ms."""
        n_bytes = self._files.getContentSummary(self._path(path)).getLength()
        return (
            n_bytes,
            self._files.getFileStatus(self._path(path)).getModificationTime(),
        )

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def read_bytes(self, path: str) -> bytes:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file; fail if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory; fail if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._rename(source, target)

    def replace_file(self, source: str, target: str) -> None:
        """Atomically replace a file by renaming, so readers see either the old or new content."""
        if self.is_folder(target):
            raise IsADirectoryError(target)
        if self._is_posix:
            self._rename(source, target)
            return
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    def _rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory in ``parent``, and delete it on exit."""
        staging_dir = self.qualify(f"{parent}/.staging-{uuid.uuid4().hex}")
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._files.delete(self._path(staging_dir), True)


def open_in_task(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path, for use on executors."""
    scheme, path = location.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
