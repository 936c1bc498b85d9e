"""Marker file, rename and listing helpers for Hadoop-compatible file systems (HDFS, object store, local)."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def is_visible(name: str) -> bool:
    """Return whether Spark reads this file or folder. Names starting with an underscore or a dot are skipped."""
    return not name.startswith(("_", "."))


class HadoopFileSystem:
    """A wrapper around the file system containing `root`, using the session's Hadoop configuration.

    Deletion is restricted to folders that this instance allocated with `new_folder`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(self._conf)
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._path(pattern)))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI in the format of Spark's `_metadata.file_path` column."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def partition_values(self, folder: str, column: str) -> list[str]:
        """Return the partition values parsed from the `column=value` sub-folder names."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names(folder)
            if name.startswith(prefix)
        ]

    def parquet_schema(self, path: str) -> str | None:
        """Return the footer schema of the first data file at or under `path` as a string, or None if there is none."""
        status = self._fs.getFileStatus(self._path(path))
        if status.isDirectory():
            child_schemas = (
                self.parquet_schema(f"{path}/{name}")
                for name in self.names(path)
                if is_visible(name)
            )
            return next(filter(None, child_schemas), None)
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return (
            reader.readFooter(self._conf, status)
            .getFileMetaData()
            .getSchema()
            .toString()
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not already exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Allocate a unique folder path owned by this instance, without creating the folder."""
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def discard_if_own(self, path: str) -> None:
        """Delete a folder allocated by `new_folder`, or one of its direct children. Ignore any other path."""
        parent, _, name = path.rpartition("/")
        if path in self._own_folders or (parent in self._own_folders and name != ".."):
            self._fs.delete(self._path(path), True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique staging path that is hidden from Spark's readers, and delete it on exit."""
        folder = self.new_folder(parent, "_staging")
        try:
            yield folder
        finally:
            self.discard_if_own(folder)
