"""File utilities that work on any file system Spark is configured for."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def depth(self) -> int:
        """The directory's depth below the file system root."""
        return self._path(self.path).depth()

    def pattern(self, glob: str) -> str:
        """Build a glob under this directory, escaping any glob characters in the directory's own path."""
        return f"{escape_glob(self.path)}/{glob}"

    def has_match(self, glob: str) -> bool:
        return bool(self._fs.globStatus(self._path(self.pattern(glob))))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(self / name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted, non-hidden entry names in ``subfolder``, or an empty list if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(self / subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def reading(self, name: str) -> closing:
        """Open a file as a JVM input stream, for use in a ``with`` statement."""
        return closing(self._fs.open(self._path(self / name)))

    def writing(self, name: str) -> closing:
        """Open a new file as a JVM output stream, for use in a ``with`` statement."""
        return closing(self._fs.create(self._path(self / name), False))

    def read_text(self, name: str) -> str:
        with self.reading(name) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Fails if the file already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        with self.writing(temp_name) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        target = self._path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(self / name), target
        ):
            raise FileExistsError(f"could not create {self / new_name}")

    def discard(self, name: str) -> None:
        """Recursively delete a path. Use only for paths that the caller wrote earlier in this run."""
        self._fs.delete(self._path(self / name), True)

    def discard_at_exit(self, name: str) -> None:
        """Like ``discard``, but defer deletion until the application exits."""
        self._fs.deleteOnExit(self._path(self / name))


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
