"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed with the session's Hadoop configuration. Files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or subfolder exists. Defaults to the folder itself."""
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's entries in sorted order, excluding hidden ones that Spark ignores."""
        if not self.exists(subfolder):
            return []
        statuses = self._files.listStatus(self._child(subfolder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        with closing(self._files.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder. The destination must not already exist."""
        target = self._child(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"could not move {self.path}/{name} to {new_name}")
