"""Directory operations on any Hadoop-compatible file system available to Spark."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


class Folder:
    """A handle to a directory that may not exist yet. Deletion is only supported by `OwnFolder`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority, for non-Spark readers."""
        return self._files.makeQualified(self._locate()).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def is_committed(self, name: str = "") -> bool:
        """Return whether this directory, or its subdirectory `name`, has the commit marker of a completed write."""
        return self.exists(f"{name}/{COMMIT_MARKER}")

    def create(self) -> "Folder":
        self._files.mkdirs(self._locate())
        return self

    def create_own(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory owned by this run."""
        return OwnFolder(self, f"{prefix}-{uuid.uuid4().hex[:12]}")

    def names(self) -> list[str]:
        """Return sorted entry names, excluding the hidden entries (`_` or `.` prefix) that Spark also ignores."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def partition_values(self, column: str) -> list[str]:
        """List the values of the `column=value` partition directories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time. Raise `OSError` if the update is ignored, as it is on object stores."""
        self._files.setTimes(self._locate(name), epoch_millis, -1)
        if (
            self._files.getFileStatus(self._locate(name)).getModificationTime()
            != epoch_millis
        ):
            raise OSError(
                f"The file system of {self.path} does not let file times be set."
            )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. New files are staged under a hidden name and renamed to prevent partial reads."""
        write_name = name if self.exists(name) else f"_{name}"
        stream = self._files.create(self._locate(write_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if write_name != name:
            self.move(write_name, name)

    def write_json(self, name: str, content: Mapping) -> None:
        self.write_text(name, json.dumps(content, indent=2, default=str) + "\n")

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnFolder(Folder):
    """A directory created and owned by this run. The library only deletes files from such directories."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self, name: str = "") -> None:
        """Recursively delete the entry `name`, or the whole directory if `name` is empty."""
        if "/" in name or name == "..":
            raise ValueError(f"{name!r} is not an entry of {self.path}.")
        self._files.delete(self._locate(name), True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._locate())
