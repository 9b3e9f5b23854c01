"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SINGLE_WRITER = "spark.quayside.singleWriter"

# File systems where rename is atomic and fails if the destination exists.
_EXCLUSIVE_RENAME_SCHEMES = (
    "abfs",
    "abfss",
    "hdfs",
    "o3fs",
    "ofs",
    "swebhdfs",
    "viewfs",
    "webhdfs",
)


class Storage:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._path_type(str(root))
        self._files = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._files.makeQualified(root_path).toString()

    def url(self, path: str) -> str:
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or ``[]`` if it is missing."""
        if not self.exists(folder) or not (
            entries := self._files.listStatus(self._path(folder))
        ):
            return []
        # Fetch all paths as one string: a Py4J call per entry would cost more than the listing.
        jvm = self._spark._jvm
        parent = entries[0].getPath().getParent().toString()
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = (path.rpartition("/")[2] for path in listing[1:-1].split(f",{parent}"))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a file if it does not exist. Only one concurrent writer gets True."""
        target_path = self._path(path)
        temp_path = self._path_type(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            return self._claim(temp_path, target_path)
        finally:
            self._files.delete(temp_path, False)

    def new_folder(self, parent: str, name: str) -> OwnedFolder:
        """Return a handle to a new folder owned by this run. Raise if the path already exists."""
        path = f"{parent}/{name}"
        if self.exists(path):
            raise FileExistsError(self.url(path))
        return OwnedFolder(self, path)

    def _claim(self, temp_path, target_path) -> bool:
        scheme = self.root.partition(":")[0]
        if (
            scheme in _EXCLUSIVE_RENAME_SCHEMES
            or self._spark.conf.get(SINGLE_WRITER, "false") == "true"
        ):
            return not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            )
        if scheme != "file":
            raise OSError(
                f"On {scheme}, two jobs could take the same name and lose a commit. If only one"
                f" job writes at a time, set {SINGLE_WRITER} to true."
            )
        try:
            # Use a hard link, because a local rename would overwrite an existing file.
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        except FileExistsError:
            return False
        return True

    def _path(self, path: str):
        return self._path_type(self.url(path))


class OwnedFolder:
    """A folder created by the current run. Deletes are restricted to these folders."""

    def __init__(self, storage: Storage, path: str):
        self._storage = storage
        self.path = path
        self.name = path.rpartition("/")[2]

    def delete(self, child: str = "") -> None:
        """Recursively delete the folder, or one of its direct subfolders."""
        if child and child not in self._storage.names(self.path):
            return
        self._storage._files.delete(self._storage._path(f"{self.path}/{child}"), True)
