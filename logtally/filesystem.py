"""Hadoop FileSystem operations that Spark's readers and writers don't expose."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A path on a local file system, HDFS or an object store, depending on its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden children, or [] if the directory is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Fetch the listing as one string; a Py4J call per child would dominate the listing time.
        apache = self._spark._jvm.org.apache
        children = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
        if not children:
            return []
        listing = "," + apache.commons.lang3.ArrayUtils.toString(children)[1:-1]
        names = listing.split(f",{children[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def claim(self) -> bool:
        """Atomically create an empty file at this path. Only the first caller gets True."""
        fs, path = self._resolve()
        fs.mkdirs(path.getParent())
        if fs.getUri().getScheme() == "file":
            # Hadoop's local file creation has a check-then-act race, so use java.io.File instead.
            return fs.pathToFile(path).createNewFile()
        try:
            return fs.createNewFile(path)
        except Py4JJavaError:
            if self.exists():
                return False
            raise

    def _resolve(self):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path
