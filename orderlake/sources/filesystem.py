"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any store Spark supports."""

import re
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._filesystem = self._locate(path).getFileSystem(hadoop_conf)
        self._location = self._filesystem.makeQualified(self._locate(path))

    def qualified_path(self) -> str:
        """Return the absolute path, including scheme and host."""
        return self._location.toString()

    def path_from_root(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._location.toUri().getPath()

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        statuses = self._filesystem.globStatus(
            self._locate(f"{escape_glob(self.path)}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield each file's name and modification time in epoch milliseconds, non-recursively."""
        utils = self._jvm.org.apache.commons.collections4.IteratorUtils
        statuses = utils.toList(
            utils.getIterator(self._filesystem.listStatus(self._location))
        )
        if statuses.isEmpty():
            return
        method_chains = (["isFile"], ["getPath", "getName"], ["getModificationTime"])
        results = (self._ask_each(statuses, methods) for methods in method_chains)
        for is_file, name, mtime_ms in zip(*results, strict=True):
            if is_file == "true":
                yield name, int(mtime_ms)

    def has(self, name: str) -> bool:
        return self._filesystem.exists(self._inside(name))

    def can_open(self, name: str) -> bool:
        """Check whether a file can currently be opened. Its name or permissions may prevent it."""
        try:
            self._filesystem.open(self._inside(name)).close()
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def make_folder(self, name: str) -> None:
        self._filesystem.mkdirs(self._inside(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        target = self._inside(new_name)
        self._filesystem.mkdirs(target.getParent())
        if self.has(new_name) or not self._filesystem.rename(
            self._inside(name), target
        ):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}.")

    def _ask_each(self, entries, methods: list[str]) -> list[str]:
        """Invoke a method chain on each entry of a Java list and return the results as strings.

        Results must not contain a slash, which is used as the delimiter. The loop runs in the JVM
        because a Py4J round trip takes far longer than listing a file.
        """
        commons = self._jvm.org.apache.commons
        for method in methods:
            invoker = (
                commons.collections4.functors.InvokerTransformer.invokerTransformer(
                    method
                )
            )
            entries = commons.collections4.CollectionUtils.collect(entries, invoker)
        return commons.lang3.StringUtils.join(entries, "/").split("/")

    def _inside(self, name: str):
        return self._locate(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/orderlake-{uuid.uuid4().hex}")
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
