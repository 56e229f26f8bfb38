"""Path and marker file utilities for Spark output storage. No data files are read or written."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Output subfolder that holds partial output from interrupted runs, hidden from readers.
UNFINISHED = "_unfinished"
STAGING = "_staging-"

_HIDDEN_NAME_REGEX = r"/\.|/_[^/=]*(/|\Z)|\._COPYING_\Z"


def join(folder: str, *segments: str) -> str:
    """Join path `segments` onto `folder`."""
    return "/".join([folder.rstrip("/"), *segments])


def get_sibling_path(path: str, suffix: str) -> str:
    """Return the sibling path formed by appending `suffix` to the last segment of `path`."""
    uri_path = re.sub(r"\A[^:/]+://[^/]*", "", path).rstrip("/")
    if uri_path.rpartition("/")[2] in ("", ".", ".."):
        raise ValueError(f"There is no room beside {path}; name a folder inside it")
    return path.rstrip("/") + suffix


def literal(path: str, keep: str = "") -> str:
    """Escape glob characters in `path` for Spark readers, except those in `keep`."""
    glob_chars = set(r"\*?[]{}") - set(keep)
    return "".join("\\" + char if char in glob_chars else char for char in path)


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def get_hadoop_config(spark: SparkSession, key_regex: str) -> dict[str, str]:
    """Return the session's Hadoop config entries whose keys match `key_regex`."""
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getValByRegex(key_regex)
    )


def _alias_s3_to_s3a(spark: SparkSession) -> None:
    """Map `s3`, which Hadoop lacks, to `s3a` unless the cluster provides its own implementation."""
    implementations = get_hadoop_config(
        spark, r"^fs\.(AbstractFileSystem\.)?s3a?\.impl$"
    )
    for key in ("fs.s3a.impl", "fs.AbstractFileSystem.s3a.impl"):
        if key in implementations and key.replace("s3a", "s3") not in implementations:
            spark.conf.set(key.replace("s3a", "s3"), implementations[key])


class Store:
    """Wrapper around the Hadoop file system for the scheme of `uri`."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        if uri.startswith("s3:"):
            _alias_s3_to_s3a(spark)
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_config = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(uri).getFileSystem(hadoop_config)

    def uri(self, path: str) -> str:
        """Return `path` as a fully qualified URI, including scheme and authority."""
        qualified = self._files.makeQualified(self._path(path)).toUri()
        return f"{qualified.getScheme()}://{qualified.getAuthority() or ''}{qualified.getPath()}"

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in `folder` that match a Hadoop glob."""
        return sorted(
            entry.getPath().getName() for entry in self._glob(folder, pattern)
        )

    def count(self, folder: str, pattern: str = "*") -> int:
        """Count the entries in `folder` that match a Hadoop glob."""
        return len(self._glob(folder, pattern))

    def empty_or_hidden_files(self, path: str) -> Iterator[tuple[str, int, int]]:
        """Yield the URI, size and modification time (epoch milliseconds) of each file at or under
        `path` that Spark scans skip."""
        statuses = self._files.listFiles(self._path(path), True)
        prefix_length = len(self.uri(path))
        while statuses.hasNext():
            status = statuses.next()
            uri = self.uri(status.getPath().toString())
            size = status.getLen()
            if size == 0 or re.search(
                _HIDDEN_NAME_REGEX, uri[min(prefix_length, uri.rindex("/")) :]
            ):
                yield uri, size, status.getModificationTime()

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def mark(self, path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path(path), False).close()

    def write_note(self, path: str, text: str) -> None:
        """Write a small text file via a temporary path, so readers never see partial content."""
        stream = self._files.create(self._path(f"{path}.draft"), False)
        stream.write(bytearray(text.encode()))
        stream.close()
        self.move(f"{path}.draft", path)

    def read_note(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._files.mkdirs(self._files.makeQualified(destination).getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def staging_folder(self, beside: str, keep_if: str | None = None) -> Iterator[str]:
        """Create a hidden staging folder as a sibling of `beside` and delete it on exit.

        The folder is retained if the block raises after writing a file named `keep_if` to it.
        """
        parent = self._files.makeQualified(self._path(beside)).getParent().toString()
        folder = join(parent, f"{STAGING}{unique_name()}")
        skip_cleanup = False
        self.make_folder(folder)
        try:
            yield folder
        except BaseException:
            skip_cleanup = keep_if is not None and self.exists(join(folder, keep_if))
            raise
        finally:
            if not skip_cleanup:
                self._files.delete(self._path(folder), True)

    def _glob(self, folder: str, pattern: str):
        return self._files.globStatus(self._path(join(literal(folder), pattern))) or []


def require_unused(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` already contains output, ignoring hidden files left by failed runs."""
    if Store(spark, folder).count(folder, "[!_.]*"):
        raise FileExistsError(f"{folder} already holds output")


def prepare_output_folder(spark: SparkSession, folder: str) -> None:
    """Check that `folder` has no output and make it safe to write to.

    A killed run leaves completed task output under `_temporary`, which Hadoop would commit along
    with the next run's output. To prevent this, it is moved to `_unfinished` first.
    """
    require_unused(spark, folder)
    store = Store(spark, folder)
    temp_folder = join(folder, "_temporary")
    if store.exists(temp_folder):
        store.move(temp_folder, join(folder, UNFINISHED, unique_name()))
