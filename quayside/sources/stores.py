"""File system access for Python workers, configured from the Spark session.

Python workers cannot call Hadoop, so they use Arrow file systems. The session's Hadoop config still
applies: its `fs.s3a.*` credentials, region and endpoint, and its `viewfs` mounts are serialized
with the tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

from quayside import storage

URI_REGEX = re.compile(r"([a-z][a-z0-9+.-]*)://([^/]*)(.*)", re.DOTALL)

_S3_SCHEMES = ("s3", "s3a")
_ARROW_SCHEMES = (*_S3_SCHEMES, "file", "gs", "abfs", "abfss", "hdfs")

# Maps Hadoop `fs.s3a.` config keys to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint.region": "region",
    "endpoint": "endpoint_override",
}
_HADOOP_CONFIG_KEY_REGEX = rf"^fs\.(s3a\.(bucket\..+\.)?({'|'.join(_S3_OPTIONS)})|viewfs\.mounttable\..+\.link\./.*)$"


class ArrowStores:
    """Per-task cache of Arrow file systems, so a task connects to each store only once."""

    def __init__(self, hadoop_config: Mapping[str, str]) -> None:
        self._settings = dict(hadoop_config)
        self._opened: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    @classmethod
    def of(cls, spark: SparkSession) -> ArrowStores:
        return cls(storage.get_hadoop_config(spark, _HADOOP_CONFIG_KEY_REGEX))

    def _mounted(self, uri: str) -> tuple[str, str, str]:
        """Return a URI's scheme, authority and path after resolving any `viewfs` mounts."""
        scheme, authority, path = URI_REGEX.fullmatch(uri).groups()
        mount_point = path if scheme == "viewfs" else ""
        while mount_point:
            mount_table = f"fs.viewfs.mounttable.{authority or 'default'}"
            target = self._settings.get(f"{mount_table}.link.{mount_point}")
            if target and URI_REGEX.fullmatch(target := with_authority(target)):
                return self._mounted(
                    target.removesuffix("/") + path[len(mount_point) :]
                )
            mount_point = mount_point.rpartition("/")[0]
        return scheme, authority, path

    def _connect(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        if scheme not in _S3_SCHEMES:
            return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        options = {
            arrow_option: value
            for prefix in ("fs.s3a.", f"fs.s3a.bucket.{authority}.")
            for hadoop_key, arrow_option in _S3_OPTIONS.items()
            if (value := self._settings.get(prefix + hadoop_key))
        }
        if not {"region", "endpoint_override"} & options.keys():
            options["region"] = fs.resolve_s3_region(authority)
        return fs.S3FileSystem(**options), authority

    def reaches(self, uri: str) -> bool:
        """Return whether Arrow supports the file system of a fully qualified URI."""
        return self._mounted(uri)[0] in _ARROW_SCHEMES

    def resolve(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to its file system and path, without percent-decoding."""
        scheme, authority, path = self._mounted(uri)
        if (scheme, authority) not in self._opened:
            self._opened[scheme, authority] = self._connect(scheme, authority)
        filesystem, root_path = self._opened[scheme, authority]
        return filesystem, (root_path.rstrip("/") + path) or "/"

    def open(self, uri: str) -> BinaryIO:
        filesystem, path = self.resolve(uri)
        return filesystem.open_input_file(path)

    def look_up(self, uri: str) -> fs.FileInfo:
        filesystem, path = self.resolve(uri)
        return filesystem.get_file_info(path)

    def entries(self, folder: str) -> Iterator[fs.FileInfo]:
        """Yield a folder's direct children. Only local file systems can be listed lazily."""
        filesystem, path = self.resolve(folder)
        with suppress(NotADirectoryError, FileNotFoundError):
            if isinstance(filesystem, fs.LocalFileSystem):
                with os.scandir(path) as dir_entries:
                    yield from (
                        filesystem.get_file_info(entry.path) for entry in dir_entries
                    )
            else:
                yield from filesystem.get_file_info(fs.FileSelector(path))


def with_authority(uri: str) -> str:
    """Normalize Hadoop's `scheme:/path` to `scheme:///path`."""
    return re.sub(r"\A([^:/]+):/(?!/)", r"\1:///", uri)
