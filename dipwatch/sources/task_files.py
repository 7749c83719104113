"""Read and write files by name directly from Spark tasks.

Spark's writers generate their own file names, and Python workers have no Hadoop client. A folder's Hadoop URI and
configuration are therefore resolved once, on the driver, to an equivalent PyArrow file system.
"""

import io
import os
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, BinaryIO, Self

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from dipwatch.errors import UnsupportedLocationError
from dipwatch.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20

# File names that Spark's readers ignore.
_IGNORED_FILE_PATTERN = re.compile(r"\A[._]|\._COPYING_\Z")

ConfLookup = Callable[[str], str | None]


@dataclass(frozen=True)
class FolderConnection:
    """A task's file system connection to a folder."""

    file_system: fs.FileSystem
    path: str
    is_object_store: bool = False

    def entries(self, subfolder: str = "") -> Iterator[tuple[str, int | None]]:
        """List the name and size of each entry Spark would read here or in ``subfolder``. Folders have size None."""
        path = f"{self.path}/{subfolder}"
        if isinstance(self.file_system, fs.LocalFileSystem):
            # PyArrow would load the entire listing into memory.
            dir_entries = (
                entry for entry in os.scandir(path) if entry.is_file() or entry.is_dir()
            )
            listing = (
                (entry.name, entry.stat().st_size if entry.is_file() else None)
                for entry in dir_entries
            )
        else:
            listing = (
                (info.base_name, info.size)
                for info in self.file_system.get_file_info(fs.FileSelector(path))
            )
        return (
            (name, size)
            for name, size in listing
            if size != 0 and not _IGNORED_FILE_PATTERN.search(name)
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for reading. Raises if it does not exist."""
        return self.file_system.open_input_file(f"{self.path}/{name}")

    def read(self, name: str) -> bytes:
        """Read a small file fully into memory."""
        with self.open(name) as file:
            return file.read()

    def open_if_present(self, name: str) -> BinaryIO:
        """Open a file for random-access reads, returning an empty stream if it does not exist."""
        try:
            return io.BufferedReader(
                self.file_system.open_input_file(f"{self.path}/{name}"), BUFFER_BYTES
            )
        except FileNotFoundError:
            return io.BytesIO()

    @contextmanager
    def publish(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to ``name`` on success.

        This ensures that a failed or duplicate task attempt never exposes a partial file to readers.
        """
        parent = f"{self.path}/{name}".rpartition("/")[0]
        if not self.is_object_store:
            self.file_system.create_dir(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        stream = self.file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        )
        try:
            with stream:
                yield stream
        except BaseException:
            self.file_system.delete_file(temp_path)
            raise
        self.file_system.move(temp_path, f"{self.path}/{name}")


@dataclass(frozen=True)
class FolderSpec:
    """A folder's connection details: the PyArrow file system class (``kind``), its ``options``, and the ``path``."""

    kind: str
    path: str
    # Options may contain credentials, which must not appear in logs.
    options: dict[str, Any] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, kind: str, path: str, **options: Any) -> Self:
        """Create a spec, dropping options that are None or empty."""
        return cls(
            kind,
            path.rstrip("/"),
            {name: value for name, value in options.items() if value not in (None, "")},
        )

    def connect(self) -> FolderConnection:
        """Open a connection. Call this once per task and reuse it across files."""
        is_object_store = self.kind not in ("LocalFileSystem", "HadoopFileSystem")
        return FolderConnection(
            getattr(fs, self.kind)(**self.options), self.path, is_object_store
        )


def get_folder_spec(spark: SparkSession, path: str) -> FolderSpec:
    """Resolve ``path`` as Spark would and return its spec. Fails fast if tasks do not support the location."""
    has_host = "://" in path and ":///" not in path
    return resolve_uri(
        path if has_host else files.qualify_path(spark, path),
        files.get_hadoop_conf_lookup(spark),
    )


def reachable_folder(spark: SparkSession, path: str) -> FolderSpec | None:
    """Return the spec for ``path``, or None if PyArrow has no working client for its file system."""
    try:
        folder_spec = get_folder_spec(spark, path)
        folder_spec.connect().file_system.get_file_info(folder_spec.path)
    except (UnsupportedLocationError, OSError):
        return None
    return folder_spec


def resolve_uri(uri: str, settings: ConfLookup) -> FolderSpec:
    """Resolve an absolute Hadoop URI to a spec. Hadoop does not percent-encode paths, so they are taken literally."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    )
    if scheme.lower() not in _SCHEME_RESOLVERS:
        raise UnsupportedLocationError(
            f"Tasks cannot open files in {uri}. Use one of: {', '.join(_SCHEME_RESOLVERS)}."
        )
    folder_spec = _SCHEME_RESOLVERS[scheme.lower()](
        scheme.lower(), authority, path, settings
    )
    try:
        getattr(fs, folder_spec.kind)
    except ImportError as error:
        raise UnsupportedLocationError(
            f"Tasks cannot open files in {uri}: {error}"
        ) from error
    return folder_spec


def _resolve_local(
    scheme: str, host: str, path: str, settings: ConfLookup
) -> FolderSpec:
    return FolderSpec.of("LocalFileSystem", f"/{path}")


def _resolve_hdfs(
    scheme: str, authority: str, path: str, settings: ConfLookup
) -> FolderSpec:
    host, _, port = authority.partition(":")
    # Port 0 defers nameservice and mount table resolution to the cluster's Hadoop configuration.
    return FolderSpec.of(
        "HadoopFileSystem", f"/{path}", host=f"{scheme}://{host}", port=int(port or 0)
    )


def _resolve_s3(
    scheme: str, bucket: str, path: str, settings: ConfLookup
) -> FolderSpec:
    def get_setting(name: str) -> str:
        return (
            settings(f"fs.s3a.bucket.{bucket}.{name}")
            or settings(f"fs.s3a.{name}")
            or ""
        )

    protocol, _, endpoint = get_setting("endpoint").rpartition("://")
    ssl_disabled = get_setting("connection.ssl.enabled").lower() == "false"
    use_virtual_addressing = (
        bool(endpoint) and get_setting("path.style.access").lower() != "true"
    )
    return FolderSpec.of(
        "S3FileSystem",
        f"{bucket}/{path}",
        region=get_setting("endpoint.region"),
        endpoint_override=endpoint,
        scheme=protocol or ("http" if ssl_disabled else None),
        force_virtual_addressing=use_virtual_addressing or None,
        access_key=get_setting("access.key"),
        secret_key=get_setting("secret.key"),
        session_token=get_setting("session.token"),
        role_arn=None if get_setting("access.key") else get_setting("assumed.role.arn"),
    )


def _resolve_gcs(
    scheme: str, bucket: str, path: str, settings: ConfLookup
) -> FolderSpec:
    return FolderSpec.of(
        "GcsFileSystem", f"{bucket}/{path}", project_id=settings("fs.gs.project.id")
    )


def _resolve_azure(
    scheme: str, authority: str, path: str, settings: ConfLookup
) -> FolderSpec:
    container, _, host = authority.partition("@")
    if not host:
        raise UnsupportedLocationError(
            f"An address in {scheme} needs the form {scheme}://container@account.host/path."
        )
    account_key = settings(f"fs.azure.account.key.{host}")
    return FolderSpec.of(
        "AzureFileSystem",
        f"{container}/{path}",
        account_name=host.split(".")[0],
        account_key=account_key,
    )


_SCHEME_RESOLVERS = {
    "file": _resolve_local,
    **dict.fromkeys(("hdfs", "viewfs"), _resolve_hdfs),
    **dict.fromkeys(("s3", "s3a", "s3n"), _resolve_s3),
    "gs": _resolve_gcs,
    **dict.fromkeys(("abfs", "abfss", "wasb", "wasbs"), _resolve_azure),
}
