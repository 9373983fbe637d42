"""Directory and small-file operations on any file system configured for Spark."""

from __future__ import annotations

import os
import random
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems where rename is atomic and fails if the target exists.
EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs")

# How long to retry while another writer holds a claim on the same path.
CLAIM_TIMEOUT_SECONDS = 60


class FileClaimConflictError(OSError):
    """Timed out waiting for another writer to create the file or release its claim."""


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at `root`, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)
        self.scheme = self._system.getUri().getScheme()
        # Bypass the local checksum layer, which cannot open file names containing a colon.
        self._source = (
            self._system.getRawFileSystem() if self.scheme == "file" else self._system
        )
        self._scratch_folders: list[str] = []

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return a qualified `path` as an encoded URI, matching `_metadata.file_path`."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_scratch_folder(self, parent: str) -> str:
        """Create a uniquely named scratch directory that is deleted on application exit."""
        path = f"{parent}/tidelake-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))
        self._scratch_folders.append(f"{self.qualified(path)}/")
        return path

    def is_own(self, path: str) -> bool:
        """Return whether `path` is at or under a scratch directory created by this instance."""
        return f"{self.qualified(path)}/".startswith(tuple(self._scratch_folders))

    def remove_own(self, path: str) -> None:
        """Delete a file in one of this instance's scratch directories. Reject any other path."""
        if not self.is_own(path):
            raise PermissionError(f"{path} was not made by this application")
        self._system.delete(self._path(path), False)

    def walk(self, folder: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield (path, mtime in ms, size) for all files, including hidden ones."""
        pending_dirs = [self._path(folder)] if self.exists(folder) else []
        while pending_dirs:
            for entry in self._system.listStatus(pending_dirs.pop()):
                if entry.isDirectory():
                    pending_dirs.append(entry.getPath())
                else:
                    yield entry.getPath().toString(), entry.getModificationTime(), entry.getLen()

    def copy(self, path: str, target_fs: HadoopFileSystem, target_path: str) -> None:
        """Copy a file to `target_fs`, using a hard link if both paths are on one local disk."""
        if self.scheme == target_fs.scheme == "file":
            with suppress(OSError):
                self._link(path, target_path)
                return
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy_args = (
            self._source,
            self._path(path),
            target_fs._system,
            self._path(target_path),
        )
        copy(*copy_args, False, self._system.getConf())

    def read_tail(self, path: str, size: int) -> bytes:
        """Read the last `size` bytes of a file, or the entire file if it is shorter."""
        length = self._system.getFileStatus(self._path(path)).getLen()
        stream = self._source.open(self._path(path))
        try:
            stream.seek(max(length - size, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read_tail(path, 2**31).decode()

    def write(self, path: str, content: bytes) -> None:
        """Write a new file. The path must not be used by any other writer."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a text file. Return False and change nothing if it already exists.

        At most one concurrent writer succeeds, even across applications.
        """
        if self.scheme in ("file", *EXCLUSIVE_RENAME_SCHEMES):
            commit_file = self._link if self.scheme == "file" else self.rename
            with self._pending(path, text) as temp_path, suppress(
                OSError, Py4JJavaError
            ):
                if commit_file(temp_path, path):
                    return True
        return self._create_by_claim(path, text)

    def rename(self, path: str, new_path: str) -> bool:
        return self._system.rename(self._path(path), self._path(new_path))

    def _link(self, path: str, new_path: str) -> bool:
        """Create a hard link. Unlike a local rename, it cannot overwrite another writer's file."""
        os.link(*(self._path(name).toUri().getPath() for name in (path, new_path)))
        return True

    def _create_by_claim(self, path: str, text: str) -> bool:
        """Create a file exclusively on object stores, where rename is an overwriting copy.

        Each writer creates a claim file as a lock, lists all claims, and proceeds only if there
        are no others. Given list-after-write consistency, at least the later of two writers sees
        both claims. That writer releases its claim and retries.
        """
        folder, _, name = path.rpartition("/")
        claim_prefix = f"{folder}/_claims/{name}"
        deadline = time.monotonic() + CLAIM_TIMEOUT_SECONDS
        while not self.exists(path):
            with self._pending(claim_prefix, text) as claim_path:
                if (
                    len(
                        self._system.globStatus(
                            self._path(f"{escape_glob(claim_prefix)}.*")
                        )
                    )
                    == 1
                ):
                    if self.exists(path):
                        return False
                    if not self.rename(claim_path, path):
                        raise OSError(f"could not create {path}")
                    return True
            if time.monotonic() > deadline:
                raise FileClaimConflictError(
                    f"remove {claim_prefix}.* if the job that wrote it no longer runs"
                )
            time.sleep(random.uniform(0, 0.5))
        return False

    @contextmanager
    def _pending(self, prefix: str, text: str) -> Iterator[str]:
        """Write `text` to a unique path starting with `prefix`, yield it, and delete it on exit."""
        path = f"{prefix}.{uuid.uuid4().hex}.pending"
        try:
            self.write(path, text.encode())
            yield path
        finally:
            self._system.delete(self._path(path), False)
