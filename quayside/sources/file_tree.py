"""Executor-side access to files under a root folder, with support for arbitrary partner-supplied file names.

A name that a file system does not support, such as '..' or one of 256 bytes, is stored under a hash-based alias.
The manifest entry ``<root>/_names/<alias>`` holds the original name. Callers always refer to files by original name.
"""

import hashlib
import os
import posixpath
import re
import sys
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

_MAX_NAME_BYTES = 255
_MANIFEST = "_names"


@dataclass(frozen=True)
class FileTree:
    """A directory tree on an Arrow file system. All paths are relative to ``root``."""

    file_system: arrow_fs.FileSystem
    root: str

    def open(self, path: str) -> pa.NativeFile:
        return self.file_system.open_input_file(self._locate(path))

    def make_room(self, path: str) -> str:
        """Create the parent folders and manifest entries for ``path``, and return the storage path to write to."""
        for name in path.split("/"):
            if _to_storage_name(name) != name:
                self.file_system.create_dir(f"{self.root}/{_MANIFEST}")
                with self.file_system.open_output_stream(
                    f"{self.root}/{_MANIFEST}/{_to_storage_name(name)}"
                ) as entry:
                    entry.write(name.encode())
        storage_path = self._with_stand_ins(path)
        self.file_system.create_dir(posixpath.dirname(storage_path))
        return storage_path

    def files_in(self, folder: str) -> Iterator[tuple[str, int, int]]:
        """Yield the name, modification time in nanoseconds and size of each file, or nothing if the folder is missing.

        Locally mounted file systems are listed lazily. For all others, Arrow can only fetch the full listing at once.
        """
        storage_path = self._locate(folder)
        if (
            self.file_system.get_file_info(storage_path).type
            != arrow_fs.FileType.Directory
        ):
            return
        if isinstance(self.file_system, arrow_fs.LocalFileSystem):
            with os.scandir(storage_path) as entries:
                for entry in entries:
                    with suppress(FileNotFoundError):
                        if entry.is_file():
                            yield self._true_name(
                                entry.name
                            ), entry.stat().st_mtime_ns, entry.stat().st_size
        else:
            for entry in self.file_system.get_file_info(
                arrow_fs.FileSelector(storage_path)
            ):
                if entry.is_file:
                    yield self._true_name(entry.base_name), entry.mtime_ns, entry.size

    def _with_stand_ins(self, path: str) -> str:
        return "/".join([self.root, *map(_to_storage_name, path.split("/"))])

    def _locate(self, path: str) -> str:
        """Resolve the storage path. Object stores allow long names, so an alias is used there only if it exists."""
        literal = f"{self.root}/{path}"
        aliased = self._with_stand_ins(path)
        if (
            literal == aliased
            or isinstance(self.file_system, arrow_fs.LocalFileSystem)
            or ".." in path.split("/")
        ):
            return aliased
        return (
            literal
            if self.file_system.get_file_info(aliased).type
            == arrow_fs.FileType.NotFound
            else aliased
        )

    def _true_name(self, name: str) -> str:
        manifest_path = f"{self.root}/{_MANIFEST}/{name}"
        if not (
            re.fullmatch("~[0-9a-f]{64}", name)
            and self.file_system.get_file_info(manifest_path).is_file
        ):
            return name
        with self.file_system.open_input_file(manifest_path) as file:
            return file.read().decode()


def _to_storage_name(name: str) -> str:
    if name in ("", ".", "..") or "\0" in name or len(name.encode()) > _MAX_NAME_BYTES:
        return f"~{hashlib.sha256(name.encode()).hexdigest()}"
    return name


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
