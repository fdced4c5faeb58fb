"""Opening files in tasks and planning processes by the paths that Spark uses."""

from __future__ import annotations


def file_system(path: str):
    """``(file system, path within it)`` for a plain path, ``file:`` in any form, or a store's URI."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path
