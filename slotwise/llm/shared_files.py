"""Binary files that tasks write into and read from a folder every machine reaches."""

from __future__ import annotations

import uuid

from pyarrow import fs


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI (``file:``, ``hdfs:``, ``s3:``, ``s3a:`` ...)."""
    if folder.startswith("s3a://"):  # Spark's name for the same scheme
        folder = "s3://" + folder.removeprefix("s3a://")
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def new_name(prefix: str, part: int, suffix: str) -> str:
    """A name no other attempt of the same task uses, so that retries never touch each other's files."""
    return f"{prefix}-{part:06d}-{uuid.uuid4().hex[:12]}{suffix}"
