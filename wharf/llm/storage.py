"""Binary files of tasks, in any store that Arrow can open."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it; ``s3a`` and ``s3n`` mean the same store as ``s3``."""
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    uri = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A path that no other attempt of a task uses, so a repeated task can't spoil a file that counts."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def write_file(uri: str, parts: list[bytes]) -> None:
    store, path = locate(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(path) as out:
        for part in parts:
            out.write(part)
