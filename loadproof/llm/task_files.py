"""Reading and writing shared files from inside a task, through Arrow's file systems. Locations are full URIs."""

import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs


def write_file(uri: str, parts: Iterable[bytes | pa.Buffer]) -> None:
    """Write a file that appears only once it is whole, so that a task may be lost or run twice."""
    file_system, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(draft, buffer_size=1 << 20) as stream:
        for part in parts:
            stream.write(part)
    file_system.move(draft, path)


def open_file(uri: str) -> pa.NativeFile:
    """A stream of the file's content, decompressed if the name ends as a compressed file's does."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_stream(path)


def map_file(uri: str) -> pa.NativeFile:
    """The file mapped into memory. One in a store that is not mounted is opened for ordinary reads."""
    file_system, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path. It knows Hadoop's s3a scheme as s3."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
