"""Number arrays in the shared folder: written once by tasks, memory-mapped by others."""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri if ":" in uri else f"file://{uri}"))


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its final name at once: a repeated task replaces it with equal content."""
    store, root = _locate(folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values))
    store.move(part, f"{root}/{name}")


def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """The array as a read-only memory map; one that is not on a mounted disk is copied to a nameless local file first."""
    store, root = _locate(folder)
    path = f"{root}/{name}"
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    local = tempfile.TemporaryFile()
    with store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            local.write(block)
    local.flush()
    return np.memmap(local, dtype, "r")


def pack(*columns: np.ndarray) -> bytes:
    """Columns of unsigned integers as bytes, byte by byte of equal weight, so that
    small numbers leave runs of zeros for the shuffle's compression."""
    wide = np.ascontiguousarray(np.stack(columns), "<u8")
    return wide.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The columns that ``pack`` was given, as rows of one array."""
    planes = np.frombuffer(data, np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u8")[:, :, 0]
