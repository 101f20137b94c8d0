"""Flat array files in a folder that all executors share."""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid
from urllib.parse import unquote, urlparse

import numpy as np
from pyarrow import fs


def _local(uri: str) -> str | None:
    parts = urlparse(uri)
    return unquote(parts.path) if parts.scheme in ("", "file") else None


def store_array(uri: str, values: np.ndarray) -> None:
    """Write an array's bytes; a file appears whole or not at all, so a repeated task is harmless."""
    path = _local(uri)
    if path is None:
        system, name = fs.FileSystem.from_uri(uri)
        with system.open_output_stream(name) as out:
            out.write(np.ascontiguousarray(values).data)
        return
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}.{uuid.uuid4().hex}"
    values.tofile(part)
    os.replace(part, path)


def map_array(uri: str, dtype: np.dtype | type) -> np.ndarray:
    """Memory-map an array file without keeping it open, so that a task may map any number of them.

    A file on a store that cannot be mapped is fetched into an unnamed
    temporary file first, which goes away with the array.
    """
    path = _local(uri)
    if path is not None:
        source = open(path, "rb")
    else:
        source = tempfile.TemporaryFile()
        system, name = fs.FileSystem.from_uri(uri)
        with system.open_input_stream(name) as stored:
            while block := stored.read(1 << 24):
                source.write(block)
        source.flush()
    with source:
        if not os.fstat(source.fileno()).st_size:
            return np.zeros(0, dtype)
        return np.frombuffer(mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False), dtype)
