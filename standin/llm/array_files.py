"""Flat binary arrays in shared storage, written and read by tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from standin.sources.task_files import resolve


@contextmanager
def array_writer(uri: str) -> Iterator[pa.NativeFile]:
    """A stream whose content appears under ``uri`` only once it is complete, so a task can run twice."""
    store, path = resolve(uri)
    store.create_dir(path.rpartition("/")[0])
    unfinished = f"{path}.{uuid4().hex}.unfinished"
    with store.open_output_stream(unfinished) as stream:
        yield stream
    store.move(unfinished, path)


def write_array(uri: str, values: np.ndarray) -> None:
    with array_writer(uri) as stream:
        stream.write(values.tobytes())


def open_array(uri: str, dtype: str) -> np.ndarray:
    """The file's values: memory-mapped on a mounted file system, and fetched whole from any other store."""
    with open_file(uri) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def open_file(uri: str) -> pa.NativeFile:
    """The file for random access, memory-mapped if it is on a mounted file system."""
    store, path = resolve(uri)
    return (
        pa.memory_map(path)
        if isinstance(store, fs.LocalFileSystem)
        else store.open_input_file(path)
    )


def read_slice(source: pa.NativeFile, dtype: str, first: int, count: int) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    source.seek(first * width)
    return np.frombuffer(source.read_buffer(count * width), dtype, count)
