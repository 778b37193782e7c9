"""Flat binary files in the shared folder: tasks write them, tasks on any machine map them."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import BinaryIO

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from emberflow.session import scratch_path


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, as a path with its scheme, for one run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, name))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return path.getFileSystem(conf).makeQualified(path).toString()


def _local(path: str) -> str | None:
    """The path in the machine's own file tree, or None for remote storage."""
    if path.startswith("file:"):
        return "/" + path[5:].lstrip("/")
    return None if "://" in path else path


@contextmanager
def array_files(folder: str, *kinds: str) -> Iterator[tuple[str, dict[str, BinaryIO]]]:
    """Open one flat file for each kind of array under a new common name, to append to.

    A retried task writes under another name, so readers only see files that a finished task
    has reported.
    """
    name = uuid.uuid4().hex
    local = _local(folder)
    if local:
        os.makedirs(local, exist_ok=True)
        opened = partial(open, mode="wb")
    else:
        store, local = fs.FileSystem.from_uri(folder)
        store.create_dir(local, recursive=True)
        opened = store.open_output_stream
    with ExitStack() as stack:
        yield name, {kind: stack.enter_context(opened(f"{local}/{name}.{kind}")) for kind in kinds}


def write_arrays(folder: str, **arrays: np.ndarray) -> str:
    """Write each array as a flat file under a new common name; return that name."""
    with array_files(folder, *arrays) as (name, files):
        for kind, values in arrays.items():
            files[kind].write(np.ascontiguousarray(values).data)
    return name


def map_array(folder: str, name: str, kind: str, dtype: str) -> np.ndarray:
    """Memory-map one flat file. A file in remote storage is copied to this machine first; the
    copy has no name in any folder, so it goes when the mapping does."""
    local = _local(folder)
    if local:
        path = f"{local}/{name}.{kind}"
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{name}.{kind}") as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 22):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r") if copy.tell() else np.zeros(0, dtype)
