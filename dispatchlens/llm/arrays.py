"""Arrays that tasks store in the shared folder and look values up in, and the shuffle that brings their contents together."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from dispatchlens.llm.components import runs
from dispatchlens.session import new_work_dir

_U = np.uint64


class Arrays:
    """Named arrays in a folder that all workers read. They are mapped in place, or from a copy if the folder isn't a local path."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, name: str, array: np.ndarray) -> None:
        """Store an array whole or not at all; a repeated task replaces it by an equal one."""
        files, path = fs.FileSystem.from_uri(self.folder)
        part = f"{path}/.{name}-{os.getpid()}-{os.urandom(4).hex()}"
        files.create_dir(path, recursive=True)
        with files.open_output_stream(part) as out:
            out.write(np.ascontiguousarray(array).data)
        files.move(part, f"{path}/{name}")

    def read(self, name: str, kind: str) -> np.ndarray:
        """The stored array; one that no task had anything to write to is empty."""
        files, path = fs.FileSystem.from_uri(self.folder)
        path = f"{path}/{name}"
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return np.zeros(0, kind)
        if not isinstance(files, fs.LocalFileSystem):
            copy = f"{_copies()}/{name}"
            fs.copy_files(path, copy, source_filesystem=files, destination_filesystem=fs.LocalFileSystem())
            path = copy
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)


@lru_cache(1)
def _copies() -> str:
    folder = tempfile.mkdtemp(prefix="arrays-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def range_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The range of each hash, when all hashes are cut into ``parts`` equal ranges."""
    return ((hashes >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


def parcels(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its share of each column as bytes."""
    order = np.argsort(part, kind="stable")
    names, first = np.unique(part[order], return_index=True)
    ends = [*first[1:], len(part)]
    packed = [pa.array([c[order[a:b]].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), *packed], names=["part", *(f"c{i}" for i in range(len(columns)))])


def gathered(sent: DataFrame, kinds: list[str], work: Callable, schema: str) -> DataFrame:
    """Run ``work(part, *columns)`` over all parcels of each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["part"]):
            columns = [np.frombuffer(b"".join(table.column(f"c{i}").to_pylist()), kind) for i, kind in enumerate(kinds)]
            yield from work(table.column("part")[0].as_py(), *columns)

    partitions = int(sent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sent.repartition(partitions, "part").sortWithinPartitions("part").mapInArrow(run, schema)


def row(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def new_arrays(spark: SparkSession, purpose: str) -> Arrays:
    """Arrays in a new folder below the shared one."""
    folder = new_work_dir(spark, purpose)
    return Arrays(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


def by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with the positions where it does."""
    if len(parts):
        order = np.argsort(parts, kind="stable")
        names, first = np.unique(parts[order], return_index=True)
        for name, a, b in zip(names.tolist(), first, [*first[1:], len(parts)], strict=True):
            yield name, order[a:b]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def located(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are among the sorted ``known`` ones, and where those stand."""
    spot = np.searchsorted(known, keys)
    hit = np.flatnonzero(spot < len(known))
    hit = hit[known[spot[hit]] == keys[hit]]
    return hit, spot[hit]
