"""Store blocks in the shared folder so tasks can memory-map them instead of receiving them on every pass."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from pathlib import Path
from uuid import uuid4

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from standin.models.training_set import Block
from standin.sources.files import TemporaryFolder
from standin.sources.scratch import application_folder
from standin.sources.task_files import resolve

# Maximum memory-mapped blocks cached per worker. Their pages live in the OS page cache, which workers share.
MAX_MAPPED_BLOCKS = 16


class MappedBlock(Block):
    """A memory-mapped block that is pickled as the path to its files."""

    path: str

    def __reduce__(self) -> tuple:
        return _load_mapped_block, (self.path,)


@contextmanager
def mapped_copies(
    spark: SparkSession, blocks: RDD[Block], n_copies: int
) -> Iterator[RDD[Block] | None]:
    """Yield an RDD with ``n_copies`` replicas of each partition of ``blocks``, backed by one set of files.

    Yields None if the shared folder is not mounted on the local filesystem.
    """
    folder = TemporaryFolder(spark, application_folder(spark), "blocks")
    try:
        if folder.uri().startswith("file:"):
            paths = (
                blocks.glom()
                .map(partial(_write_block, resolve(folder.uri())[1]))
                .collect()
                * n_copies
            )
            yield spark.sparkContext.parallelize(paths, len(paths)).filter(bool).map(
                _load_mapped_block
            )
        else:
            yield None
    finally:
        folder.remove()


def _write_block(folder: str, blocks: list[Block]) -> str | None:
    """Write ``blocks`` as a single block and return its path, or None if there are no blocks.

    Each attempt writes to a unique path, so task retries are safe.
    """
    if not blocks:
        return None
    path = Path(folder, uuid4().hex)
    path.mkdir()
    for name, values in Block.joined(blocks)._asdict().items():
        np.save(path / name, values)
    return str(path)


@lru_cache(maxsize=MAX_MAPPED_BLOCKS)
def _load_mapped_block(path: str) -> MappedBlock:
    block = MappedBlock(
        *(
            np.asarray(np.load(f"{path}/{name}.npy", mmap_mode="r"))
            for name in Block._fields
        )
    )
    block.path = path
    return block
