"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

Each shard ``NNNNNN`` stores a contiguous range of documents in three little-endian files:

- ``NNNNNN.tokens``: token ids as uint16 if the vocabulary fits, otherwise uint32;
- ``NNNNNN.offsets``: uint64 token offsets for the start of each document, plus a final end offset;
- ``NNNNNN.doc_ids``: document ids as int64, with the minimum int64 value as the null sentinel.

The ``shards`` Parquet table stores each shard's ``base``, the total token count of all preceding shards.
``format.json`` is written last as a commit marker, so a directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.llm.array_files import array_writer, open_array, open_file, read_slice
from standin.llm.chunks import CHUNK_BYTES, chunks
from standin.llm.pieces import SharedTokenizer
from standin.llm.spans import TextBuffer
from standin.operators.ranking import with_prefix_sum
from standin.shipping import ship_package
from standin.sources.files import Location
from standin.sources.scratch import materialize_steps

NULL_ID = np.iinfo(np.int64).min

_SHARD_SIZES_SCHEMA = "shard long, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each document in full, append ``end_id`` and write the tokens in ascending ``doc_id`` order.

    Null text is treated as empty and produces only ``end_id``. Every row is written: null ids sort
    last, and duplicate ids are ordered by text hash. Each non-empty shuffle partition becomes one
    shard. ``output_dir`` must be new or empty. Other columns are ignored regardless of name, and
    empty input produces a committed directory with no shards.
    """
    spark = docs.sparkSession
    output_path = Location(spark, output_dir)
    if output_path.names():
        raise FileExistsError(f"{output_dir} is not empty")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("the end id must fit an unsigned 32-bit integer")
    ship_package(spark)
    tokenizer = SharedTokenizer.read(spark, tokenizer_path)
    dtype = (
        "<u2" if max(tokenizer.vocabulary().largest_id(), end_id) < 1 << 16 else "<u4"
    )
    uri = output_path.uri()

    # Identical rows can be written in any order, so break ties by input partition id to spread them across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text").withColumns(
        tiebreakers
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_stats = sorted_docs.mapInArrow(
        lambda batches: _write_shard(batches, uri, tokenizer, dtype, end_id),
        _SHARD_SIZES_SCHEMA,
    )
    shard_sizes = materialize_steps(spark, lambda: write_stats, "shard-sizes")
    with_prefix_sum(shard_sizes, "base", F.col("n_tokens"), ["shard"]).write.parquet(
        f"{output_dir}/shards"
    )
    Location(spark, f"{output_dir}/format.json").write_json(
        {"dtype": dtype, "end_id": end_id}
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the document's global token offset, and ``ids`` contains its token ids packed as
    little-endian uint32.
    """
    dtype = Location(spark, f"{input_dir}/format.json").read_json().get("dtype")
    if dtype is None:
        raise FileNotFoundError(f"{input_dir} holds no finished token files")
    ship_package(spark)
    uri = Location(spark, input_dir).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                _shard_path(uri, shard["shard"]), dtype, shard["base"]
            )

    shards = spark.read.schema(f"{_SHARD_SIZES_SCHEMA}, base long").parquet(
        f"{input_dir}/shards"
    )
    repartitioned = shards.repartition(
        spark.sparkContext.defaultParallelism * 2, "shard"
    )
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _shard_path(uri: str, shard_id: int) -> str:
    return f"{uri}/{shard_id:06d}"


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    tokenizer: SharedTokenizer,
    dtype: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    chunk_iter = chunks(batches)
    if (first_chunk := next(chunk_iter, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    path_prefix = _shard_path(uri, shard_id)
    n_docs = n_tokens = 0
    with (
        array_writer(f"{path_prefix}.tokens") as tokens_file,
        array_writer(f"{path_prefix}.offsets") as offsets_file,
        array_writer(f"{path_prefix}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8").tobytes())
        for chunk in chain([first_chunk], chunk_iter):
            bounds, token_ids = tokenizer.encoder().encode(TextBuffer(chunk["text"]))
            end_offsets = n_tokens + bounds[1:] + np.arange(1, len(bounds))
            tokens_file.write(
                np.insert(token_ids.astype(dtype), bounds[1:], end_id).tobytes()
            )
            offsets_file.write(end_offsets.astype("<u8").tobytes())
            doc_ids_file.write(
                chunk["doc_id"].fill_null(NULL_ID).to_numpy().astype("<i8").tobytes()
            )
            n_docs, n_tokens = n_docs + len(chunk), int(end_offsets[-1])
    yield pa.record_batch(
        {"shard": [shard_id], "n_docs": [n_docs], "n_tokens": [n_tokens]}
    )


def _read_shard(
    path_prefix: str, dtype: str, base_offset: int
) -> Iterator[pa.RecordBatch]:
    offsets = open_array(f"{path_prefix}.offsets", "<i8")
    doc_ids = open_array(f"{path_prefix}.doc_ids", "<i8")
    with open_file(f"{path_prefix}.tokens") as tokens_file:
        start = 0
        while start < len(doc_ids):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right") - 1,
            )
            bounds = offsets[start : end + 1]
            token_ids = read_slice(
                tokens_file, dtype, int(bounds[0]), int(bounds[-1] - bounds[0])
            ).astype("<u4")
            byte_offsets = pa.array(
                token_ids.itemsize * (bounds - bounds[0]), pa.int32()
            ).buffers()[1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[start:end], mask=doc_ids[start:end] == NULL_ID
                    ),
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        end - start,
                        [None, byte_offsets, pa.py_buffer(token_ids)],
                    ),
                }
            )
            start = end
