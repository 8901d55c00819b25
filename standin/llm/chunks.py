"""Apply vectorised functions to a DataFrame in chunks small enough to fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from standin.llm.spans import counts_to_offsets
from standin.shipping import ship_package

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024

Columns = Mapping[str, Any]


def chunks(
    batches: Iterable[pa.RecordBatch], text: str = "text", max_rows: int = CHUNK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield rows in order, in chunks of about ``CHUNK_BYTES`` of text. An oversized text gets its own chunk."""
    for batch in batches:
        offsets = counts_to_offsets(
            pc.binary_length(batch[text]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    text: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk. It must return a mapping from output column names to arrays or lists."""
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, text):
            yield pa.RecordBatch.from_pydict(dict(func(chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def map_text_column(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str, text: str = "text"
) -> DataFrame:
    """Replace the ``text`` column with the columns ``func`` computes from it, one output row per input row."""
    passthrough_schema = df.drop(text).schema

    def process_chunk(chunk: pa.RecordBatch) -> Columns:
        return {name: chunk[name] for name in passthrough_schema.names} | dict(
            func(chunk[text])
        )

    return map_chunks(
        df,
        process_chunk,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
        text,
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
