"""Helpers for blocks: compressed chunks of complete, newline-delimited lines.

Decompressing a zip member, computing a SHA-256 and writing a single file are inherently sequential.
Blocks keep that sequential step as cheap as possible. All other processing of a large file's lines,
such as splitting, sorting and deduplication, is distributed across many tasks.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

_CODEC = "lz4"
_SIZE_BYTES = 8


def compress(text: bytes) -> bytes:
    """Compress `text` into a block prefixed with its uncompressed size."""
    return len(text).to_bytes(_SIZE_BYTES) + pa.compress(text, _CODEC, asbytes=True)


def decompress(block: bytes) -> bytes:
    """Decompress a block created by `compress`."""
    return pa.decompress(
        block[_SIZE_BYTES:], int.from_bytes(block[:_SIZE_BYTES]), _CODEC, asbytes=True
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate `batches` into batches of at least BATCH_BYTES. The last one may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def flat_map_rows(
    df: DataFrame,
    input_columns: list[str],
    func: Callable[..., Iterable[list]],
    output_schema: pa.Schema,
) -> DataFrame:
    """Flat-map `func` over each row's `input_columns`, replacing them and passing the other columns through.

    `func` yields its output in batches, each a list of columns matching `output_schema`, so that a
    task never holds the entire output of one large row in memory.
    """
    indexed_schema = output_schema.append(pa.field("row", pa.int64()))

    def expand_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_index, values in enumerate(zip(*batch.select(input_columns).columns)):
            for columns in func(*[value.as_py() for value in values]):
                yield pa.record_batch(
                    [*columns, np.full(len(columns[0]), row_index)],
                    schema=indexed_schema,
                )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for output in _coalesce_batches(expand_batch(batch)):
                passthrough = batch.drop_columns(input_columns).take(output["row"])
                yield pa.record_batch(
                    [*passthrough.columns, *output.columns[:-1]],
                    [*passthrough.schema.names, *output_schema.names],
                )

    return df.mapInArrow(
        map_partition,
        StructType(
            [*df.drop(*input_columns).schema, *from_arrow_schema(output_schema)]
        ),
    )
