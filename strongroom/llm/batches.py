"""Arrow batches inside a task: cut to a bounded size, seen as bytes, and extended with new columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom.llm.columns import columns_except

Compute = Callable[..., Sequence[pa.Array]]

BLOCK_SIZE = 1 << 20


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    added: str,
    start: Callable[[], Compute],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """`rows` with the columns that the DDL `added` declares, which replace any of the same names.

    Each task calls `start` once. The function that it returns gets one array per input, for a block of rows
    whose first input holds about `block_size` bytes or elements, and returns one array per added column.
    """
    fields = StructType.fromDDL(added)
    carried = columns_except(rows, fields.names)
    schema = StructType([*rows.select(carried).schema, *fields])
    types = to_arrow_schema(fields).types
    names = schema.names
    width = len(carried)

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for block in blocks(batches, width, block_size):
            compute = compute or start()
            computed = [
                values.cast(kind)
                for values, kind in zip(
                    compute(*block.columns[width:]), types, strict=True
                )
            ]
            yield pa.record_batch([*block.columns[:width], *computed], names=names)

    numbered = [
        column.alias(f"column_{number}")
        for number, column in enumerate([*carried, *inputs])
    ]
    return rows.select(numbered).mapInArrow(extend, schema)


def blocks(
    batches: Iterable[pa.RecordBatch], column: int, size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose `column` holds at most `size` bytes or elements, apart from its last row."""
    for batch in filter(len, batches):
        values = batch.column(column)
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        # Empty rows count for something too, which bounds the rows of a block.
        sizes = measure(values).fill_null(0).to_numpy().astype(np.int64) + 256
        firsts = find_run_starts(sizes_to_offsets(sizes)[:-1] // size).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)


def iter_rows(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[tuple]:
    """The rows as Python values, converted one block of `column` at a time."""
    for block in blocks(batches, column):
        yield from zip(*(values.to_pylist() for values in block.columns))


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, 5000):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which they start and the last one ends. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The index of the first element of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
