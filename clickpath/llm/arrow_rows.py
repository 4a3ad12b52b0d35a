"""Rows in and out of Arrow batches, for functions that read a sorted partition as a stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH = 20_000


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows of the batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = BATCH) -> Iterator[pa.RecordBatch]:
    """The rows in batches of at most ``size``."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*held, strict=True), schema, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held.clear()
    if held:
        yield batch()
