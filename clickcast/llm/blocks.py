"""Arrow blocks of bounded text size, for the operators that work in NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8_000_000


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Re-cut Arrow batches into blocks of about ``limit`` bytes of ``column``.

    A single text longer than the limit is a block of its own."""
    held: list[pa.RecordBatch] = []
    size = 0

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        length = pc.fill_null(pc.binary_length(batch.column(at)), 0)
        ends = np.cumsum(length.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = int(np.searchsorted(ends, before + max(limit - size, 1), side="right"))
            stop = min(max(stop, start + (not held)), batch.num_rows)
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - before
            if stop < batch.num_rows or size >= limit:
                yield joined()
                held, size = [], 0
            start = stop
    if held:
        yield joined()


def map_blocks(df: DataFrame, text: str, work: Callable[[pa.RecordBatch], list[pa.Array]],
               added: str, limit: int = BLOCK_BYTES) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL string) that ``work`` returns
    for each block, in place of the columns of ``df`` with the same names."""
    new = df.sparkSession.createDataFrame([], added).schema
    kept = [f for f in df.schema.fields if f.name not in new.fieldNames()]
    names = [f.name for f in kept]
    schema = type(df.schema)(kept + new.fields)
    labels = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, limit):
            own = [block.column(block.schema.get_field_index(n)) for n in names]
            yield pa.RecordBatch.from_arrays(own + list(work(block)), names=labels)

    return df.mapInArrow(run, schema)


def column(block: pa.RecordBatch, name: str) -> pa.Array:
    return block.column(block.schema.get_field_index(name))


def remainder(doc_id: str, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id written in decimal, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts
