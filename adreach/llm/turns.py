"""Conversations as ordered turns, read one after the other in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_turn_order(turns: DataFrame, *ties: str) -> DataFrame:
    """Bring each conversation into one task, sorted by turn, missing turns first.

    Rows of the same turn are ordered by role and then by ``ties``.
    Spark sorts on disk where memory is short, so a conversation may be longer
    than memory; its reader sees it as a stream.
    """
    keys = ["conv_id", "turn", "role", *ties]
    return turns.repartition("conv_id").sortWithinPartitions(*[F.asc_nulls_first(c) for c in keys])


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def record_batches(found: Iterable[tuple], schema: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches. ``schema`` lists columns of the types long, int and string."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = pa.schema([(name, types[kind]) for name, kind in (part.split() for part in schema.split(", "))])
    found = iter(found)
    while part := list(islice(found, size)):
        columns = [pa.array(column, kind) for column, kind in zip(zip(*part), fields.types)]
        yield pa.RecordBatch.from_arrays(columns, schema=fields)
