"""Helpers for running NumPy code over a partition in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.llm.ragged import run_bounds

# Large enough to amortize NumPy's per-call overhead, small enough to keep derived arrays compact.
CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | Sequence]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches to produce the columns in ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``target_bytes`` each, never splitting a single text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return (slice(*span) for span in pairwise(run_bounds(end_offsets // target_bytes)))


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks whose ``text`` column holds about ``target_bytes`` bytes."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )


def map_text_chunks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    target_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame, as split by :func:`chunk_by_text_size`."""
    return map_batches(
        texts,
        lambda batches: map(func, chunk_by_text_size(batches, target_bytes)),
        schema,
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the boundary offsets of each run of consecutive rows with equal keys."""
    return run_bounds(*(batch[key].to_numpy() for key in keys))


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch input sorted by ``keys`` so no group is split. Groups must be of bounded size."""
    pending_group = []
    for batch in batches:
        combined = pa.concat_batches([*pending_group, batch])
        last_group_start = group_bounds(combined, keys)[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending_group = [combined[last_group_start:]]
    yield from pending_group
