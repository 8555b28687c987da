"""A variant of :mod:`wardlake.llm.neighbourhoods` for very many small sets, such as text lines.

Small sets rarely have two elements in the same bucket, so their ids would dominate the shuffle
size. Ids must therefore follow row order, as assigned by ``monotonically_increasing_id``. They are
then delta-encoded as single bytes, both for the shuffle to the buckets and for the shuffle back to
their id-range partition (the ``home`` column).

In addition to its elements, a set can have *keys*: sets that share even one key are neighbours.
Keys are counted in the same shuffle and flagged by their lowest bit.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.llm.batches import (
    Batches,
    Columns,
    coalesce_batches,
    group_bounds,
    map_batches,
    iter_text_slices,
    align_batches_to_groups,
)
from wardlake.llm.hashing import mix64
from wardlake.llm.neighbourhoods import find_hot_elements
from wardlake.llm.ragged import from_strings, concat_ranges, run_bounds, to_strings

# Returns the 64-bit elements of each row's set and their bounds. Duplicates count separately.
SetExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_ELEMENTS_PER_BUCKET = 1 << 18
_ELEMENTS_PER_ID_PARTITION = 1 << 20
_ELEMENTS_PER_LIGHT_TASK = 1 << 24
_POSTING_BYTES_PER_CHUNK = 1 << 23
_CLASSES_PER_DOUBLING = 4
_CODE_MASK = 0x7FFFFFFF
# Prefiltering on these bits lets nearly all elements skip the hot-element lookup.
_PREFILTER_MASK = 0xFFFF
_DELTA_ESCAPE = 255
_ENCODED_IDS_SCHEMA = "steps BINARY, jumps BINARY"


class _SharedPostings(NamedTuple):
    """Postings of shared elements, with their frequency class (0 for a key) and leader id."""

    ids: np.ndarray
    frequencies: np.ndarray
    leaders: np.ndarray


def to_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize numeric lists as binary values, which Spark shuffles as opaque bytes."""
    return to_strings(values, values.itemsize * bounds, pa.binary())


def from_bytes(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_bytes` into values and bounds."""
    data, bounds = from_strings(column)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def _delta_encode(ids: np.ndarray, bounds: np.ndarray) -> Columns:
    """Encode id lists as one-byte deltas (``steps``), falling back to full ids (``jumps``)."""
    deltas = np.diff(ids, prepend=0)
    deltas[bounds[:-1]] = _DELTA_ESCAPE
    escape_indices = np.flatnonzero(deltas.view(np.uint64) >= _DELTA_ESCAPE)
    deltas[escape_indices] = _DELTA_ESCAPE
    return {
        "steps": to_bytes(deltas.astype(np.uint8), bounds),
        "jumps": to_bytes(ids[escape_indices], np.searchsorted(escape_indices, bounds)),
    }


def _delta_decode(batch: pa.RecordBatch) -> np.ndarray:
    deltas = from_bytes(batch["steps"], np.uint8)[0]
    prefix_sums = np.cumsum(deltas, dtype=np.int64)
    escape_indices = np.flatnonzero(deltas == _DELTA_ESCAPE)
    offsets = from_bytes(batch["jumps"], np.int64)[0] - prefix_sums[escape_indices]
    return prefix_sums + np.repeat(offsets, np.diff(escape_indices, append=len(deltas)))


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stably sorted 32-bit keys and their indices; several times faster than argsort."""
    packed = keys.astype(np.int64, copy=False) << 32 | np.arange(len(keys))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _build_postings(
    elements_of: SetExtractor | None, keys_of: SetExtractor | None, batches: Batches
) -> Batches:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["words"])
    ):
        for is_key, extractor in enumerate([elements_of, keys_of]):
            if extractor:
                elements, bounds = extractor(chunk)
                ids = np.repeat(chunk["id"].to_numpy(), np.diff(bounds))
                yield pa.record_batch({"element": elements & -2 | is_key, "id": ids})


def _pack_postings(
    postings: pa.RecordBatch, hot_elements: pd.DataFrame, num_buckets: int
) -> Columns:
    """Pack a chunk's postings into one row per bucket.

    Within a bucket, an element is identified by a 31-bit code; a collision only overestimates its
    frequency. Hot elements need no counting, so they are salted across buckets and encoded as the
    bitwise complement of their row index in ``hot_elements``.
    """
    elements = postings["element"].to_numpy()
    ids = postings["id"].to_numpy()
    codes = elements.astype(np.int32) & _CODE_MASK
    bucket_hashes = elements >> 32
    prefilter = (
        np.bincount(
            hot_elements.index.to_numpy(np.int64) & _PREFILTER_MASK,
            minlength=_PREFILTER_MASK + 1,
        )
        > 0
    )
    candidates = np.flatnonzero(prefilter.take(elements & _PREFILTER_MASK))
    hot_rows = hot_elements.index.get_indexer(elements[candidates])
    hot_positions = candidates[hot_rows >= 0]
    codes[hot_positions], bucket_hashes[hot_positions] = ~hot_rows[
        hot_rows >= 0
    ], mix64(elements[hot_positions] + ids[hot_positions])
    bucket_ids = ((bucket_hashes & _CODE_MASK) * num_buckets >> 31).astype(
        np.min_scalar_type(num_buckets)
    )
    order = bucket_ids.argsort(kind="stable")
    bounds = run_bounds(bucket_ids[order])
    packed = {
        "bucket": bucket_ids[order[bounds[:-1]]],
        "codes": to_bytes(codes[order], bounds),
    }
    return packed | _delta_encode(ids[order], bounds)


def _find_shared_postings(
    bucket: pa.RecordBatch, hot_elements: pd.DataFrame
) -> _SharedPostings:
    codes, order = _stable_sort_with_indices(from_bytes(bucket["codes"], np.int32)[0])
    is_duplicate = np.append(False, codes[1:] == codes[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1) | (codes < 0)
    codes = codes[is_shared]
    ids = _delta_decode(bucket)[order[is_shared]]
    bounds = run_bounds(codes)
    counts = np.diff(bounds)
    leaders = np.minimum.reduceat(ids, bounds[:-1])
    hot_rows = ~codes[bounds[:-1]][codes[bounds[:-1]] < 0]
    is_key = codes[bounds[:-1]] & 1
    is_key[: len(hot_rows)] = hot_elements.index.to_numpy(np.int64)[hot_rows] & 1
    counts[: len(hot_rows)] = hot_elements["holders"].to_numpy()[hot_rows]
    leaders[: len(hot_rows)] = hot_elements["leader"].to_numpy()[hot_rows]
    frequencies = np.where(is_key, 0, _CLASSES_PER_DOUBLING * np.log2(counts)).astype(
        np.uint8
    )
    return _SharedPostings(
        ids, *(np.repeat(values, np.diff(bounds)) for values in (frequencies, leaders))
    )


def _coalesce_light_tasks(sets_df: DataFrame, total: int) -> DataFrame:
    """Coalesce partitions for a step so cheap that Python worker startup would dominate."""
    return sets_df.coalesce(total // _ELEMENTS_PER_LIGHT_TASK + 1)


def _map_shared_postings(
    sets_df: DataFrame,
    extract_postings: Callable[[Batches], Batches],
    total: int,
    transform: Callable[[_SharedPostings], Columns],
    schema: str,
) -> DataFrame:
    """Count element frequencies per bucket and apply ``transform`` to the shared postings."""

    def build_postings_df(sample_df: DataFrame) -> DataFrame:
        return sample_df.mapInArrow(extract_postings, "element BIGINT, id BIGINT")

    def pack_batches(batches: Batches) -> Iterator[Columns]:
        chunks = coalesce_batches(extract_postings(batches), _POSTING_BYTES_PER_CHUNK)
        return (
            _pack_postings(postings, hot_broadcast.value, num_buckets)
            for postings in chunks
        )

    def process_buckets(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, ["bucket"]):
            for start, end in pairwise(group_bounds(batch, ["bucket"])):
                yield transform(
                    _find_shared_postings(batch[start:end], hot_broadcast.value)
                )

    num_buckets = total // _ELEMENTS_PER_BUCKET + 1
    hot_elements = pd.DataFrame(columns=["holders", "leader"], dtype=np.int64)
    if total > _ELEMENTS_PER_ID_PARTITION:
        hot_elements = find_hot_elements(
            _coalesce_light_tasks(sets_df, total),
            build_postings_df,
            _ELEMENTS_PER_BUCKET,
        )
    hot_broadcast = sets_df.sparkSession.sparkContext.broadcast(hot_elements)
    packed_df = map_batches(
        sets_df, pack_batches, f"bucket INT, codes BINARY, {_ENCODED_IDS_SCHEMA}"
    )
    return map_batches(
        packed_df.repartition("bucket").sortWithinPartitions("bucket"),
        process_buckets,
        schema,
    )


def _assign_leaders(
    postings: pa.RecordBatch, first_id: int, overlaps: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct (set id, leader) pairs for one id partition's postings, as two arrays.

    A set is assigned the leaders of its keys and of all but its ``overlap`` - 1 most frequent
    elements (prefix filtering). Set ids are relative to ``first_id``. Sets with an overlap of zero
    are skipped.
    """
    set_ids = _delta_decode(postings) - first_id
    frequencies = from_bytes(postings["frequencies"], np.uint8)[0]
    leaders = from_bytes(postings["leaders"], np.int64)[0]
    is_requested = overlaps[set_ids] > 0
    is_key = frequencies == 0

    counts = np.bincount(set_ids[is_requested & ~is_key], minlength=len(overlaps))
    counts[counts < overlaps] = 0
    order = np.flatnonzero((counts > 0)[set_ids] & ~is_key)
    order = order[
        np.lexsort((leaders[order], set_ids[order] << 8 | frequencies[order]))
    ]
    prefix = order[concat_ranges(0, counts) <= np.repeat(counts - overlaps, counts)]
    prefix = prefix[run_bounds(set_ids[prefix], leaders[prefix])[:-1]]

    selected = np.append(prefix, np.flatnonzero(is_requested & is_key))
    selected = selected[np.lexsort((leaders[selected], set_ids[selected]))]
    selected = selected[run_bounds(set_ids[selected], leaders[selected])[:-1]]
    return [set_ids[selected], leaders[selected]]


def build_small_set_neighbourhoods(
    sets_df: DataFrame,
    requested_df: DataFrame,
    num_sets: int,
    total: int,
    elements_of: SetExtractor | None = None,
    keys_of: SetExtractor | None = None,
) -> DataFrame:
    """Return one row for each set in ``requested_df`` and each ``leader`` assigned to it.

    Two requested sets share a leader if they have a key in common, or if their number of common
    elements reaches the ``overlap`` of both. Additional columns of ``requested_df`` must be
    integers and are passed through. ``sets_df`` (id, words) holds ``num_sets`` sets, with ``total``
    elements and keys combined.
    """
    ids_per_partition = _ELEMENTS_PER_ID_PARTITION * num_sets // max(total, 1) + 1
    metadata_cols = [name for name in requested_df.columns if name != "id"]
    output_cols = ["leader", "id", *metadata_cols]

    def pack_by_partition(ids: np.ndarray, **values: np.ndarray) -> Columns:
        order = np.argsort(ids)
        partition_ids = ids[order] // ids_per_partition
        bounds = run_bounds(partition_ids)
        packed = {
            name: to_bytes(column[order], bounds) for name, column in values.items()
        }
        return {
            "home": partition_ids[bounds[:-1]],
            **packed,
            **_delta_encode(ids[order], bounds),
        }

    def pack_metadata(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            values = {
                name: batch[name].to_numpy().astype(np.int64) for name in metadata_cols
            }
            yield pack_by_partition(batch["id"].to_numpy(), **values)

    def assign_partition_leaders(
        postings_table: pa.Table, metadata_table: pa.Table
    ) -> pa.Table:
        if not (len(postings_table) and len(metadata_table)):
            return pa.table(dict.fromkeys(output_cols, np.empty(0, np.int64)))
        postings, metadata = (
            pa.concat_batches(table.to_batches())
            for table in (postings_table, metadata_table)
        )
        first_id = ids_per_partition * metadata["home"][0].as_py()
        lookup = np.zeros((len(metadata_cols), ids_per_partition), np.int64)
        lookup[:, _delta_decode(metadata) - first_id] = [
            from_bytes(metadata[name], np.int64)[0] for name in metadata_cols
        ]
        set_ids, leaders = _assign_leaders(
            postings, first_id, lookup[metadata_cols.index("overlap")]
        )
        return pa.table([leaders, set_ids + first_id, *lookup[:, set_ids]], output_cols)

    def build_packed_schema(names: Sequence[str]) -> str:
        return ", ".join(
            ["home BIGINT", *(f"{name} BINARY" for name in names), _ENCODED_IDS_SCHEMA]
        )

    extract_postings = partial(_build_postings, elements_of, keys_of)
    schema = build_packed_schema(_SharedPostings._fields[1:])
    postings_df = _map_shared_postings(
        sets_df,
        extract_postings,
        total,
        lambda shared: pack_by_partition(**shared._asdict()),
        schema,
    )
    metadata_df = map_batches(
        _coalesce_light_tasks(requested_df, total),
        pack_metadata,
        build_packed_schema(metadata_cols),
    )
    cogrouped = postings_df.groupBy("home").cogroup(metadata_df.groupBy("home"))
    return cogrouped.applyInArrow(
        assign_partition_leaders, ", ".join(f"{name} BIGINT" for name in output_cols)
    )
