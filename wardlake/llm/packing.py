"""Packing of documents into fixed-length training sequences, splitting only overlong documents.

Pieces are partitioned round-robin into shards of bounded size, so every shard has the same length
distribution as the corpus. Each task packs one shard using :mod:`wardlake.llm.bin_completion`.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
)

from wardlake.llm.batches import Batches, Columns, map_batches
from wardlake.llm.bin_completion import solve_bin_packing
from wardlake.llm.corpus import select_texts
from wardlake.llm.ragged import (
    counts_to_bounds,
    from_lists,
    parent_indices,
    concat_ranges,
    to_strings,
)
from wardlake.llm.tokens import ID_TYPE, Vocabulary

SEQUENCE_TOKENS = 1024
SHARD_PIECES = 1 << 15
SEARCH_STEPS = 100_000

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def _cut(vocabulary: Vocabulary, capacity: int, batches: Batches) -> Iterator[Columns]:
    for docs in vocabulary.encode(batches):
        token_ids, bounds = from_lists(docs["ids"])
        lengths = np.diff(bounds)
        piece_counts = -(-lengths // capacity)
        doc_indices = parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        end = lengths[doc_indices] - capacity * (
            piece_counts[doc_indices] - 1 - piece_indices
        )
        start = np.maximum(end - capacity, 0)
        yield {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": start,
            "length": end - start,
            "ids": to_strings(
                token_ids, ID_TYPE.itemsize * counts_to_bounds(end - start), pa.binary()
            ),
        }


def _pack_shard(capacity: int, steps: int, batches: Batches) -> Iterator[Columns]:
    if not (shard_batches := list(batches)):
        return
    pieces = pa.Table.from_batches(shard_batches)
    bins = solve_bin_packing(pieces["length"].to_pylist(), capacity, steps)
    slots_per_bin = np.array(list(map(len, bins)))
    slot_lengths = np.array(list(chain(*bins)))
    slot_bounds = counts_to_bounds(slot_lengths)
    offsets = slot_bounds[:-1] - np.repeat(
        slot_bounds[counts_to_bounds(slots_per_bin)[:-1]], slots_per_bin
    )

    # Match pieces to slots in length order, so the assignment does not depend on input row order.
    sort_keys = [(name, "ascending") for name in ("length", "doc_id", "piece", "ids")]
    slot_indices = np.empty(len(pieces), np.int64)
    slot_indices[pc.sort_indices(pieces, sort_keys).to_numpy()] = np.argsort(
        slot_lengths, kind="stable"
    )
    yield dict(zip(pieces.column_names, pieces.columns)) | {
        "sequence_id": (pieces["shard"][0].as_py() << 32)
        + parent_indices(slots_per_bin)[slot_indices],
        "offset": offsets[slot_indices],
    }


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Return doc_id, piece, start, length, ids, sequence_id and offset for every piece.

    A document longer than ``capacity`` is split into full-length pieces, except that the first may
    be shorter. ``piece`` is zero-based, ``start`` is its token offset within the document, and
    ``ids`` holds its tokens as little-endian 32-bit integers. The pieces of a sequence are
    contiguous from offset 0. Sequence ids are not consecutive.

    Every row is packed: duplicate rows are kept, a null doc_id is passed through, and a null or
    empty text becomes just the end token. A task holds at most about ``shard_pieces`` pieces and
    searches for at most ``search_steps`` steps; raising either saves only a few sequences.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError(
            "a sequence holds at least one token, and a shard at least one piece"
        )
    texts = select_texts(docs)
    row_count, text_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    # This is an upper bound because every token covers at least one byte.
    max_pieces = row_count + (text_bytes or 0) / capacity
    pieces = map_batches(texts, partial(_cut, vocabulary, capacity), _PIECE_SCHEMA)
    shards = pieces.repartition(max(math.ceil(max_pieces / shard_pieces), 1))
    return map_batches(
        shards.withColumn("shard", spark_partition_id()),
        partial(_pack_shard, capacity, search_steps),
        f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one (sequence_id, ids, doc_ids, offsets) row per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)),
            "pieces.doc_id",
            "pieces.offset",
        )
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
