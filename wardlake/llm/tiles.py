"""Pairwise comparison of items within blocks of any size.

A similarity search produces ``members``: rows of (block, id, weight) in which any two matching
items share a block. The weight is the item's size in bytes. Blocks are split into tiles of bounded
weight. A task holds at most two tiles at a time and emits only matches, never candidate pairs.
"""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardlake.llm.batches import (
    Batches,
    Columns,
    group_bounds,
    map_batches,
    align_batches_to_groups,
)
from wardlake.llm.corpus import stage
from wardlake.llm.ragged import parent_indices
from wardlake.operators.components import connected_components, min_component_labels
from wardlake.operators.joins import salted_join

TILE_BYTES = 1 << 21

# A fixed per-item overhead also bounds the item count of a tile, and therefore its comparisons.
_BYTES_PER_ITEM = 1 << 12
_TILE_PAIR_COLUMNS = ("block", "low_tile", "high_tile")
_LINKS_PER_BATCH = 50_000


class Matcher(Protocol):
    """Compares the items of one or two tiles, identified by row index."""

    def candidates(self, item: int, others: np.ndarray) -> np.ndarray:
        """Filter ``others`` with a cheap bound and return the candidates, most likely first."""

    def matches(self, item: int, other: int) -> bool:
        """Verify a candidate with an exact comparison."""


class PairMatcher(Protocol):
    """Compares batches of item pairs, identified by row index."""

    def are_possible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that a cheap bound cannot rule out."""

    def match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that match, using an exact comparison."""


def max_items_per_tile(tile_bytes: int) -> int:
    """Return the maximum number of items in a tile."""
    return tile_bytes // _BYTES_PER_ITEM


def _find_links(
    batch: pa.RecordBatch, matcher: Matcher, spanning: bool
) -> Iterator[tuple[int, int]]:
    """Yield matches within a tile or between two; if ``spanning``, only those merging components."""
    ids = batch["id"].to_numpy()
    labels = batch["label"].to_numpy().copy()
    low_tile = batch["low_tile"][0].as_py()
    high_tile = batch["high_tile"][0].as_py()
    low_tile_size = np.count_nonzero(batch["tile"].to_numpy() == low_tile)
    for item in range(1 if low_tile == high_tile else low_tile_size, len(ids)):
        unconnected = np.flatnonzero(labels[: min(item, low_tile_size)] != labels[item])
        candidates = matcher.candidates(item, unconnected)
        while len(candidates):
            other, candidates = candidates[0], candidates[1:]
            if matcher.matches(item, other):
                yield min(ids[item], ids[other]), max(ids[item], ids[other])
                if spanning:
                    labels[labels == labels[item]] = labels[other]
                    candidates = candidates[labels[candidates] != labels[item]]


def _find_links_by_sweep(
    batch: pa.RecordBatch, matcher: PairMatcher, spanning: bool
) -> Iterator[Columns]:
    """Yield matches for many tile pairs by comparing each row with those at offsets 1, 2, 3...

    If ``spanning``, already connected pairs are skipped, and a tile pair is finished once all its
    items are connected. Offsets are processed in rounds of doubling size, and components are merged
    after each round.
    """
    ids = batch["id"].to_numpy()
    tiles = batch["tile"].to_numpy()
    bounds = group_bounds(batch, _TILE_PAIR_COLUMNS)
    is_single_tile = batch["low_tile"].to_numpy() == batch["high_tile"].to_numpy()
    labels = np.unique(batch["label"].to_numpy(), return_inverse=True)[1]
    tile_pair_ids = parent_indices(np.diff(bounds))
    active = np.arange(len(batch))
    min_offset = 1
    while len(active):
        pairs = []
        for offset in range(min_offset, 2 * min_offset):
            active = active[active + offset < bounds[tile_pair_ids[active] + 1]]
            left = active[
                is_single_tile[active] | (tiles[active] != tiles[active + offset])
            ]
            left = left[labels[left] != labels[left + offset]]
            left = left[matcher.are_possible(left, left + offset)]
            pairs.append(np.stack([left, left + offset]))
        candidates = np.hstack(pairs)
        links = candidates[:, matcher.match(*candidates)]
        yield dict(zip("ab", np.sort(ids[links], axis=0)))
        if spanning:
            labels = min_component_labels(*labels[links], len(labels))[labels]
            is_unconnected = labels != labels[bounds[tile_pair_ids]]
            active = active[
                np.logical_or.reduceat(is_unconnected, bounds[:-1])[
                    tile_pair_ids[active]
                ]
            ]
        min_offset *= 2


def _assign_tile(tile_count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("id", "block", lit(seed)), col(tile_count_col))


def _assign_tile_pairs(
    members: DataFrame, tile: Column, num_other_tiles: Column
) -> DataFrame:
    """Replicate each member, pairing its tile with the block's first ``num_other_tiles`` tiles."""
    other_tile = explode(sequence(lit(0), num_other_tiles - 1))
    assignments = members.select(
        "block", "id", "label", tile.alias("tile"), other_tile.alias("other")
    )
    pair_columns = {
        "low_tile": least("tile", "other"),
        "high_tile": greatest("tile", "other"),
    }
    return assignments.withColumns(pair_columns).drop("other")


def _stage_components(links: DataFrame) -> DataFrame:
    return stage(
        connected_components(links).select("node", "component").toDF("id", "group_id")
    )


class TiledBlocks:
    """The blocks of a similarity search, split into tiles for comparison.

    ``item_features`` receives the ``id`` of each item that shares a block and adds the columns that
    the matcher reads. It can also be a materialized table with those columns. ``members`` is
    scanned several times, so it should be materialized too.
    """

    def __init__(
        self,
        members: DataFrame,
        item_features: Callable[[DataFrame], DataFrame] | DataFrame,
        matcher_factory: Callable[[pa.RecordBatch], Matcher | PairMatcher],
        tile_bytes: int = TILE_BYTES,
    ) -> None:
        self._matcher = matcher_factory
        self._tile_bytes = tile_bytes
        effective_weight = least(col("weight") + _BYTES_PER_ITEM, lit(tile_bytes))
        members = members.withColumn("weight", effective_weight)
        blocks = members.groupBy("block").agg(
            self._tiles_for(F.sum("weight")).alias("tiles"), count("*").alias("items")
        )
        shared_blocks = stage(blocks.filter(col("items") > 1).drop("items"))
        self._members = salted_join(members, shared_blocks, ["block"]).withColumn(
            "label", col("id")
        )
        self._is_split = not shared_blocks.filter(col("tiles") > 1).isEmpty()
        ids = self._members.select("id").distinct()
        self._items = (
            stage(item_features(ids)) if callable(item_features) else item_features
        )

    def _tiles_for(self, weight: Column) -> Column:
        return ceil(weight / self._tile_bytes)

    def _comparer(self, spanning: bool) -> Callable[[Batches], Iterator[Columns]]:
        matcher_factory = self._matcher

        def iter_links(batches: Batches) -> Iterator[tuple[int, int]]:
            for batch in align_batches_to_groups(batches, _TILE_PAIR_COLUMNS):
                for start, end in pairwise(group_bounds(batch, _TILE_PAIR_COLUMNS)):
                    tile_pair = batch[start:end]
                    yield from _find_links(
                        tile_pair, matcher_factory(tile_pair), spanning
                    )

        def compare(batches: Batches) -> Iterator[Columns]:
            links = iter_links(batches)
            while link_batch := list(islice(links, _LINKS_PER_BATCH)):
                yield dict(zip("ab", np.array(link_batch).T))

        return compare

    def _compare(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        partitioned_df = assignments.join(self._items, "id").repartition(
            *_TILE_PAIR_COLUMNS
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *_TILE_PAIR_COLUMNS, "tile", "id"
        )
        return map_batches(sorted_df, self._comparer(spanning), "a BIGINT, b BIGINT")

    def pairs(self) -> DataFrame:
        """Return all distinct matching pairs as (a, b) with a < b."""
        assignments = _assign_tile_pairs(
            self._members, _assign_tile("tiles"), col("tiles")
        )
        return self._compare(assignments, spanning=False).distinct()

    def groups(self) -> DataFrame:
        """Return (id, group_id) for every item with a match; group_id is the group's minimum id.

        The result equals the connected components of :meth:`pairs`, but already connected items
        are not compared, so a huge group of near-duplicates takes linear time. Items are first
        compared within each tile. Cross-tile comparisons then run only for outliers: the items
        that the first pass left outside their block's largest component.
        """
        # Assign each item to two tiles, so that the overlap connects the tiles of a large block.
        two_tiles = array_distinct(
            array(_assign_tile("tiles", 0), _assign_tile("tiles", 1))
        )
        assignments = self._members.select(
            "block", "id", "label", explode(two_tiles).alias("tile")
        )
        within_tile = assignments.withColumns(
            {"low_tile": col("tile"), "high_tile": col("tile")}
        )
        groups = _stage_components(self._compare(within_tile, spanning=True))
        if not self._is_split:
            return groups
        cross_links = stage(
            self._compare(self._seats_for_outsiders(groups), spanning=True)
        )
        return (
            groups
            if cross_links.isEmpty()
            else _stage_components(cross_links.union(groups))
        )

    def _seats_for_outsiders(self, groups: DataFrame) -> DataFrame:
        """Assign tile pairs in split blocks so that every comparison involves an outlier."""
        split_members = self._members.filter(col("tiles") > 1).join(
            groups, "id", "left"
        )
        label = coalesce("group_id", "id").alias("label")
        split_members = stage(split_members.select("block", "id", "weight", label))
        largest_group = F.max(struct("weight", "label"))
        blocks = (
            split_members.groupBy("block", "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("block")
            .agg(
                largest_group["label"].alias("main_label"),
                self._tiles_for(largest_group["weight"]).alias("main_tiles"),
                self._tiles_for(F.sum("weight") - largest_group["weight"]).alias(
                    "outer_tiles"
                ),
            )
        )
        outer_tiles = col("outer_tiles")
        is_outlier = col("label") != col("main_label")
        return _assign_tile_pairs(
            salted_join(split_members, blocks.filter(outer_tiles > 0), ["block"]),
            when(is_outlier, _assign_tile("outer_tiles")).otherwise(
                outer_tiles + _assign_tile("main_tiles")
            ),
            when(is_outlier, outer_tiles + col("main_tiles")).otherwise(outer_tiles),
        )


class SweptBlocks(TiledBlocks):
    """Blocks of small items, compared a whole batch at a time by a :class:`PairMatcher`."""

    def _comparer(self, spanning: bool) -> Callable[[Batches], Iterator[Columns]]:
        matcher_factory = self._matcher

        def compare(batches: Batches) -> Iterator[Columns]:
            for batch in align_batches_to_groups(batches, _TILE_PAIR_COLUMNS):
                yield from _find_links_by_sweep(batch, matcher_factory(batch), spanning)

        return compare
