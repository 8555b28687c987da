"""Build a prefix trie of conversations to find shared prefixes and the bytes saved by sharing them.

Conversations are split into *blocks* of a fixed number of turns, and each block is keyed by a hash
of all turns up to its end. Grouping by that key deduplicates the blocks at all depths in one pass.
Blocks that follow the same prefix are *siblings*. A block without siblings is a linear chain of
nodes. Only blocks with siblings are exploded and grouped turn by turn.

A node is *owned* by its member conversation with the smallest id. Each conversation therefore owns
a suffix of its path, and a subtree's totals are the sum over the nodes that its root's members own
from that depth down. This avoids iterating over depths and allows partial aggregation in every
grouping, no matter how many conversations share a prefix.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    first,
    floor,
    greatest,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    sign,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlake.llm.corpus import stage, staged
from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import stack

BLOCK_TURNS = 4

# Window partitions cover at most this many turns (or blocks) of a conversation, to limit skew.
_STRETCH = 1 << 12
_KEY_TYPE = "decimal(38, 0)"
_TOTAL_COLUMNS = ("n_leaves", "saved_bytes")


class ConversationTrie(NamedTuple):
    """The trie's ``nodes``, and ``ends``, which maps each conversation to its terminal node.

    A node is identified by ``conv_id`` (its smallest member id) and ``depth``. Other columns:

    - parent_conv_id: the conv_id of its parent at depth - 1; null for the root.
    - n_convs, n_ends, n_children: the number of members, members that end here, and children.
    - n_bytes: the UTF-8 byte length of its last turn's text.
    - n_leaves: the number of leaves in its subtree, including itself.
    - saved_bytes: (n_convs - 1) * n_bytes, summed over that subtree.

    ``ends`` has the columns conv_id, node_conv_id and depth.
    """

    nodes: DataFrame
    ends: DataFrame


def _with_running_sums(
    rows: DataFrame, order_by: Sequence[str], **terms: Column
) -> DataFrame:
    """Add a running sum of each term per conversation. ``order_by[0]`` must be a numeric column.

    Rows are bucketed by ranges of that column. Each bucket is summed independently, starting from
    an offset row that carries the total of all earlier buckets.
    """
    bucketed = rows.withColumns(
        {"stretch": floor(col(order_by[0]) / _STRETCH), **terms}
    )
    bucket_totals = bucketed.groupBy("conv_id", "stretch").agg(
        *(F.sum(t).alias(t) for t in terms)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("stretch")
    offsets = bucket_totals.select(
        "conv_id",
        "stretch",
        *((F.sum(t).over(conv_window) - col(t)).alias(t) for t in terms),
    )
    nonzero_offsets = offsets.filter(
        greatest(lit(False), *(col(name) != 0 for name in terms))
    )
    bucket_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "is_own", *order_by
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        stack([bucketed.withColumn("is_own", lit(True)), nonzero_offsets])
        .withColumns({name: F.sum(name).over(running_window) for name in terms})
        .filter("is_own")
        .drop("stretch", "is_own")
    )


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select conv_id, turn, role and text, dropping null ids; null roles and texts become empty."""
    content_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    valid_turns = turns.filter(col("conv_id").isNotNull())
    return valid_turns.select(col("conv_id").cast("bigint"), "turn", *content_cols)


def with_depth(
    turns: DataFrame, tiebreakers: Sequence[str] = ("role", "text")
) -> DataFrame:
    """Add a 1-based ``depth`` per conversation, ordered by turn with nulls first.

    Expects the output of :func:`normalize_turns`.
    """
    return _with_running_sums(turns, ["turn", *tiebreakers], depth=lit(1))


def _sizes(digests: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's ``n_turns`` and whether different turns share a turn number."""
    content_hash = xxhash64("digest")
    turn_stats = digests.groupBy("conv_id", "turn").agg(
        count("*").alias("n_turns"),
        (F.min(content_hash) != F.max(content_hash)).alias("has_ties"),
    )
    if conversations is not None:
        turn_stats = turn_stats.union(
            conversations.select("conv_id", lit(None), lit(0), lit(False))
        )
    aggregations = F.sum("n_turns").alias("n_turns"), bool_or("has_ties").alias(
        "has_ties"
    )
    return turn_stats.dropna(subset=["conv_id"]).groupBy("conv_id").agg(*aggregations)


def _sum_turn_keys(turns: Column) -> Column:
    return aggregate(turns, lit(0).cast(_KEY_TYPE), lambda acc, turn: acc + turn["key"])


def _make_keyed_turn(depth: Column, digest: Column, n_bytes: Column) -> Column:
    """Build a turn struct with a 96-bit key hashed from its content and depth.

    The key of a prefix is the sum of its turns' keys.
    """
    key = xxhash64(depth, digest).cast(_KEY_TYPE) * (1 << 32) + F.hash(depth, digest)
    return struct(depth.alias("depth"), key.alias("key"), n_bytes.alias("n_bytes"))


@staged
def _build_turn_blocks(
    turns: DataFrame, conversations: DataFrame | None, block_turns: int
) -> DataFrame:
    """Return each conversation's blocks, with their ``turns`` and the prefix keys before and after.

    Texts are hashed map-side and shuffled only when needed to break a tie. The root is modeled as
    a turn without text at depth 0, in its own block.
    """
    # Use two hashes, since a single one would have collisions on a large corpus.
    digest = struct(xxhash64("role", "text"), xxhash64(lit(1), "text", "role"))
    digest_cols = (
        "conv_id",
        "turn",
        digest.alias("digest"),
        octet_length("text").alias("n_bytes"),
    )
    digests = stage(turns.select(*digest_cols))
    tiebreakers = []
    conv_sizes = stage(_sizes(digests, conversations))
    if not (tied_convs := conv_sizes.filter("has_ties")).isEmpty():
        tiebreaker = when(col("has_ties"), struct("role", "text")).alias("said")
        flagged_turns = lookup_join(turns, stage(tied_convs), ["conv_id"], "left")
        digests = stage(flagged_turns.select(*digest_cols, tiebreaker))
        tiebreakers = ["said"]

    turn = _make_keyed_turn(col("depth"), col("digest"), col("n_bytes"))
    blocks = stage(
        with_depth(digests, tiebreakers)
        .groupBy("conv_id", ceil(col("depth") / block_turns).alias("block_no"))
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            (-count("*")).alias("to_come"),
        )
    )
    root = array(_make_keyed_turn(lit(0), lit(None), lit(0)))
    with_roots = blocks.union(conv_sizes.select("conv_id", lit(0), root, "n_turns"))
    block_key = _sum_turn_keys(col("turns"))
    with_prefix_keys = _with_running_sums(
        with_roots, ["block_no"], key=block_key, to_come=col("to_come")
    )
    boundary_cols = {"entry": col("key") - block_key, "is_last": col("to_come") == 0}
    return with_prefix_keys.withColumns(boundary_cols).drop("to_come")


def _deduplicate_blocks(blocks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate blocks by prefix key, keeping the smallest conv_id and counting members."""
    return blocks.groupBy("key", "entry", "block_no").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        count_if("is_last").alias("n_ends"),
        first("turns").alias("turns"),
        *extra_aggs,
    )


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per turn, with the ``key`` of the corresponding trie node."""
    turns = blocks.select("*", posexplode("turns").alias("offset", "turn"))
    key = col("entry") + _sum_turn_keys(F.slice("turns", 1, col("offset") + 1))
    turn_fields = {name: col("turn")[name] for name in ("depth", "n_bytes")}
    return turns.withColumns(
        {"key": key, "parent_key": key - col("turn.key"), **turn_fields}
    )


def _node_totals(depth: Column, n_bytes: Column, is_leaf: Column) -> Column:
    saved_bytes = (col("n_convs") - 1) * n_bytes
    n_leaves = is_leaf.cast("bigint").alias("n_leaves")
    return struct(depth.alias("depth"), n_leaves, saved_bytes.alias("saved_bytes"))


def _count_ending_at(depth: Column) -> Column:
    """Count the block's member conversations that end at ``depth``."""
    return when(depth == element_at("turns", -1)["depth"], col("n_ends")).otherwise(0)


@staged
def _collect_owned_nodes(blocks: DataFrame) -> DataFrame:
    """Return the ``owned`` nodes per conversation and block, with their share of subtree totals."""
    distinct_blocks = stage(_deduplicate_blocks(blocks))
    branch_points = distinct_blocks.groupBy("entry").count().filter(col("count") > 1)
    with_sibling_counts = lookup_join(distinct_blocks, branch_points, ["entry"], "left")
    distinct_blocks = stage(with_sibling_counts.withColumn("is_alone", isnull("count")))

    depth, n_convs = col("depth"), col("n_convs")
    chain_nodes = transform(
        "turns",
        lambda turn: _node_totals(
            turn.depth, turn.n_bytes, _count_ending_at(turn.depth) == n_convs
        ),
    )
    linear_blocks = distinct_blocks.filter("is_alone").withColumn("owned", chain_nodes)
    node = _node_totals(depth, col("n_bytes"), col("n_ends") == n_convs)
    sibling_blocks = (
        _explode_blocks(distinct_blocks.filter("NOT is_alone"))
        .withColumn("n_ends", _count_ending_at(depth))
        .groupBy("block_no", "depth", "key", "n_bytes")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(n).alias(n) for n in ("n_convs", "n_ends")),
        )
        .groupBy("conv_id", "block_no")
        .agg(collect_list(node).alias("owned"))
    )
    return stack(
        [linear_blocks.select(*sibling_blocks.columns, "is_alone"), sibling_blocks]
    )


def _sum_owned_nodes(total: str, min_depth: Column | int = 0) -> Column:
    nodes = F.filter("owned", lambda node: node.depth >= min_depth)
    return aggregate(nodes[total], lit(0).cast("bigint"), lambda acc, x: acc + x)


@staged
def _with_subtree_totals(blocks: DataFrame) -> DataFrame:
    """Return the distinct blocks with their ``owned`` nodes and descendant totals in ``below``."""
    with_owned = blocks.join(
        _collect_owned_nodes(blocks), ["conv_id", "block_no"], "left"
    ).withColumns({"owned": coalesce("owned", array()), "backwards": -col("block_no")})
    block_totals = {total: _sum_owned_nodes(total) for total in _TOTAL_COLUMNS}
    block_totals["n_shared"] = size("turns") - size("owned")
    suffix_sums = _with_running_sums(stage(with_owned), ["backwards"], **block_totals)
    totals_below = {name: col(name) - term for name, term in block_totals.items()}
    # A member that continues past this block and owns the rest of its path owns exactly one child.
    n_children = count_if(~col("is_last") & (totals_below["n_shared"] == 0)).alias(
        "n_children"
    )
    return _deduplicate_blocks(
        suffix_sums,
        min_by("owned", "conv_id").alias("owned"),
        (count("is_alone") == 0).alias("has_siblings"),
        struct(
            n_children,
            *(F.sum(totals_below[name]).alias(name) for name in _TOTAL_COLUMNS),
        ).alias("below"),
    )


def _blocks_to_nodes(subtrees: DataFrame) -> DataFrame:
    """Expand blocks into trie nodes, merging the nodes shared by sibling blocks."""
    depth = col("depth")
    is_last_turn = col("offset") == size("turns") - 1
    owns_next = array_contains("owned.depth", depth + 1).cast("bigint")
    counts = {
        "n_convs": col("n_convs"),
        "n_ends": _count_ending_at(depth),
        "n_children": when(is_last_turn, col("below.n_children")).otherwise(owns_next),
        **{
            total: col("below")[total] + _sum_owned_nodes(total, depth)
            for total in _TOTAL_COLUMNS
        },
    }
    turns = _explode_blocks(subtrees).withColumns(counts)
    merged = (
        turns.filter("has_siblings")
        .groupBy("key", "parent_key", "depth", "n_bytes", "offset", "has_siblings")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )
    return merged.union(turns.filter("NOT has_siblings").select(merged.columns))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` to each node.

    A parent has the same members as its child, and so the same conv_id, unless conversations
    diverge or end at the parent.
    """
    is_fork = col("n_children") + sign("n_ends") > 1
    forks = (
        nodes.filter(is_fork)
        .select("key", "conv_id")
        .toDF("parent_key", "fork_conv_id")
    )
    may_follow_fork = col("has_siblings") | (col("offset") == 0)
    with_fork_ids = lookup_join(
        nodes.filter(may_follow_fork), forks, ["parent_key"], "left"
    )
    parent_id = when(col("depth") > 0, coalesce("fork_conv_id", "conv_id"))
    return stack([with_fork_ids, nodes.filter(~may_follow_fork)]).withColumn(
        "parent_conv_id", parent_id
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
) -> ConversationTrie:
    """Build the prefix trie from (conv_id, turn, role, text) rows.

    Each distinct prefix of turns is a node, starting from a root without text at depth 0. Turns are
    equal if their role and text match, treating null as empty; texts of any length are compared in
    full, by hash. Turns are ordered by ``turn`` with nulls first and ties broken by role and text,
    so a duplicate row counts as an additional turn. Rows with a null conv_id are dropped, and other
    columns are ignored. The ids in ``conversations`` are members of the root even if they have no
    turns. If there are no conversations, the trie has no nodes. ``block_turns`` does not affect the
    result.
    """
    if block_turns < 1:
        raise ValueError("a block needs at least one turn")
    blocks = _build_turn_blocks(normalize_turns(turns), conversations, block_turns)
    nodes = stage(_blocks_to_nodes(_with_subtree_totals(blocks)))
    terminal_nodes = nodes.filter("n_ends > 0").select(
        "key", col("conv_id").alias("node_conv_id"), "depth"
    )
    ends = lookup_join(
        blocks.filter("is_last").select("key", "conv_id"), terminal_nodes, ["key"]
    )
    metric_cols = "n_convs", "n_ends", "n_children", "n_bytes", *_TOTAL_COLUMNS
    output_nodes = _with_parents(nodes).select(
        "conv_id", "depth", "parent_conv_id", *metric_cols
    )
    return ConversationTrie(output_nodes, ends.drop("key"))
