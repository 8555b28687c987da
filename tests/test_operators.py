"""Test the generic operators against plain Python, mostly on skewed data with one hot key."""

import ipaddress
import itertools
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, md5, spark_partition_id, when

from tests.support import brute_force
from tests.support.tables import assert_rows_equal, make_timestamp, table, to_tuples
from tests.support.work import count_rows_shuffled
from wardlake.operators import ordering, timeline, walks
from wardlake.operators.components import connected_components
from wardlake.operators.joins import lookup_join, salted_join
from wardlake.operators.keys import prune_by_key_ranges, unseen
from wardlake.operators.networks import cidr_cover, flag_allowlisted
from wardlake.operators.similarity import find_similar_sets
from wardlake.operators.skew import find_hot_keys
from wardlake.operators.time_range import TimeRange
from wardlake.operators.walks import find_earliest_arrivals, personalized_pagerank
from wardlake.sources.lists import parse_allowlist

EVENT_SCHEMA = "key STRING, row_id BIGINT, event_time TIMESTAMP"


def generate_skewed_events(count, seed, seconds=400):
    """Generate events where about half share one key and about a third share one timestamp."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "hot", "a", "b", None]),
            row_id,
            make_timestamp("10:00")
            + timedelta(seconds=rng.choice([77, *rng.sample(range(seconds), 2)])),
        )
        for row_id in rng.sample(range(2**62 - 10**12, 2**62), count)
    ]


def largest_partition_fraction(df):
    partition_sizes = Counter(to_tuples(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_time_range_excludes_both_bounds_at_second_precision(spark):
    times = ["09:00:00", "09:00:00.9", "09:00:01", "09:59:59.9", "10:00:00"]
    events_df = table(
        spark,
        "event_time TIMESTAMP",
        [(None,), *((make_timestamp(time),) for time in times)],
    )
    filtered_df = TimeRange.last_hours(1, make_timestamp("10:00")).filter(events_df)
    assert_rows_equal(
        filtered_df, [(make_timestamp("09:00:01"),), (make_timestamp("09:59:59.9"),)]
    )
    assert (
        TimeRange.last_hours(0, make_timestamp("00:00")).filter(events_df).count() == 6
    )
    assert TimeRange(end=make_timestamp("00:00")).filter(events_df).count() == 6


@pytest.mark.parametrize("hours", [-1, 1.5, "24", True])
def test_time_range_rejects_negative_or_non_integer_hours(hours):
    with pytest.raises(ValueError, match="whole number"):
        TimeRange.last_hours(hours, make_timestamp("10:00"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [salted_join, lookup_join])
def test_skew_join_matches_plain_join(large_spark, join, how):
    events_df = table(large_spark, EVENT_SCHEMA, generate_skewed_events(300, seed=1))
    lookup_df = table(
        large_spark, "key STRING, n INT", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    assert_rows_equal(
        join(events_df, lookup_df, ["key"], how),
        to_tuples(events_df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_key_when_join_key_types_differ(large_spark):
    df = large_spark.range(4000).withColumn("key", lit(7).cast("bigint"))
    joined_df = salted_join(df, table(large_spark, "key INT", [(7,)]), ["key"])
    assert joined_df.count() == 4000
    assert largest_partition_fraction(joined_df) < 0.5


def test_salted_join_distributes_exact_duplicate_rows(large_spark):
    duplicates_df = large_spark.range(4000, numPartitions=40).select(
        lit("same").alias("key")
    )
    joined_df = salted_join(
        duplicates_df, table(large_spark, "key STRING", [("same",)]), ["key"]
    )
    assert joined_df.count() == 4000
    assert largest_partition_fraction(joined_df) < 0.5


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    skewed_df = session.range(4000, numPartitions=8).withColumn(
        "key", floor(col("id") / 3990)
    )
    lookup_df = session.range(9).groupBy(col("id").cast("int").alias("key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, ["key"])
    assert largest_partition_fraction(joined_df.filter(col("id") >= col("count"))) < 0.5
    max_ids_df = joined_df.groupBy("key").agg(F.max("id"))
    assert sorted(max_ids_df.collect()) == [(0, 3989), (1, 3999)]
    assert "skew=true" in max_ids_df._jdf.queryExecution().executedPlan().toString()


def test_find_hot_keys_detects_keys_large_enough_to_fill_a_partition(spark):
    df = spark.range(300_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    hot_keys = find_hot_keys(df)
    assert hot_keys.rows == pytest.approx(100_000, rel=0.05)
    assert_rows_equal(df.filter(hot_keys.is_hot).distinct(), [(None,)])
    assert find_hot_keys(df.dropna()) is None


def test_key_range_pruning_keeps_only_the_keys_of_a_small_batch(large_spark):
    batch_df = table(large_spark, "id BIGINT", [(5,), (5,), (None,), (9_000,), (-1,)])
    assert_rows_equal(
        prune_by_key_ranges(large_spark.range(10_000), batch_df, ["id"]),
        [(5,), (9_000,)],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_unseen_excludes_stored_keys_with_and_without_broadcast(
    large_spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("wardlake.operators.keys.MAX_BROADCAST_KEYS", broadcast_limit)
    stored_df = large_spark.range(0, 100, 2)
    assert_rows_equal(
        unseen(large_spark.range(10, 15), stored_df, ["id"]), [(11,), (13,)]
    )
    assert_rows_equal(unseen(large_spark.range(0), stored_df, ["id"]), [])


def test_key_range_pruning_keeps_batch_keys_when_range_limit_is_exceeded(large_spark):
    stored_df = large_spark.range(5000).select(
        md5(col("id").cast("string")).alias("key")
    )
    batch_df = stored_df.filter(col("key").rlike("^[1e]"))
    assert_rows_equal(
        prune_by_key_ranges(stored_df, batch_df, ["key"]), to_tuples(batch_df)
    )


def test_unseen_skips_range_pruning_when_batch_is_as_large_as_table(large_spark):
    row_count = 50_000
    stored_df, batch_df = (
        large_spark.range(start, start + row_count).selectExpr("md5(string(id)) AS key")
        for start in (0, 10)
    )

    def run_lookup():
        assert unseen(batch_df, stored_df, ["key"], batch_df).count() == 10

    assert count_rows_shuffled(large_spark, run_lookup) < 2.1 * row_count


def test_cumulative_offsets_and_global_row_numbers_span_partitions(large_spark):
    df = large_spark.range(1000).repartition(5)
    offsets_df = ordering.with_cumulative_offsets(df, ["id"], col("id"), "before")
    assert_rows_equal(offsets_df, [(n, sum(range(n))) for n in range(1000)])
    numbered_df, row_count = ordering.add_global_row_number(
        df, ["id"], "number", first=2**31 - 500
    )
    assert row_count == 1000
    assert_rows_equal(numbered_df, [(n, 2**31 - 500 + n) for n in range(1000)])


def test_range_slices_are_balanced_despite_timestamp_skew(spark):
    events_df = table(spark, EVENT_SCHEMA, generate_skewed_events(3000, seed=2))
    order_cols = ["event_time", "row_id"]
    sliced_df = ordering.with_range_slices(events_df, ["key"], order_cols).orderBy(
        *order_cols
    )
    slice_ids = to_tuples(sliced_df.select("_slice"))
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 3000 / 8


def test_row_numbers_and_consecutive_pairs_preserve_order_across_slices(spark):
    cold_events = [
        (f"cold {n % 40}", n, make_timestamp("10:00") + timedelta(seconds=n % 7))
        for n in range(200)
    ]
    events = generate_skewed_events(600, seed=3) + cold_events
    groups = [
        sorted(
            (event for event in events if event[0] == key), key=lambda e: (e[2], e[1])
        )
        for key in {event[0] for event in events}
    ]
    events_df = table(spark, EVENT_SCHEMA, events)
    order_cols = ["event_time", "row_id"]
    assert_rows_equal(
        ordering.add_row_number(events_df, ["key"], order_cols, "n"),
        [(*event, n) for group in groups for n, event in enumerate(group, start=1)],
    )
    assert_rows_equal(
        ordering.pair_consecutive_rows(events_df, ["key"], order_cols).selectExpr(
            "earlier.row_id AS a", "later.row_id"
        ),
        [(a[1], b[1]) for group in groups for a, b in itertools.pairwise(group)],
    )


def test_paginate_returns_one_page_of_each_group(spark):
    df = spark.range(9).withColumn("key", col("id") % 2)
    page_df = ordering.paginate(df, ["key"], ["id"], page_size=3, page=2)
    assert_rows_equal(
        page_df.select("id", "page_no", "place_no"), [(6, 2, 1), (8, 2, 2), (7, 2, 1)]
    )


def test_paginate_without_keys_pages_whole_table_across_partitions(large_spark):
    paged_df = ordering.paginate(large_spark.range(4000), [], ["id"], page_size=7)
    assert_rows_equal(paged_df, [(n, n // 7 + 1, n % 7 + 1) for n in range(4000)])
    assert largest_partition_fraction(paged_df.filter("page_no > 0")) < 0.5


def test_window_counts_and_asof_join_match_events_across_time_buckets(large_spark):
    rows = generate_skewed_events(200, seed=4)
    events = generate_skewed_events(300, seed=5) + [("hot", 0, None)]

    def find_events_in_window(row, start, end):
        same_key_events = [e for e in events if row[0] and e[0] == row[0] and e[2]]
        return [
            (e[2], e[1])
            for e in same_key_events
            if start <= (e[2] - row[2]).total_seconds() <= end
        ]

    left_df = table(large_spark, EVENT_SCHEMA, rows)
    right_df = table(large_spark, EVENT_SCHEMA, events)
    windows = {
        "before": timeline.WindowCount(-5, -1),
        "after": timeline.WindowCount(0, 3),
    }
    assert_rows_equal(
        timeline.count_events_in_windows(left_df, right_df, ["key"], windows),
        [
            (
                *row,
                len(find_events_in_window(row, -5, -1)),
                len(find_events_in_window(row, 0, 3)),
            )
            for row in rows
        ],
    )
    joined_df = timeline.asof_join(
        left_df, right_df, ["key"], within=4, tie_break="row_id"
    )
    assert_rows_equal(
        joined_df.selectExpr("row_id AS asked", "latest.row_id"),
        [
            (row[1], max(find_events_in_window(row, -4, 0), default=(None, None))[1])
            for row in rows
        ],
    )


def test_sessionize_starts_new_session_only_when_max_gap_is_exceeded(spark):
    times_by_day = ["23:00:00", "23:30:00", "23:59:59.9"], ["00:30:00", "01:00:00.9"]
    events = [
        ("a", day, make_timestamp(time, day))
        for day, times in enumerate(times_by_day)
        for time in times
    ]
    sessionized_df = timeline.sessionize(
        table(spark, EVENT_SCHEMA, events), ["key"], max_gap=1800
    )
    assert_rows_equal(sessionized_df, [(*event, event[1]) for event in events])


def test_allowlist_uses_longest_prefix_match_for_every_prefix_length(large_spark):
    base_ip = ipaddress.IPv4Address("198.18.85.170")
    networks = [
        ipaddress.ip_network((base_ip, prefix_len), strict=False)
        for prefix_len in range(32, -1, -1)
    ]
    hosts = [
        base_ip,
        *(ipaddress.IPv4Address(int(base_ip) ^ (1 << bit)) for bit in range(32)),
    ]
    lines_df = table(
        large_spark, "allowlist_lines", [(str(network),) for network in networks]
    )
    ips_df = table(
        large_spark,
        "ip STRING",
        [(str(host),) for host in hosts] + [("junk",), (None,)],
    )
    expected = [
        (str(h), True, next(str(net) for net in networks if h in net)) for h in hosts
    ]
    assert_rows_equal(
        flag_allowlisted(ips_df, parse_allowlist(lines_df), "ip"),
        [*expected, ("junk", False, None), (None, False, None)],
    )


def test_cidr_cover_is_minimal_including_blocks_larger_than_slash_16(spark):
    random_ip_ints = random.Random(6).sample(range(1000), 700)
    ip_ints = [
        *random_ip_ints,
        *range(2 * 65536 - 3, 4 * 65536 + 5),
        2**32 - 2,
        2**32 - 1,
    ]
    hosts = list(map(ipaddress.IPv4Address, ip_ints))
    ip_rows = [(str(host),) for host in hosts] + [
        ("255.255.255.255",),
        ("000.2.0.0",),
        ("junk",),
    ]
    assert_rows_equal(
        cidr_cover(table(spark, "ip STRING", ip_rows), "ip"),
        [
            (str(net), int(net[0]), net.num_addresses)
            for net in ipaddress.collapse_addresses(hosts)
        ],
    )


def test_connected_components_merges_long_chain_and_hub_across_chunks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    nodes = [f"n{number}" for number in random.Random(7).sample(range(10**6), 1200)]
    chain_edges = itertools.pairwise(nodes[:700])
    hub_edges = (("hub", node) for node in nodes[700:1190])
    edges = [
        *chain_edges,
        *hub_edges,
        *zip(nodes[1190:1195], nodes[1195:]),
        ("loop", "loop"),
    ]
    assert_rows_equal(
        connected_components(
            table(session, "a STRING, b STRING", edges), chunk_size=100
        ),
        [
            (node, min(component), len(component))
            for node, component in brute_force.components(edges).items()
        ],
    )


def test_pagerank_handles_seeds_that_are_targets_or_dangling_nodes(spark):
    edges = {
        tuple(edge.split(">")) for edge in "s1>a a>s1 a>b b>s2 c>b s3>b s3>a".split()
    }
    edges_df = table(spark, "src STRING, dst STRING", [*edges, ("a", "b")])
    ranks_df = personalized_pagerank(edges_df, col("node").startswith("s"), steps=4)
    expected = brute_force.pagerank(edges, {"s1", "s2", "s3"}, steps=4)
    assert dict(to_tuples(ranks_df.select("node", "score"))) == pytest.approx(
        expected, abs=1e-9
    )
    assert personalized_pagerank(edges_df, lit(False), steps=4).isEmpty()


def test_earliest_arrival_can_take_more_hops_and_enable_downstream_edges(spark):
    direct_path = [("o", "c", 9)]
    longer_path = [("o", "a", 1), ("a", "b", 1), ("b", "c", 2)]
    other_edges = [("c", "d", 5), ("d", "e", 4), ("d", "o", 5), ("x", "y", 1)]
    edges_df = table(
        spark,
        "src STRING, dst STRING, second BIGINT",
        direct_path + longer_path + other_edges,
    )
    arrivals_df = find_earliest_arrivals(edges_df, table(spark, "src STRING", [("o",)]))
    assert_rows_equal(
        arrivals_df.select("node", "min_hops", "second"),
        [("a", 1, 1), ("b", 2, 1), ("c", 1, 2), ("d", 4, 5), ("o", 5, 5)],
    )


def test_each_hop_materializes_only_updated_nodes(spark, monkeypatch):
    chain_edges = [(f"n{hop}", f"n{hop + 1}", hop) for hop in range(5)]
    leaf_edges = [("n0", f"leaf{number}", 0) for number in range(40)]
    edges_df = table(
        spark, "src STRING, dst STRING, second BIGINT", chain_edges + leaf_edges
    )
    row_counts = []
    original_materialize = walks.materialize

    def materialize_spy(df):
        row_counts.append((df := original_materialize(df)).count())
        return df

    monkeypatch.setattr(walks, "materialize", materialize_spy)
    monkeypatch.setattr(walks, "_HOPS_PER_MERGE", 3)
    arrivals_df = find_earliest_arrivals(
        edges_df, table(spark, "src STRING", [("n0",)])
    )
    assert_rows_equal(
        arrivals_df,
        [(node, second, second + 1) for _, node, second in chain_edges + leaf_edges],
    )
    assert row_counts == [45, 41, 1, 1, 1, 44, 1, 0]


@pytest.mark.parametrize("threshold", ["0.35", "0.6", "1"])
def test_find_similar_sets_matches_exact_jaccard_for_small_and_large_sets(
    spark, threshold
):
    rng, sets = random.Random(8), {}
    for group_id, size in enumerate([5, 6, 8, 12, 16, 20, 31, 40, 64, 70, 130, 300]):
        base_items = rng.sample(range(size * 3), size)
        for variant in range(12):
            sampled_items = rng.sample(base_items, max(size - variant * size // 22, 1))
            sets[f"{group_id}-{variant}"] = {
                *sampled_items,
                *rng.sample(range(size * 3), variant * size // 40),
            }
    expected = [
        (a, b, len(x & y), round(len(x & y) / len(x | y), 9))
        for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2)
        if min(len(x), len(y)) >= 5
        and Fraction(len(x & y), len(x | y)) >= Fraction(threshold)
    ]
    members = [(owner, str(item)) for owner, items in sets.items() for item in items]
    members_df = table(
        spark, "owner STRING, item STRING", [*members, *members[:9], ("0-0", None)]
    )
    assert expected
    assert_rows_equal(
        find_similar_sets(members_df, float(threshold), min_size=5), expected
    )
