"""Test source mixing against target sizes computed in pure Python."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.support.tables import assert_rows_equal, table, to_tuples
from wardlake.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def reference_target_sizes(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in uncapped
            if size_per_weight * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(16)
    counts = {
        "hot": 900,
        "B": 150,
        "a": 70,
        "": 3,
        None: 200,
        "é": 130,
        "😀": 40,
        "￮": 110,
    }
    doc_specs = [
        (s, int(rng.lognormvariate(3.5, 1.2)))
        for s, n in counts.items()
        for _ in range(n)
    ]
    doc_specs += [("void", 0), ("single", 3000)]
    return [
        (n, "w " * size or None, source) for n, (source, size) in enumerate(doc_specs)
    ]


def test_tilted_sampling_rates_and_copy_counts_approximate_targets(large_spark, rows):
    docs = table(large_spark, DOCUMENT_SCHEMA, rows)
    by_source = defaultdict(list)
    for row in plan_mix(docs, assign_cyclic_weights(docs)).collect():
        assert row.size == len((rows[row.doc_id][1] or "").split())
        assert (
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 3
        )
        assert row.taken == row.copies * row.size
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(rows)

    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_target_sizes(sizes).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-3
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-9 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_depends_on_seed_but_not_on_partitioning(spark, rows):
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    weights = assign_cyclic_weights(docs)
    plan = plan_mix(docs, weights)
    copies = dict(to_tuples(plan.select("doc_id", "copies")))
    assert_rows_equal(
        plan_mix(docs.repartition(7), weights).select("doc_id", "copies"),
        copies.items(),
    )
    assert (
        dict(to_tuples(plan_mix(docs, weights, seed=1).select("doc_id", "copies")))
        != copies
    )
    assert_rows_equal(
        apply_mix(docs, plan), Counter({row: copies[row[0]] for row in rows}).elements()
    )


def test_custom_weights_with_length_independent_rates(spark):
    doc_specs = [("a", 10), ("a", 30), ("b", 20), ("b", 20), ("b", 0), ("unlisted", 80)]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "w " * size, s) for n, (s, size) in enumerate(doc_specs)],
    )
    weights = table(
        spark, "source STRING, weight DOUBLE", [("a", 1.0), ("b", 3.0), ("gone", 9.0)]
    )
    plan = plan_mix(docs, weights, share=0.5, length_power=0)
    assert_rows_equal(
        plan.select("doc_id", "rate"), enumerate([0.5, 0.5, 1.5, 1.5, 1.0, 0.0])
    )


def rates_by_bisection(sizes, target):
    def compute_rates(tilt):
        return [math.exp(min(tilt * size, math.log(3))) for size in sizes]

    low, high = -50.0, 50.0
    for _ in range(80):
        mid = (low + high) / 2
        is_below_target = (
            sum(rate * size for rate, size in zip(compute_rates(mid), sizes))
            < target - 1e-6
        )
        low, high = (mid, high) if is_below_target else (low, mid)
    return compute_rates(high)


def test_newton_solver_rates_match_bisection(spark, rows):
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    by_source = defaultdict(list)
    for row in (
        plan_mix(docs, assign_cyclic_weights(docs)).filter("target > 0").collect()
    ):
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        expected = rates_by_bisection(
            [row.size for row in source_rows], source_rows[0].target
        )
        assert [row.rate for row in source_rows] == pytest.approx(expected, abs=5e-3)
