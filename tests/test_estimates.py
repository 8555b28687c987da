"""Tests comparing sketch-based approximate aggregations with exact results."""

import numpy as np

from tests.support.tables import run_duckdb, to_tuples
from wardlake.plans import feeds
from wardlake.plans.cross_check import with_shared_views

EXACT_SOURCE_COUNTS_SQL = """
SELECT dst_ip, coalesce(event_day, '*'), count(*), count(DISTINCT src_ip)
FROM (SELECT *, strftime(event_time, '%Y-%m-%d') AS event_day FROM audit)
WHERE (src_ip || dst_ip || event_day) IS NOT NULL
GROUP BY dst_ip, ROLLUP (event_day)
"""
SORTED_LAGS_SQL = """
SELECT feed, polled_at::DATE, list_sort(list(date_diff('second', event_time, polled_at)))
FROM (SELECT DISTINCT ON (feed, event_id) * FROM records ORDER BY polled_at, arrival_seq)
WHERE event_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""


def index_by_group(data):
    return {row[:2]: row[2:] for row in to_tuples(data)}


def test_distinct_sources_are_within_tolerance_and_record_counts_are_exact(setting):
    exact = index_by_group(
        run_duckdb(setting[1], with_shared_views(EXACT_SOURCE_COUNTS_SQL))
    )
    estimated = index_by_group(feeds.approx_distinct_sources(*setting))
    assert estimated.keys() == exact.keys()
    expected_records, exact_sources, actual_records, approx_sources = np.array(
        [exact[k] + estimated[k] for k in exact]
    ).T
    errors = abs(approx_sources - exact_sources)
    assert (expected_records == actual_records).all()
    assert (errors <= np.maximum(0.05 * exact_sources, 2)).mean() >= 0.95
    assert (errors <= np.maximum(0.15 * exact_sources, 4)).all()


def test_lag_percentiles_are_observed_values_within_rank_error(setting):
    exact = index_by_group(run_duckdb(setting[1], with_shared_views(SORTED_LAGS_SQL)))
    estimated = index_by_group(feeds.approx_delivery_lag(*setting))
    assert estimated.keys() == exact.keys()
    for group, (count, late_count, *percentiles) in estimated.items():
        (lags,) = exact[group]
        assert (count, late_count) == (len(lags), sum(lag > 3600 for lag in lags))
        for quantile, percentile in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                rank for rank, lag in enumerate(lags, start=1) if lag == percentile
            ]
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )
