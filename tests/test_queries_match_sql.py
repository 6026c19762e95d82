"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyweir.queries.listing import discover_queries
from tests.comparing import assert_matches_sql, connect_duckdb

QUERIES = {name: query for name, query in discover_queries().items() if query.sql}

# Queries that switch execution strategy for skewed groups or large lookup tables.
SIZE_ROUTED_QUERIES = [
    "batch_null_gate",
    "category_distribution",
    "category_drift",
    "category_spelling_variants",
    "content_duplicates",
    "feed_freshness",
    "feed_range_check",
    "id_gaps",
    "incremental_upsert",
    "iterative_outlier_clipping",
    "key_conflicts",
    "lineage_failure_impact",
    "lineage_rebuild_order",
    "quartile_outliers",
    "record_version_history",
    "rule_table_checks",
    "stream_batch_completion",
    "stream_deduplicate",
    "summary_rollup",
    "table_write_history",
    "top_values_per_feed",
    "trailing_outliers",
    "value_drift",
    "write_outages",
]

# Queries that pre-scan large tables to find candidate duplicates.
PRE_SCAN_QUERIES = [
    "catalog_quality_scorecard",
    "duplicate_rows",
    "feed_daily_quality",
    "feed_freshness",
    "quarantine_load",
    "trailing_outliers",
]

CASES = [
    *(
        (name, "spark", dir_fixture)
        for dir_fixture in ("sample_dir", "odd_dir", "empty_dir")
        for name in QUERIES
    ),
    *((name, "crowded_spark", "odd_dir") for name in SIZE_ROUTED_QUERIES),
    *((name, "busy_spark", "sample_dir") for name in PRE_SCAN_QUERIES),
]


def compare(name, session, folder):
    query = QUERIES[name]
    assert_matches_sql(
        query.run(session, str(folder)), connect_duckdb(folder), query.sql
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(compare, case[0], *map(request.getfixturevalue, case[1:]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(case, comparisons):
    comparisons[case].result()
