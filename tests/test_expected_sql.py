"""Check each query against its reference SQL. Queries without one must return no rows for empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridflow.catalog import all_queries
from gridflow.expected_sql import get_expected_sql
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]

# These queries depend on an intermediate count or partition list, or read back their own output.
EMPTY_INPUT_QUERIES = [
    *(name for name in QUERIES if name not in QUERIES_WITH_SQL),
    "hourly_snapshot",
    "profile_export_columns",
    "select_month_files",
    "resumable_file_snapshots",
    "validate_readings",
    "upsert_readings",
    "cell_load_percentiles",
    "top_countries_per_town",
    "frequent_country_sets",
    "flow_rollup",
    "steps_to_study_area",
    "stream_enriched_readings",
    "stream_surge_alerts",
]

CASES = [
    *((name, "spark", "tiny_folder") for name in QUERIES_WITH_SQL),
    *((name, "awkward_spark", "odd_folder") for name in QUERIES_WITH_SQL),
    *((name, "spark", "empty_folder") for name in EMPTY_INPUT_QUERIES),
]


def check(query, spark, folder):
    result_df = query(spark, folder)
    if expected_sql := get_expected_sql(query):
        assert_matches_sql(result_df, expected_sql, folder)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request):
    """Submit the selected cases to thread pools and yield their futures, keyed by case.

    Cases run concurrently because a single query leaves most cores idle on tables this small. Streaming queries
    use a separate single-threaded pool because PySpark initializes its callbacks lazily without a lock.
    """
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    batch_pool = ThreadPoolExecutor(5)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        (name, *fixtures): (
            stream_pool if name.startswith("stream_") else batch_pool
        ).submit(check, QUERIES[name], *map(request.getfixturevalue, fixtures))
        for name, *fixtures in selected_cases
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()
