"""End-to-end tests for every catalog query, checked against its equivalent SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from hearthline.catalog import discover_queries, get_equivalent_sql
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    recorded_plans,
    rows,
    run_sql,
)

QUERIES = discover_queries()

# Query results must not depend on any of these settings.
NON_DEFAULT_SETTINGS = {
    **LARGE_TABLE_SETTINGS,
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.files.maxPartitionBytes": "65536",
}

# Expected row counts for reports that return a fixed set of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_numeric_profile": 9,
    "approx_outlier_fences": 5,
    "cleaning_funnel": 9,
    "dashboard_export": 9,
    "dom_distribution": 8,
    "enrichment_coverage": 2,
    "feature_check": 7,
    "iqr_fences": 5,
    "market_analysis_export": 10,
    "market_summary": 1,
    "numeric_profile": 17,
    "outlier_flag_summary": 7,
    "outlier_impact": 6,
    "quality_flag_summary": 19,
}
HEADER_REPORTS = ("extract_file_counts", "extract_schema_profile")

# Physical operators that compare all row pairs, call Python per row or buffer a whole group in memory.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "partial_percentile(",
)


class QueryResult(NamedTuple):
    folder: str
    columns: list[str]
    rows: list[tuple]
    plans: list[str]


def submit_queries(request, spark, folder, settings):
    """Submit the queries selected for the requesting test class and yield their futures by name.

    The queries run concurrently because on small tables they spend most of their time waiting.
    Their results share one list of all plans executed so far, including those of jobs and micro-batches.
    """

    def run_query(name):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, folder)
        return QueryResult(folder, result_df.columns, rows(result_df), plans)

    query_names = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.cls is request.cls
    }
    with recorded_plans() as plans:
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def assert_plans_scale(result):
    while result.plans:
        plan = result.plans.pop()
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan


def assert_matches_sql(name, result):
    sql = get_equivalent_sql(QUERIES[name])
    if sql:
        expected_columns, expected_rows = run_sql(sql, result.folder)
        assert result.columns == expected_columns
        assert_same_rows(result.rows, expected_rows)


@pytest.mark.parametrize("name", QUERIES)
class TestOnSamples:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, data_root):
        yield from submit_queries(request, spark, f"{data_root}/sf0.01", {})

    def test_result(self, results, name):
        result = results[name].result()
        assert result.rows
        assert_matches_sql(name, result)

    def test_every_plan_scales(self, results, name):
        assert_plans_scale(results[name].result())


@pytest.mark.parametrize("name", QUERIES)
class TestOnAwkwardTablesPlannedAsLarge:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, data_root, tmp_path_factory):
        folder = write_edge_case_tables(
            f"{data_root}/sf0.001", tmp_path_factory.mktemp("awkward")
        )
        yield from submit_queries(request, spark, folder, NON_DEFAULT_SETTINGS)

    def test_result(self, results, name):
        result = results[name].result()
        assert result.rows
        assert_matches_sql(name, result)

    def test_every_plan_scales(self, results, name):
        assert_plans_scale(results[name].result())


@pytest.mark.parametrize("name", QUERIES)
class TestWithoutRecords:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, data_root, tmp_path_factory):
        folder = write_empty_tables(
            f"{data_root}/sf0.001", tmp_path_factory.mktemp("empty")
        )
        yield from submit_queries(request, spark, folder, {})

    def test_result(self, results, name):
        result = results[name].result()
        if name in HEADER_REPORTS:
            assert_matches_sql(name, result)
        else:
            assert len(result.rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
