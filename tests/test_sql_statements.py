"""Test each query that has a reference SQL statement against DuckDB's result for it."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from foldwood.plans.catalogue import get_named_sql
from tests.support import assert_same_rows

STATEMENTS = get_named_sql()

# Queries that switch to a different plan when their input exceeds a size threshold.
SIZE_DEPENDENT_STATEMENTS = [
    "assembled_feature_vectors",
    "balance_rows_ingest",
    "best_split_by_rig",
    "category_index",
    "class_counts",
    "contiguous_fold_assignment",
    "fold_train_test_sets",
    "leaf_counts_merge",
    "manifest_schema_inference",
    "one_hot_new_passengers",
    "split_gains",
    "stream_split_gains",
    "stream_tree_monitoring",
    "tree_route",
    "tree_rules",
]


@pytest.fixture(scope="module")
def results(tables, request):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda name: tables.query(name).toArrow(), name)
            for name in dict.fromkeys(selected_queries)
        }


def get_normalized_types(table: pa.Table) -> list[str]:
    return [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def assert_matches_statement(actual, tables, name):
    expected = tables.sql(STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert get_normalized_types(actual) == get_normalized_types(expected)
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(tables, results, name):
    assert_matches_statement(results[name].result(), tables, name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_STATEMENTS)
def test_large_input_plan_matches_reference_sql(odd, tiny_limits, name):
    assert_matches_statement(odd.query(name).toArrow(), odd, name)


@pytest.mark.parametrize(
    "name", ["best_split_by_rig", "stream_split_gains", "assembled_feature_vectors"]
)
def test_unexpected_labels_and_categories_match_reference_sql(stray, name):
    assert_matches_statement(stray.query(name).toArrow(), stray, name)
