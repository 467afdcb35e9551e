"""Tests comparing each analysis with its reference SQL on recorded, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tagtide.plans.catalog import analyses
from tagtide.plans.statements import load_sql_statements
from tests.awkward import generate_edge_case_tables
from tests.builders import write_dataset
from tests.comparison import assert_matches_sql

ANALYSES = analyses()
STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def row_counts(
    request, spark, recorded, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Yield a row-count future per selected case. Cases run concurrently as each uses few cores."""
    dataset_dirs = {
        "recorded": recorded,
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }

    def check_analysis(name: str, dataset: str) -> int:
        result = ANALYSES[name](spark, dataset_dirs[dataset])
        if name not in STATEMENTS:
            return result.toArrow().num_rows
        return assert_matches_sql(result, STATEMENTS[name], dataset_dirs[dataset])

    selected_tests = [
        item for item in request.session.items if "row_counts" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check_analysis, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ANALYSES)
@pytest.mark.parametrize("tables", ["awkward", "recorded", "empty"])
def test_analysis_returns_expected_result(row_counts, name, tables):
    row_count = row_counts[name, tables].result()
    assert row_count <= 1 if tables == "empty" else row_count > 0


def test_every_sql_statement_has_matching_analysis():
    assert STATEMENTS.keys() <= ANALYSES.keys()
