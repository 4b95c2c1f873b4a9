"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from holdfast.runtime import map_concurrently
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import assert_distributed

PACKAGES = "churn dashboard explain features ingest journeys plans quality streaming uplift".split()


def get_queries_with_reference_sql():
    """Yield a test case for each query with a same-named constant in its package's ``sql`` module."""
    for package in PACKAGES:
        queries = import_module(f"holdfast.{package}.queries")
        for name, statement in vars(import_module(f"holdfast.{package}.sql")).items():
            query = getattr(queries, name.lower(), None)
            if (
                name.isupper()
                and getattr(query, "__module__", None) == queries.__name__
            ):
                yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.parametrize(("query", "statement"), list(get_queries_with_reference_sql()))
def test_query_matches_reference_sql(
    spark, awkward_dir, sample_dir, empty_dir, stored_plans, query, statement
):
    def assert_matches_reference(folder: str) -> None:
        try:
            result = query(spark, folder)
            assert_distributed(result, *stored_plans)
            assert_same_rows(result, run_sql(folder, statement))
        except Exception as exc:
            exc.add_note(f"on the tables in {folder}")
            raise

    map_concurrently(
        spark, assert_matches_reference, [awkward_dir, sample_dir, empty_dir]
    )
