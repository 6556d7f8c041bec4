"""Check that every named query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from tallyloom.queries.catalog import all_queries, sql_of
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_of(query)
}

ONE_PER_DATA_SET = (
    "category_totals",
    "extract_records",
    "word_count",
    "commercial_ratio",
    "producer_airtime",
    "host_sessions",
    "sum_delimited_numbers",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, awkward_dir),
        sql_of(QUERIES_WITH_SQL[name]),
        awkward_dir,
    )


@pytest.mark.parametrize("name", ONE_PER_DATA_SET)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, sample_dir),
        sql_of(QUERIES_WITH_SQL[name]),
        sample_dir,
    )


def test_preview_returns_five_source_rows(spark, awkward, awkward_dir):
    preview_rows = all_queries()["tally_preview"](spark, awkward_dir).collect()
    assert len(preview_rows) == 5
    assert set(map(tuple, preview_rows)) <= set(awkward["candy_counts"])
