"""Tests for the built-in corpus queries on typical, edge-case and empty tables."""

import duckdb
import pytest

from lastleg.catalog import discover_queries
from lastleg.specs import load_sql_spec
from tests.comparison import assert_same_rows
from tests.llm.corpus import edge_case_texts

QUERIES = discover_queries("llm")
QUERIES_WITH_SQL = ("exact_duplicate_groups", "near_duplicate_groups")
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - set(QUERIES_WITH_SQL))


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_spec(request, spark, name, data):
    data_dir = request.getfixturevalue(data)
    result = QUERIES[name](spark, data_dir)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.execute(load_sql_spec("llm", name))
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result.collect(), expected.fetchall())


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_empty_result(spark, empty_corpus_dir, name):
    assert QUERIES[name](spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_handles_edge_case_rows(spark, odd_corpus_dir, name):
    rows = QUERIES[name](spark, odd_corpus_dir).collect()
    if name == "nearest_neighbours":
        assert list(map(tuple, rows)) == [(0, 1, 1, 4.0)]
    else:
        assert len([row for row in rows if row.asDict().get("piece", 0) == 0]) == len(
            edge_case_texts()
        )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_null_rows_with_conflicting_columns(spark, null_corpus_dir, name):
    rows = QUERIES[name](spark, null_corpus_dir).collect()
    assert len(rows) == (0 if name == "nearest_neighbours" else 3)
    assert not any("own" in tuple(row) for row in rows)
