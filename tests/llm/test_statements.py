"""Check that corpus queries return the same rows as their reference SQL, where it exists."""

import duckdb
import pytest

from framecast.llm.queries import near_duplicate_classes, web_archive_round_trip
from framecast.statements import build_query
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "table"),
    [(near_duplicate_classes, "documents"), (web_archive_round_trip, "pages")],
)
def test_query_matches_reference_sql(spark, medium_dir, query, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(build_query(query.__name__)).to_arrow_table()
    actual = query(spark, medium_dir)
    assert actual.columns == expected.schema.names
    assert_same_rows(actual, expected)
