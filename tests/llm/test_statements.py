"""Corpus queries return the same rows as their DuckDB reference SQL, where it exists."""

import duckdb
import pytest

from tests.comparison import assert_same_rows
from tillroll.llm import queries, statements
from tillroll.llm.tables import SCHEMAS
from tillroll.sources.tables import get_table_path

STATEMENTS = {
    queries.url_verdicts: statements.URL_VERDICTS,
    queries.site_line_dedup: statements.SITE_LINE_DEDUP,
    queries.nearest_embeddings: statements.NEAREST_EMBEDDINGS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, medium_data, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(medium_data, name)).create_view(name)
        assert_same_rows(query(spark, medium_data), connection.sql(STATEMENTS[query]))
