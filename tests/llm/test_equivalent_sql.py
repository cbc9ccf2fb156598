"""Check the exact corpus queries against equivalent SQL run in DuckDB."""

import duckdb
import pytest

from playerpulse.llm import equivalent_sql, queries
from playerpulse.sources.dataset import table_path
from tests.support import assert_same_table, get_data_dir


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.near_duplicates, "documents", equivalent_sql.NEAR_DUPLICATES_SQL),
        (queries.url_verdicts, "pages", equivalent_sql.URL_VERDICTS_SQL),
    ],
    ids=["near_duplicates", "url_verdicts"],
)
def test_query_matches_sql(spark, query, table, sql):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        assert_same_table(
            query(spark, data_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )
