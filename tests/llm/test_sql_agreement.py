import duckdb
import pyarrow as pa
import pytest

from linkcast.llm import queries, queries_sql
from tests.support import assert_same_rows

SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    assert_same_rows(query(spark, data_dir), pa.table(connection.sql(SQL[query])))
