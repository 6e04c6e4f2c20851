"""Check that jobs expressible in SQL return the same rows as their reference queries."""

import duckdb
import pytest

from millwright.llm import queries, sql
from tests.comparison import assert_same_rows

REFERENCE_SQL = {
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    queries.deduplicated_passages: sql.DEDUPLICATED_PASSAGES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
        )
    assert_same_rows(
        job(spark, sample_dir), connection.sql(REFERENCE_SQL[job]).to_arrow_table()
    )
