"""Tests that each corpus job with a reference SQL query returns the same result as that query."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payscope.llm import jobs, statements
from tests.helpers import query_duckdb, assert_same_rows

SQL_BY_JOB = {
    jobs.substring_dedup: statements.SUBSTRING_DEDUP_SQL,
    jobs.minhash_dedup: statements.MINHASH_DEDUP_SQL,
    jobs.quality_rules: statements.QUALITY_RULES_SQL,
    jobs.embedding_dedup: statements.EMBEDDING_DEDUP_SQL,
}
EDGE_CASE_VECTORS = [
    None,
    [],
    [0, 0],
    [1, None],
    [1, math.nan],
    [1, math.inf],
    [1, 2],
    [2, 4.1],
    [2, 1],
]


@pytest.fixture(scope="module")
def tables(sample_dir, texts) -> dict[str, pa.Table]:
    """Sample tables extended with edge-case texts and vectors."""
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")
    edge_case_rows = [
        {"embedding": vector, "label": label}
        for vector in EDGE_CASE_VECTORS
        for label in (1, None)
    ]
    edge_case_rows = [
        row | {"vec_id": -1 - i} for i, row in enumerate(edge_case_rows * 2)
    ]
    return {
        "documents": pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        "embeddings": pa.concat_tables(
            [embeddings, pa.Table.from_pylist(edge_case_rows, embeddings.schema)]
        ),
    }


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, tables, tmp_path, job):
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    expected = query_duckdb(SQL_BY_JOB[job], sample_dir, **tables)
    actual = job(spark, str(tmp_path)).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
