"""Test helpers for comparing results and computing expected values with DuckDB."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import udf

from payscope.plans.catalog import get_all_jobs
from payscope.sources.warehouse import Warehouse
from tests.made_up import INPUT_SCHEMAS, to_arrow_table

# Hot-key row threshold per data directory. The edge-case tables exercise the skew-handling paths.
GROUP_LIMITS = {"sample_dir": 200_000, "odd_dir": 40}


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], values: list
) -> list:
    """Apply a column expression to each value and return the results."""
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(expression(df["value"])).collect()]


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    """Group the values of (key, value) pairs by key."""
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def query_duckdb(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL against the tables in `data_dir`, replacing any that are given in `overrides`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS.keys() - overrides.keys():
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def running_jobs(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> Iterator[dict]:
    """Yield futures keyed by job name. Jobs run concurrently, which is cheap on small inputs."""

    def run_job(name: str) -> pa.Table:
        return get_all_jobs()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {name: pool.submit(run_job, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def data_files(warehouse: Warehouse, table: str) -> set[str]:
    return set(warehouse.read(table).inputFiles())


def scratch_files(spark: SparkSession) -> set[Path]:
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob(
            "payscope-scratch-*/*.parquet"
        )
    )


def count_scratch_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def with_read_counter(df: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that counts evaluations of a string column."""
    n_reads = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: n_reads.add(1) or value, "string", useArrow=False)
    return df.withColumn(column, counting_udf.asNondeterministic()(column)), n_reads


def report_text(warehouse: Warehouse, table: str) -> str:
    (file,) = data_files(warehouse, table)
    return Path(file.removeprefix("file:")).read_bytes().decode()


@contextmanager
def stopped_at(owner: type, method: str, table: str) -> Iterator[None]:
    """Inject a failure when `method` is called for `table`, and assert that the block raises it."""
    original = getattr(owner, method)

    def fail_on_table(self, name, *args, **kwargs):
        if name == table:
            raise RuntimeError("stopped on purpose")
        return original(self, name, *args, **kwargs)

    with patch.object(owner, method, fail_on_table), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def as_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted
