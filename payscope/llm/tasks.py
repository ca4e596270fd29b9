"""Helpers for running vectorized code in Spark tasks on chunks of bounded size."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import payscope
from payscope.llm.arrays import run_offsets
from payscope.llm.worker_memory import with_memory_release
from payscope.session import session_setting
from payscope.sources.folders import NewFolder
from payscope.sources.scratch import materialize, shared_folder

CHUNK_SIZE = 2 * 2**20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, whether or not it is installed there."""
    package_dir = Path(payscope.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = NewFolder(spark, shared_folder(spark), prefix="payscope-code-")
        folder.remove_at_exit()
        spark.sparkContext.addPyFile(
            folder.write_file("payscope-code.zip", zip_buffer.getvalue())
        )
        _shipped_contexts.add(spark.sparkContext)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize a large intermediate with zstd compression and clean up its shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df, compression="zstd")


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Slice texts or lists into chunks of at most `size` elements, not counting each first value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy() + np.int64(1)
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(np.cumsum(lengths) // size).tolist())
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[Column],
    result_ddl: str,
) -> DataFrame:
    """Add the columns in `result_ddl`, such as `"n bigint, ok boolean"`, without a shuffle.

    `func` receives one Arrow array per input, chunked by the size of the first, and returns the
    values of each result column. Other columns stay in the JVM, and Spark can still prune them.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(result_ddl)
    fields = list(to_arrow_type(schema))

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch.field(0)):
                columns = zip(func(*batch[chunk].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_release(process_chunks(batches))

    input_struct = struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    temp_col = unused_column_name(df)
    # Wrap the UDF in `explode` so it runs once, however many downstream filters use its results.
    result_df = df.select(
        "*", explode(array(compute_udf(input_struct))).alias(temp_col)
    )
    return result_df.drop(*schema.names).select("*", f"{temp_col}.*").drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    result_ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields the values of each column in `result_ddl`."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = pa.schema(list(to_arrow_type(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(*column)
                for column in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(
        lambda batches: with_memory_release(process_batches(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    result_ddl: str,
) -> DataFrame:
    """Group by integer `keys` and apply `func` to each sorted group. Callers must bound group size.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        current_key, group_batches = None, []
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*key_columns).tolist()):
                group_key = [column[start] for column in key_columns]
                if group_batches and group_key != current_key:
                    yield from func(pa.concat_batches(group_batches))
                    group_batches = []
                current_key = group_key
                group_batches.append(batch[start:end])
        if group_batches:
            yield from func(pa.concat_batches(group_batches))

    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_batches(partitioned_df, process_groups, result_ddl)
