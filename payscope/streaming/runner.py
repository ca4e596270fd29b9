"""Utilities for running streaming queries that write micro-batches to a warehouse.

If a query stops mid-batch, Spark replays that micro-batch with the same batch number and rows.
Every job here writes batches idempotently, usually by overwriting the partition for that batch
number. Together, these provide exactly-once semantics.

No job sets a watermark, because late-arriving rows must never be dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from payscope.operators.frames import build_time_range_filter
from payscope.operators.skew import shuffle_partitions
from payscope.session import session_setting
from payscope.sources.scratch import cached, scratch_scope
from payscope.sources.warehouse import Warehouse

MICRO_BATCH = "micro_batch"
COMPACT_EVERY_SETTING = "spark.payscope.compactEvery"
DEFAULT_COMPACT_EVERY = 100

# Micro-batches with this many rows already produce well-sized files and are not worth compacting.
_FULL_BATCH_ROWS = 1_000_000


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    table: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query that writes to a table, or resume it from its checkpoint.

    If `every` is a trigger interval such as `"1 minute"`, the query keeps running. Otherwise it
    stops after processing all available data. Scratch tables are removed after each micro-batch.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_no)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder(f"_checkpoints/{table}"))
        .trigger(**trigger)
        .start()
    )


def publish_aggregate(
    agg_df: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Overwrite the table with a low-cardinality streaming aggregate after each micro-batch."""

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(table, batch_df)

    warehouse.create(table, agg_df)
    # Each shuffle partition needs a state store, and streams do not coalesce small partitions.
    spark = warehouse.spark
    n_partitions = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    with session_setting(spark, "spark.sql.shuffle.partitions", n_partitions):
        return start_stream(
            agg_df, overwrite_table, warehouse, table, every, output_mode="complete"
        )


def create_batch_partitioned_table(
    warehouse: Warehouse, table: str, columns: str
) -> None:
    """Create a table partitioned by micro-batch if it does not exist."""
    empty_df = warehouse.spark.createDataFrame([], f"{columns}, {MICRO_BATCH} int")
    warehouse.create(table, empty_df, partition_by=MICRO_BATCH)


def get_compaction_interval(warehouse: Warehouse) -> int:
    """Return the number of micro-batches between compactions of small partitions."""
    return int(
        warehouse.spark.conf.get(COMPACT_EVERY_SETTING, str(DEFAULT_COMPACT_EVERY))
    )


def read_before_batch(warehouse: Warehouse, table: str, batch_no: int) -> DataFrame:
    """Read earlier micro-batches, excluding any output from a previous attempt at this one."""
    return warehouse.read(table).filter(col(MICRO_BATCH) < batch_no)


def append_batch(
    warehouse: Warehouse, table: str, rows: DataFrame, batch_no: int
) -> None:
    """Write a micro-batch to its partition, periodically compacting small earlier ones first."""
    interval = get_compaction_interval(warehouse)
    if batch_no % interval == 0:
        first, last = batch_no - interval, batch_no - 1
        n_batches = sum(
            first <= int(partition) <= last for partition in warehouse.partitions(table)
        )
        if n_batches > 1:
            n_rows = (
                warehouse.read(table)
                .filter(col(MICRO_BATCH).between(first, last))
                .count()
            )
            if n_rows < n_batches * _FULL_BATCH_ROWS:
                warehouse.merge_partitions(table, MICRO_BATCH, first, last)
    warehouse.put_partition(table, rows, MICRO_BATCH, batch_no)


def append_deduplicated(
    rows: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    table: str,
    batch_no: int,
) -> None:
    """Append rows, deduplicating by key against earlier micro-batches.

    The first key must be a timestamp; rows where it is null are always treated as new. Keys are
    also stored in `<table>_seen`, a narrow table sorted by time, which is scanned only for the
    time ranges in the batch.
    """
    seen_table = f"{table}_seen"
    timestamp_col = keys[0]
    if batch_no == 0:
        append_batch(warehouse, table, rows, batch_no)
    else:
        _compact_seen_keys(keys, warehouse, seen_table, batch_no)
        with cached(rows):
            seen_keys = read_before_batch(warehouse, seen_table, batch_no)
            seen_keys = seen_keys.filter(
                build_time_range_filter(rows, timestamp_col, timestamp_col)
            )
            # Semi-join first so Spark can broadcast a small batch instead of shuffling the table.
            duplicate_keys = seen_keys.join(rows, list(keys), "left_semi")
            new_rows = rows.join(duplicate_keys, list(keys), "left_anti").select(
                *rows.columns
            )
            append_batch(warehouse, table, new_rows, batch_no)
    appended = warehouse.read(table).filter(
        (col(MICRO_BATCH) == batch_no) & isnotnull(timestamp_col)
    )
    warehouse.put_partition(
        seen_table, appended.select(*keys).orderBy(*keys), MICRO_BATCH, batch_no
    )


def _compact_seen_keys(
    keys: Sequence[str], warehouse: Warehouse, table: str, batch_no: int
) -> None:
    """Periodically compact the latest partitions. An interruption at worst duplicates some keys."""
    interval = get_compaction_interval(warehouse)
    if batch_no % interval == 0:
        first, last = batch_no - interval, batch_no - 1
        merged = (
            warehouse.read(table)
            .filter(col(MICRO_BATCH).between(first, last))
            .select(*keys)
        )
        warehouse.put_partition(table, merged.orderBy(*keys), MICRO_BATCH, last)
        warehouse.drop_partitions(table, MICRO_BATCH, range(first, last))
