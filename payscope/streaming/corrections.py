"""Apply a stream of corrections to the salary table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from payscope.loads.corrections import (
    CHANGE_ORDER,
    get_invalid_corrections,
    get_latest_changes,
    get_valid_changes,
    with_euros,
)
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.schemas import SALARY_TABLE_COLUMNS
from payscope.session import run_concurrently
from payscope.sources.warehouse import Warehouse
from payscope.streaming.revisions import PARTITION_COLUMN, MergeOnReadTable
from payscope.streaming.runner import append_batch, start_stream


def apply_corrections(
    snapshot_df: DataFrame,
    corrections_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    rate: EuroRate = FALLBACK_RATE,
    every: str | None = None,
) -> StreamingQuery:
    """Apply streaming corrections to a `MergeOnReadTable` initialized from `snapshot_df`.

    Each id resolves to its latest change, and deleted rows are retained as tombstones, so a
    late-arriving correction cannot overwrite a newer one or restore a deleted row. Invalid
    corrections are written to `<table>_invalid`.
    """
    salary_table = MergeOnReadTable(
        warehouse, table, "id", CHANGE_ORDER, visible="sets_row"
    )

    def prepare_changes(df: DataFrame) -> DataFrame:
        changes_df = with_euros(get_latest_changes(get_valid_changes(df)), rate)
        return changes_df.select(*SALARY_TABLE_COLUMNS, *CHANGE_ORDER, "sets_row")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = get_invalid_corrections(batch_df)
        run_concurrently(
            warehouse.spark,
            lambda: salary_table.revise(
                prepare_changes(batch_df).withColumn(PARTITION_COLUMN, lit(0)), batch_id
            ),
            lambda: append_batch(warehouse, f"{table}_invalid", invalid_df, batch_id),
        )

    # Snapshot rows have a null changed_at, so any correction takes precedence.
    initial_df = snapshot_df.withColumn("sets_row", lit(True)).to(
        prepare_changes(corrections_df).schema
    )
    salary_table.create(initial_df, shown=SALARY_TABLE_COLUMNS)
    if not warehouse.partitions(salary_table.base):
        salary_table.add_part(initial_df, 0)
    return start_stream(corrections_df, write_batch, warehouse, table, every)
