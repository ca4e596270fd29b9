"""A merge-on-read table for streaming upserts whose cost scales with changes, not table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from payscope.sources.warehouse import Warehouse
from payscope.streaming.runner import MICRO_BATCH, get_compaction_interval

PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A view named `table` that merges `<table>_base` with the change log `<table>_changes`.

    For each `key`, the view returns the row with the highest `version` if it satisfies `visible`.
    Micro-batches append updates to the change log, which is periodically compacted into the
    affected base partitions. Compaction is idempotent, so it is safe to interrupt at any point.
    """

    warehouse: Warehouse
    table: str
    key: str
    version: Sequence[str]
    visible: str = "true"

    @property
    def base(self) -> str:
        """Name of the base table, partitioned by `part`."""
        return f"{self.table}_base"

    @property
    def changes(self) -> str:
        """Name of the change log table, partitioned by micro-batch. Rows include their `part`."""
        return f"{self.table}_changes"

    def create(self, template_df: DataFrame, shown: Sequence[str]) -> None:
        """Create both tables from the schema of `template_df`, and a view of the `shown` columns."""
        template_df = template_df.withColumn(PARTITION_COLUMN, lit(0))
        self.warehouse.create(self.base, template_df, partition_by=PARTITION_COLUMN)
        changes_template_df = template_df.withColumn(MICRO_BATCH, lit(0))
        self.warehouse.create(
            self.changes, changes_template_df, partition_by=MICRO_BATCH
        )
        view_sql = (
            f"SELECT {', '.join(shown)} FROM ({self._folded()}) WHERE {self.visible}"
        )
        self.warehouse.create_view(self.table, view_sql)

    def add_part(self, df: DataFrame, partition: int) -> None:
        """Write new rows as a partition of the base table."""
        self.warehouse.put_partition(self.base, df, PARTITION_COLUMN, partition)

    def revise(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's changes to the change log and run compaction if it is due."""
        self.warehouse.put_partition(self.changes, changes_df, MICRO_BATCH, batch_id)
        compaction_interval = get_compaction_interval(self.warehouse)
        if (batch_id + 1) % compaction_interval:
            return
        partition_rows = (
            self.warehouse.read(self.changes)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        )
        if changed_partitions := [row[PARTITION_COLUMN] for row in partition_rows]:
            merged_df = self.warehouse.spark.sql(self._folded()).filter(
                col(PARTITION_COLUMN).isin(changed_partitions)
            )
            self.warehouse.put_partitions(
                self.base, merged_df, PARTITION_COLUMN, changed_partitions
            )
        # Retain the latest changes for one more compaction cycle, for readers still on the old base.
        logged_batch_ids = map(int, self.warehouse.partitions(self.changes))
        expired_batch_ids = [
            logged_id
            for logged_id in logged_batch_ids
            if logged_id <= batch_id - compaction_interval
        ]
        self.warehouse.drop_partitions(self.changes, MICRO_BATCH, expired_batch_ids)

    def _folded(self) -> str:
        """Build the merge SQL. Only changed keys are aggregated; the rest go through an anti join."""
        base_table, changes_table = map(
            self.warehouse.full_name, (self.base, self.changes)
        )
        columns = self.warehouse.read(self.base).columns
        ordering_columns = [
            *self.version,
            *(name for name in columns if name not in self.version),
        ]
        select_list = ", ".join(columns)
        changed_keys_sql = f"(SELECT DISTINCT {self.key} FROM {changes_table})"
        return f"""
            SELECT {select_list} FROM {base_table} ANTI JOIN {changed_keys_sql} USING ({self.key})
            UNION ALL
            SELECT {", ".join(f"latest.{name}" for name in columns)} FROM (
                SELECT max(struct({", ".join(ordering_columns)})) AS latest FROM (
                    SELECT {select_list} FROM {base_table} SEMI JOIN {changed_keys_sql} USING ({self.key})
                    UNION ALL
                    SELECT {select_list} FROM {changes_table})
                GROUP BY {self.key})"""
