"""Track processed rows so each landed row is loaded exactly once, regardless of batching.

Loads are numbered. Before modifying the target table, a load records its input rows in its own
partition of `<table>_taken`. These entries are committed only once the target table carries the
same load number, so entries from an interrupted load are ignored and later overwritten.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from payscope.operators.frames import FINGERPRINT_COLUMNS, fingerprint, require_columns
from payscope.schemas import LOAD_FIELDS, LOAD_NO
from payscope.sources.scratch import materialize_with_metrics
from payscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_IDENTIFYING_FIELDS = ("batch_id", "received_at", *LOAD_FIELDS)


def last_load_no(warehouse: Warehouse, table: str) -> int:
    """Return the table's highest partition number, or 0 if it has no partitions."""
    return max(map(int, warehouse.partitions(table)), default=0)


@dataclass(frozen=True)
class Ledger:
    """Record of the rows processed by a table's loads, up to and including `last_no`."""

    warehouse: Warehouse
    table: str
    last_no: int

    @property
    def next_no(self) -> int:
        """The next load number."""
        return self.last_no + 1

    def new_rows(self, raw_df: DataFrame) -> DataFrame | None:
        """Return the unprocessed rows, or None if earlier loads exist and processed them all.

        A row with a known `row_id` but changed values is treated as new, and a warning is logged.
        """
        require_columns(raw_df, ["row_id"])
        if not self.last_no:
            return raw_df
        processed_df = self.warehouse.read(f"{self.table}_taken").filter(
            col(LOAD_NO) <= self.last_no
        )
        new_df = _row_checksums(raw_df).join(
            processed_df, ["row_id", "checksum"], "anti"
        )
        new_df, metrics = materialize_with_metrics(
            new_df, n=count("*"), least=F.min("row_id")
        )
        if not metrics["n"]:
            logger.info("Earlier loads of %s took all these rows", self.table)
            return None
        # Row IDs are mostly increasing, so this filter lets the scans skip nearly all older rows.
        is_recent = col("row_id") >= metrics["least"]
        if n_changed := new_df.join(
            processed_df.filter(is_recent), "row_id", "semi"
        ).count():
            message = "%d rows for %s have a known row_id but other values, and are loaded as new"
            logger.warning(message, n_changed, self.table)
        return raw_df.filter(is_recent).join(new_df, "row_id", "semi")

    def record(self, df: DataFrame) -> None:
        """Record the rows as processed under the next load number."""
        ledger_table = f"{self.table}_taken"
        self.warehouse.put_partition(
            ledger_table, _row_checksums(df), LOAD_NO, self.next_no
        )


def _row_checksums(raw_df: DataFrame) -> DataFrame:
    checksum = fingerprint(
        [name for name in _IDENTIFYING_FIELDS if name in raw_df.columns]
    )
    return raw_df.select("row_id", checksum[FINGERPRINT_COLUMNS[0]].alias("checksum"))
