"""Load salaries under the declared schema: sequential ids, length limits and decimal amounts."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnull,
    length,
    when,
    zeroifnull,
)

from payscope.functions.numbers import to_decimal
from payscope.loads.cleaning import prepare_main_load
from payscope.loads.ledger import Ledger, last_load_no
from payscope.operators.frames import with_columns_no_pushdown
from payscope.operators.ordered import with_sequential_ids
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.schemas import (
    EUR_TYPE,
    LOAD_NO,
    SALARY_TABLE_COLUMNS,
    TEXT_LIMITS,
    USD_TYPE,
)
from payscope.session import run_concurrently
from payscope.sources.scratch import cached
from payscope.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DeclaredRows:
    """Cleaned rows cast to the declared schema's types. Values are never truncated to fit."""

    typed: DataFrame

    @classmethod
    def of(
        cls, cleaned_df: DataFrame, rate: EuroRate = FALLBACK_RATE
    ) -> "DeclaredRows":
        """Build from cleaned rows. `with_raw_amount` must have been applied before cleaning."""
        usd_amount = to_decimal(col("written_usd"), col("salary_in_usd"), USD_TYPE)
        eur_amount = rate.convert_exactly(col("salary_in_usd")).try_cast(EUR_TYPE)
        usd_df = with_columns_no_pushdown(cleaned_df, {"salary_in_usd": usd_amount})
        return cls(with_columns_no_pushdown(usd_df, {"salary_in_eur": eur_amount}))

    @classmethod
    def of_main_load(
        cls, raw_df: DataFrame, rate: EuroRate = FALLBACK_RATE
    ) -> "DeclaredRows":
        """Build from raw rows, cleaning them and removing outliers as a single batch."""
        return cls.of(
            prepare_main_load(with_raw_amount(raw_df), "row_id", "written_usd").rows,
            rate,
        )

    @property
    def fitting(self) -> DataFrame:
        """The rows that satisfy all schema constraints."""
        return self.typed.filter(coalesce(*_constraint_violations()).isNull()).drop(
            "written_usd"
        )

    @property
    def set_aside(self) -> DataFrame:
        """The rejected rows with their `row_id` and values, one record per invalid column."""
        return self.typed.select(
            "row_id",
            explode(array_compact(array(*_constraint_violations()))).alias(
                "column_name"
            ),
            *TEXT_LIMITS,
            col("written_usd").alias("salary_in_usd"),
        )

    def numbered(self, first: int, *extra_columns: str) -> DataFrame:
        """Return the valid rows with `extra_columns` and ids from `first`, in `row_id` order."""
        numbered_df = with_sequential_ids(self.fitting, "row_id", "id", first)
        return numbered_df.select(*SALARY_TABLE_COLUMNS, *extra_columns)

    @contextmanager
    def cleaned_once(self) -> Iterator["DeclaredRows"]:
        """Cache the rows on the executors for the duration of a `with` block."""
        with cached(self.typed) as cached_df:
            yield DeclaredRows(cached_df)


def with_raw_amount(raw_df: DataFrame) -> DataFrame:
    """Preserve the raw USD string in `written_usd` so it can be rounded to cents exactly."""
    return raw_df.withColumn("written_usd", col("salary_in_usd").cast("string"))


def load_declared(
    raw_df: DataFrame, warehouse: Warehouse, table: str, rate: EuroRate = FALLBACK_RATE
) -> DataFrame:
    """Recreate the table with the declared schema, assigning ids from 1 in `row_id` order.

    Rows that violate a constraint are written to `<table>_set_aside`.
    """
    text_types = {name: f"varchar({limit})" for name, limit in TEXT_LIMITS.items()}
    with DeclaredRows.of_main_load(raw_df, rate).cleaned_once() as rows:
        written_df, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                table,
                rows.numbered(first=1),
                column_types=text_types,
                notes=rate.as_notes(),
            ),
            lambda: warehouse.replace(f"{table}_set_aside", rows.set_aside),
        )
    return written_df


def init_appendable_table(
    initial_df: DataFrame, warehouse: Warehouse, table: str
) -> None:
    """Seed the table with existing salaries as load 0, unless it already has partitions."""
    if not warehouse.partitions(table):
        warehouse.put_partition(table, initial_df, LOAD_NO, 0)


def next_id(warehouse: Warehouse, table: str) -> int:
    """Return the table's maximum id plus one, or 1 if the table is missing or empty."""
    if not warehouse.exists(table):
        return 1
    return warehouse.read(table).agg(zeroifnull(F.max("id")) + 1).first()[0]


def append_load(
    raw_df: DataFrame, warehouse: Warehouse, table: str, rate: EuroRate = FALLBACK_RATE
) -> DataFrame:
    """Append unprocessed rows, continuing the id sequence, and return the updated table.

    Outlier bounds are computed on the new rows only, which are written as one new partition. It is
    registered in the catalog only once fully written, so an interrupted load reruns from scratch.
    """
    ledger = Ledger(warehouse, table, last_load_no(warehouse, table))
    if (new_rows := ledger.new_rows(raw_df)) is not None:
        declared_rows, first_id, _ = run_concurrently(
            warehouse.spark,
            lambda: DeclaredRows.of_main_load(new_rows, rate),
            lambda: next_id(warehouse, table),
            lambda: ledger.record(new_rows),
        )
        write_declared_partition(
            declared_rows, first_id, warehouse, table, ledger.next_no
        )
    return warehouse.read(table).drop(LOAD_NO)


def write_declared_partition(
    declared_rows: DeclaredRows,
    first: int,
    warehouse: Warehouse,
    table: str,
    load_no: int,
    *extra_columns: str,
) -> None:
    """Write a load's partitions: rejected rows to `<table>_set_aside` first, then valid rows."""
    with declared_rows.cleaned_once() as rows:
        numbered_df, _ = run_concurrently(
            warehouse.spark,
            lambda: rows.numbered(first, *extra_columns),
            lambda: warehouse.put_partition(
                f"{table}_set_aside", rows.set_aside, LOAD_NO, load_no
            ),
        )
        warehouse.put_partition(table, numbered_df, LOAD_NO, load_no)


def _constraint_violations() -> list[Column]:
    length_violations = [
        when(length(name) > limit, name) for name, limit in TEXT_LIMITS.items()
    ]
    return length_violations + [
        when(isnull(name), name) for name in ("salary_in_usd", "salary_in_eur")
    ]
