"""Idempotent catalog table writes that are safe to retry after an interruption.

Each write goes to a new directory, and the catalog location is updated once the write completes.
Readers therefore never see a partially written table or partition, a table can be overwritten with
data derived from itself, and no data files are moved, which would require a copy on object stores.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from typing import TypeVar
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from payscope.sources.folders import Folder, NewFolder
from payscope.sources.scratch import shared_folder

_PROPERTY_PREFIX = "payscope."

Answer = TypeVar("Answer")


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema does not match the target table's schema."""


class ForeignTableError(ValueError):
    """Raised for a non-external table, as dropping it would delete files we do not own."""


class Warehouse:
    """A Spark catalog database that holds job output tables.

    Tables are external, and any Spark user can query them as `<database>.<table>`. Each table
    supports a single writer and concurrent readers, since reads never modify the catalog.
    Data written by this instance is deleted once it has been superseded twice. Data from earlier
    runs stays on disk and is listed by `unused_folders`.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
        )
        database_info = spark.sql(
            f"DESCRIBE DATABASE {_quote_identifier(database)}"
        ).collect()
        self.location = unquote(dict(database_info)["Location"])
        self._own_content: dict[tuple, list[NewFolder]] = {}
        self._own_layouts: dict[str, tuple] = {}

    @classmethod
    def trial(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty sandbox database in the checkpoint directory, isolated from real tables."""
        database = f"payscope_trial_{uuid.uuid4().hex}"
        return cls(spark, database, f"{shared_folder(spark)}/{database}")

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def folder(self, name: str) -> str:
        """Return a path under the database location for a table, stream checkpoint or model."""
        return f"{self.location}/{name}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        return any(map(self._in_catalog, _candidate_table_names(table)))

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, including other sessions' writes. Raise if it is missing."""

        def refresh_and_read(full_name: str) -> DataFrame:
            self.spark.catalog.refreshTable(full_name)
            return self.spark.table(full_name)

        return self._look_up(table, refresh_and_read)

    def partitions(self, table: str) -> list[str]:
        """Return the partition values as strings; empty if the table does not exist."""
        return [
            unquote(row.partition.partition("=")[2])
            for row in self._show("PARTITIONS", table)
        ]

    def notes(self, table: str) -> dict[str, str]:
        """Return the table properties set by `replace`; empty if the table does not exist."""
        return {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in self._show("TBLPROPERTIES", table)
            if key.startswith(_PROPERTY_PREFIX)
        }

    def unused_folders(self, table: str) -> list[str]:
        """List directories with superseded or incomplete data. Call only with no active writer."""
        files = self.read(table).inputFiles() if self.exists(table) else []
        referenced_names = {name for file in files for name in file.split("/")}
        versions = Folder(self.spark, self.folder(table)).entries()
        orphan_paths = [
            self.folder(f"{table}/{name}")
            for name in versions
            if name not in referenced_names
        ]
        return [
            location
            for location in orphan_paths
            if Folder(self.spark, location).entries()
        ]

    def create(
        self, table: str, template_df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create an empty table with the schema of `template_df` if it does not exist."""
        if not self._recover(table):
            folder = NewFolder(self.spark, self.folder(table))
            self._declare(table, dict(template_df.dtypes), folder, partition_by)

    def create_view(self, name: str, query: str) -> None:
        """Create a permanent view if it does not exist."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.full_name(name)} AS {query}")

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        column_types: Mapping[str, str] | None = None,
        file_format: str = "parquet",
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df`, store `notes` as table properties, and return the table.

        `column_types` overrides the DataFrame's types with narrower ones, such as `varchar(50)`.
        """
        table_exists = self._recover(table)
        if table_exists:
            self._require_external(table)
        folder = self._write(table, df, partition_by, file_format)
        dtypes = {**dict(df.dtypes), **(column_types or {})}
        table_spec = (list(dtypes.items()), partition_by, file_format, notes)
        if (
            table_exists
            and not partition_by
            and self._own_layouts.get(table) == table_spec
        ):
            self._relocate(table, folder)
        else:
            self._own_layouts.pop(table, None)
            with self._swapping(table) as staging_table:
                self._declare(
                    staging_table, dtypes, folder, partition_by, file_format, notes
                )
            self._own_layouts[table] = table_spec
        self._supersede(table, None, folder)
        return self.spark.table(self.full_name(table))

    def put_partition(
        self, table: str, df: DataFrame, column: str, value: str | int
    ) -> None:
        """Overwrite the partition `column = value` with `df`, even if `df` is empty.

        Other partitions are unaffected, so writing a new value is an idempotent append.
        """
        df = df.drop(column)
        self._prepare(table, df.withColumn(column, lit(value)), column)
        folder = self._write(table, df)
        self._point(table, column, {value: folder.location})
        self._supersede(table, value, folder)

    def put_partitions(
        self, table: str, df: DataFrame, column: str, values: Sequence[int]
    ) -> None:
        """Overwrite the given partitions in a single pass over `df`, which must contain `column`.

        This is not atomic across partitions: an interruption may leave only some of them updated.
        """
        self._prepare(table, df, column)
        folder = self._write(table, df, column)
        self._point(
            table, column, {v: f"{folder.location}/{column}={v}" for v in values}
        )
        for value in values:
            self._supersede(table, value, folder)

    def merge_partitions(self, table: str, column: str, first: int, last: int) -> None:
        """Compact partitions `first` through `last` into full-sized files in partition `last`.

        Intended for tables written by `put_partition`. The whole partition list is swapped at
        once, so neither concurrent reads nor interruptions result in duplicate or missing rows.
        The old files are retained for in-flight readers.
        """
        self._recover(table)
        self._require_external(table)
        df = self.read(table)
        compacted_df = (
            df.filter(col(column).between(first, last)).drop(column).hint("rebalance")
        )
        other_partitions = [
            value
            for value in map(int, self.partitions(table))
            if not first <= value <= last
        ]
        locations = {
            value: self._partition_location(table, column, value)
            for value in other_partitions
        }
        locations[last] = self._write(table, compacted_df).location
        with self._swapping(table) as staging_table:
            table_root = NewFolder(self.spark, self.folder(table))
            self._declare(
                staging_table,
                dict(df.dtypes),
                table_root,
                column,
                notes=self.notes(table),
            )
            self._point(staging_table, column, locations)

    def drop_partitions(self, table: str, column: str, values: Sequence[int]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        if values:
            self._require_external(table)
            partition_specs = ", ".join(
                f"PARTITION ({_quote_identifier(column)} = {value})" for value in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} DROP IF EXISTS {partition_specs}"
            )

    def _prepare(self, table: str, df: DataFrame, column: str) -> None:
        """Create the partitioned table if needed and validate `df` against its schema."""
        self.create(table, df, partition_by=column)
        expected = self.spark.table(self.full_name(table)).drop(column).dtypes
        actual = df.drop(column).dtypes
        if actual != expected:
            raise SchemaMismatchError(
                f"Table {table} has columns {expected}, but the rows {actual}"
            )

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> NewFolder:
        folder = NewFolder(self.spark, self.folder(table))
        df.write.save(
            folder.location, file_format, mode="append", partitionBy=partition_by
        )
        return folder

    def _declare(
        self,
        table: str,
        dtypes: Mapping[str, str],
        folder: Folder,
        partition_by: str | None,
        file_format: str = "parquet",
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Register the directory in the catalog as an external table."""
        columns_ddl = ", ".join(
            f"{_quote_identifier(name)} {dtype}" for name, dtype in dtypes.items()
        )
        clauses = [
            f"CREATE TABLE {self.full_name(table)} ({columns_ddl}) USING {file_format}"
        ]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({_quote_identifier(partition_by)})")
        if notes:
            properties = (
                f"{_quote_literal(_PROPERTY_PREFIX + k)} = {_quote_literal(v)}"
                for k, v in notes.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(properties)})")
        self.spark.sql(
            " ".join([*clauses, f"LOCATION {_quote_literal(folder.location)}"])
        )
        if partition_by and folder.entries():
            self.spark.catalog.recoverPartitions(self.full_name(table))

    def _point(
        self, table: str, column: str, locations: Mapping[str | int, str]
    ) -> None:
        """Set the catalog location for each partition value, adding any missing partitions."""
        alter_sql = f"ALTER TABLE {self.full_name(table)}"
        for value, location in locations.items():
            partition_spec = (
                f"PARTITION ({_quote_identifier(column)} = {_quote_literal(value)})"
            )
            self.spark.sql(
                f"{alter_sql} ADD IF NOT EXISTS {partition_spec} LOCATION {_quote_literal(location)}"
            )
            self.spark.sql(
                f"{alter_sql} {partition_spec} SET LOCATION {_quote_literal(location)}"
            )

    def _partition_location(self, table: str, column: str, value: int) -> str:
        partition = (
            f"{self.full_name(table)} PARTITION ({_quote_identifier(column)} = {value})"
        )
        partition_info = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {partition}"
        ).collect()
        # The last "Location" row is the table's; the partition's is the one before it.
        return [row.data_type for row in partition_info if row.col_name == "Location"][
            -2
        ]

    @contextmanager
    def _swapping(self, table: str) -> Iterator[str]:
        """Yield a staging table name, then swap that table in for `table` when the block succeeds."""
        staging_table = f"{table}__new"
        backup_table = f"{table}__old"
        self._drop(staging_table)
        yield staging_table
        if self._in_catalog(table):
            self._drop(backup_table)
            self._rename(table, backup_table)
        self._rename(staging_table, table)
        self._drop(backup_table)

    def _relocate(self, table: str, folder: Folder) -> None:
        """Update the table location atomically, so even plain SQL readers are not disrupted."""
        location = _quote_literal(folder.location)
        self.spark.sql(f"ALTER TABLE {self.full_name(table)} SET LOCATION {location}")

    def _supersede(
        self, table: str, partition: str | int | None, folder: NewFolder
    ) -> None:
        """Record a new version and expire old ones, retaining the previous for in-flight readers."""
        versions = [*self._own_content.get((table, partition), []), folder]
        self._own_content[table, partition] = versions[-2:]
        retained_versions = [
            version
            for history in list(self._own_content.values())
            for version in history
        ]
        for expired_version in versions[:-2]:
            if expired_version not in retained_versions:
                expired_version.remove()

    def _recover(self, table: str) -> bool:
        """Roll back any interrupted swap and return whether the table exists. For writers only."""
        if self._in_catalog(table):
            return True
        if has_backup := self._in_catalog(f"{table}__old"):
            self._rename(f"{table}__old", table)
        return has_backup

    def _look_up(self, table: str, read_fn: Callable[[str], Answer]) -> Answer:
        """Call `read_fn` with the table's current name, tolerating a concurrent swap."""
        *candidate_names, fallback_name = _candidate_table_names(table)
        for name in candidate_names:
            with suppress(AnalysisException):
                return read_fn(self.full_name(name))
        return read_fn(self.full_name(fallback_name))

    def _show(self, metadata_type: str, table: str) -> list[Row]:
        if not self.exists(table):
            return []
        return self._look_up(
            table, lambda name: self.spark.sql(f"SHOW {metadata_type} {name}").collect()
        )

    def _in_catalog(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.full_name(table)} RENAME TO {self.full_name(new_name)}"
        )

    def _drop(self, table: str) -> None:
        """Drop an external table from the catalog without deleting its files."""
        if self._in_catalog(table):
            self._require_external(table)
            self.spark.sql(f"DROP TABLE {self.full_name(table)}")

    def _require_external(self, table: str) -> None:
        if self.spark.catalog.getTable(self.full_name(table)).tableType != "EXTERNAL":
            raise ForeignTableError(f"{self.full_name(table)} is not an external table")


def _candidate_table_names(table: str) -> tuple[str, ...]:
    """Return the names to try: the table, its mid-swap backup, and the table again if the swap ends."""
    return table, f"{table}__old", table


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
