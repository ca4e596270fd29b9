"""Read and overwrite relational database tables over JDBC."""

import os
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from payscope.sources.scratch import materialize_with_metrics

SETTING_PREFIX = "spark.payscope.jdbc."
ENVIRONMENT_PREFIX = "PAYSCOPE_JDBC_"
DEFAULT_CONNECTIONS = 4
_JDBC_BATCH_SIZE = 2_000
_MAX_ATTEMPTS = 3


class DatabaseLoadError(RuntimeError):
    """Raised when the loaded row count does not match the source row count."""


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from all executors. `connections` caps concurrent connections."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    jdbc_class: str | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build an instance from the `url`, `user`, `password`, `connections` and `driver` settings.

        Each setting is read from the Spark config (e.g. `spark.payscope.jdbc.url`), falling back
        to the environment (e.g. `PAYSCOPE_JDBC_URL`). Only the URL is required.
        """

        def get_setting(name: str) -> str | None:
            conf_value = spark.conf.get(SETTING_PREFIX + name, None)
            return conf_value or os.environ.get(ENVIRONMENT_PREFIX + name.upper())

        if not get_setting("url"):
            raise ValueError(
                f"Set {SETTING_PREFIX}url to a database that all executors can reach"
            )
        connections = int(get_setting("connections") or DEFAULT_CONNECTIONS)
        connection_args = map(get_setting, ("url", "user", "password"))
        return cls(spark, *connection_args, connections, get_setting("driver"))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, leaving it unchanged on failure.

        Each task commits independently, so a task retried after executor loss can insert
        duplicates. The data is therefore loaded into a staging table, which is swapped in only
        if its row count matches. Otherwise the load is retried.
        """
        staging_table = f"{_validate_table_name(table)}__new"
        df, metrics = materialize_with_metrics(df, n=count("*"))
        expected_count = metrics["n"]
        writer = df.repartition(self.connections).write.format("jdbc").mode("overwrite")
        for _ in range(_MAX_ATTEMPTS):
            writer.options(
                **self._options(staging_table), batchsize=_JDBC_BATCH_SIZE
            ).save()
            actual_count = self._count(staging_table)
            if actual_count == expected_count:
                self._swap(staging_table, table)
                return
        raise DatabaseLoadError(
            f"{expected_count} rows were sent for {table}, but {actual_count} arrived"
        )

    def read(
        self, table: str, partition_column: str, lower_bound: float, upper_bound: float
    ) -> DataFrame:
        """Read the table in parallel. The bounds set the partition ranges and do not filter rows."""
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(table), fetchsize=_JDBC_BATCH_SIZE)
            .options(
                partitionColumn=partition_column,
                lowerBound=_clamp_bound(lower_bound),
                upperBound=_clamp_bound(upper_bound),
            )
            .load()
        )

    def columns(self, table: str) -> list[tuple[str, str]]:
        """Return column names and types from JDBC metadata; empty if the table does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            result_set = metadata.getColumns(
                None, connection.getSchema(), stored_name, None
            )
            columns = []
            while result_set.next():
                if result_set.getString("TABLE_NAME") == stored_name:
                    columns.append(
                        (
                            result_set.getString("COLUMN_NAME"),
                            result_set.getString("TYPE_NAME"),
                        )
                    )
            return columns

    def _count(self, table: str) -> int:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _swap(self, staging_table: str, table: str) -> None:
        is_derby = self.url.startswith("jdbc:derby:")
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        statements = [f"DROP TABLE {table}"] if self.columns(table) else []
        with self._connection() as connection:
            for statement in [*statements, rename_sql.format(staging_table, table)]:
                connection.createStatement().executeUpdate(statement)

    def _options(self, table: str) -> dict:
        options = {
            "url": self.url,
            "dbtable": _validate_table_name(table),
            "numPartitions": self.connections,
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {name: value for name, value in options.items() if value}

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a connection in a transaction that commits on success and rolls back on error."""
        if self.jdbc_class:
            jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.jdbc_class)
        connect = self.spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, self.user, self.password)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", table):
        raise ValueError(
            f"A table name has only small letters, digits and '_', not {table!r}"
        )
    return table


def _clamp_bound(value: float) -> int:
    return int(max(-(2**62), min(2**62, value)))
