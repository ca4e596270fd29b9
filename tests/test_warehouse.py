"""Test that catalog and JDBC writes leave tables consistent, even when interrupted."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from payscope.session import session_setting
from payscope.sources import scratch
from payscope.sources.database import Database, DatabaseLoadError
from payscope.sources.warehouse import ForeignTableError, SchemaMismatchError, Warehouse
from tests.helpers import assert_same_rows, data_files, stopped_at


def test_table_can_be_replaced_from_itself_and_queried_by_name(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace(
        "numbers", original_df.filter("id > 0"), notes={"why": "it's \\ fewer"}
    )
    assert_same_rows(
        spark.sql(f"SELECT * FROM {warehouse.database}.numbers"), [(1,), (2,)]
    )
    assert warehouse.notes("numbers") == {"why": "it's \\ fewer"}


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(SparkRuntimeException):
        warehouse.replace("numbers", failing_df)
    assert warehouse.read("numbers").count() == 2
    assert warehouse.replace("numbers", spark.range(5)).count() == 5


def test_interrupted_table_swap_is_rolled_back(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with stopped_at(Warehouse, "_rename", "numbers__new"):
        Warehouse(spark, warehouse.database).replace("numbers", spark.range(5))
    assert warehouse.read("numbers").count() == 2
    assert warehouse.replace("numbers", spark.range(5)).count() == 5


def test_read_during_table_swap_sees_consistent_snapshot(spark, warehouse):
    reader = Warehouse(spark, warehouse.database)
    rename = Warehouse._rename
    snapshots = []

    def rename_then_read(self, table: str, new_name: str) -> None:
        rename(self, table, new_name)
        snapshots.append((reader.read("numbers"), reader.notes("numbers")))

    warehouse.replace("numbers", spark.range(2))
    with patch.object(Warehouse, "_rename", rename_then_read):
        assert (
            warehouse.replace("numbers", spark.range(5), notes={"n": "5"}).count() == 5
        )
    assert [(df.count(), notes) for df, notes in snapshots] == [
        (2, {}),
        (5, {"n": "5"}),
    ]


def test_existing_reader_is_unaffected_by_replace(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    snapshot_df = spark.newSession().table(warehouse.full_name("numbers"))
    assert warehouse.replace("numbers", spark.range(5)).count() == 5
    assert snapshot_df.count() == 2


def test_partition_can_be_overwritten_or_emptied(spark, warehouse):
    warehouse.put_partition("numbers", spark.range(2), "part", "a")
    original_files = data_files(warehouse, "numbers")
    for n_rows in (5, 3, 0):
        warehouse.put_partition(
            "numbers", spark.range(n_rows), "part", "{b}: 100%/it's"
        )
        assert warehouse.read("numbers").count() == 2 + n_rows
    assert original_files <= data_files(warehouse, "numbers")
    assert set(warehouse.partitions("numbers")) == {"a", "{b}: 100%/it's"}


def test_partition_write_rejects_schema_mismatch(spark, warehouse):
    warehouse.put_partition("numbers", spark.range(2), "part", 1)
    with pytest.raises(SchemaMismatchError):
        warehouse.put_partition("numbers", spark.range(2).toDF("other"), "part", 2)


def test_failed_write_leaves_partition_unchanged(spark, warehouse):
    warehouse.put_partition("numbers", spark.range(2), "part", 1)
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(SparkRuntimeException):
        warehouse.put_partition("numbers", failing_df, "part", 1)
    assert warehouse.read("numbers").count() == 2


def test_partition_overwrite_from_same_table_can_be_retried(spark, warehouse):
    def overwrite_partitions():
        updated_df = (
            warehouse.read("numbers")
            .filter("part = 1")
            .withColumn("id", col("id") + 10)
        )
        warehouse.put_partitions("numbers", updated_df, "part", [1, 2])

    warehouse.replace(
        "numbers", spark.range(3).selectExpr("id", "id AS part"), partition_by="part"
    )
    with stopped_at(Warehouse, "_point", "numbers"):
        overwrite_partitions()
    overwrite_partitions()
    assert_same_rows(warehouse.read("numbers"), [(0, 0), (11, 1)])


def test_compaction_does_not_affect_readers_or_other_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, "merging", f"{tmp_path}/a folder, 100%41")
    rename = Warehouse._rename
    snapshots = []
    files = []

    def rename_then_read(self, table: str, new_name: str) -> None:
        rename(self, table, new_name)
        snapshots.append(self.read("numbers").select("id").collect())

    for part in (0, 1, 2, 3):
        warehouse.put_partition(
            "numbers", spark.range(9 * part, 9 * part + 9), "part", part
        )
        files.append(data_files(warehouse, "numbers"))
    reader_rdd = (
        spark.newSession().table(warehouse.full_name("numbers")).select("id").rdd
    )
    with patch.object(Warehouse, "_rename", rename_then_read):
        warehouse.merge_partitions("numbers", "part", 1, 3)
    for rows in (*snapshots, reader_rdd.collect()):
        assert_same_rows(rows, spark.range(36))
    assert len(snapshots) == 2 and warehouse.partitions("numbers") == ["0", "3"]
    assert len(data_files(warehouse, "numbers") ^ files[0]) == 1


def test_cleanup_deletes_only_files_from_current_run(spark, warehouse):
    def get_input_paths(df) -> list[Path]:
        return [Path(file.removeprefix("file:")) for file in df.inputFiles()]

    v1_files = get_input_paths(warehouse.replace("numbers", spark.range(1)))
    next_run = Warehouse(spark, warehouse.database)
    v2_files = get_input_paths(next_run.replace("numbers", spark.range(2)))
    v3_files = get_input_paths(next_run.replace("numbers", spark.range(3)))
    assert next_run.replace("numbers", spark.range(4)).count() == 4
    assert all(file.exists() for file in v1_files) and not any(
        file.exists() for file in v2_files
    )
    unused_dirs = {f"file:{files[0].parent}" for files in (v1_files, v3_files)}
    assert set(next_run.unused_folders("numbers")) == unused_dirs


def test_managed_table_is_never_dropped(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.full_name("numbers"))
    with pytest.raises(ForeignTableError):
        warehouse.replace("numbers", spark.range(5))
    assert warehouse.read("numbers").count() == 2


def test_database_location_supports_special_characters(spark, tmp_path):
    location = tmp_path / "pay 100% é"
    warehouse = Warehouse(spark, "oddly_placed", str(location))
    warehouse.replace(
        "numbers", spark.range(2).selectExpr("id", "id AS part"), partition_by="part"
    )
    warehouse.put_partition("numbers", spark.range(3), "part", 1)
    assert warehouse.read("numbers").count() == 4
    assert list(tmp_path.iterdir()) == [location]


def test_reading_unknown_table_raises(warehouse):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.read("unknown")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_jdbc_replace_overwrites_table_and_preserves_strings(spark):
    database = Database.from_settings(spark)
    rows = [
        ("", 1.5),
        (None, -2.0),
        ("📈\r\n" * 20_000, 1e300),
        ("same ", None),
        ("same ", None),
    ]
    database.replace("pay", spark.range(3))
    database.replace("pay", spark.createDataFrame(rows, "title string, usd double"))
    assert_same_rows(database.read("pay", "usd", 0, 100), rows)
    assert [name for name, _ in database.columns("pay")] == ["title", "usd"]


def test_jdbc_replace_aborts_on_row_count_mismatch(spark):
    database = Database.from_settings(spark)
    with patch.object(Database, "_count", side_effect=[4, 3]):
        database.replace("counted", spark.range(3))
    with patch.object(Database, "_count", return_value=9), pytest.raises(
        DatabaseLoadError
    ):
        database.replace("counted", spark.range(5))
    assert database.read("counted", "id", 0, 0).count() == 3


def test_jdbc_settings_are_read_from_session_or_environment(spark, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("PAYSCOPE_JDBC_PASSWORD", "made-up")
    with session_setting(
        spark, "spark.payscope.jdbc.url", "jdbc:postgresql://db.invalid/pay"
    ):
        database = Database.from_settings(spark)
    assert (database.url, database.password) == (
        "jdbc:postgresql://db.invalid/pay",
        "made-up",
    )
    assert "made-up" not in repr(database)


def test_missing_jdbc_url_raises(spark, monkeypatch):
    monkeypatch.delenv("PAYSCOPE_JDBC_URL", raising=False)
    with session_setting(spark, "spark.payscope.jdbc.url", ""), pytest.raises(
        ValueError
    ):
        Database.from_settings(spark)


def test_uses_configured_jdbc_driver(spark):
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    with session_setting(spark, "spark.payscope.jdbc.driver", driver):
        database = Database.from_settings(spark)
    database.replace("by_class", spark.range(3))
    assert (
        database.jdbc_class == driver
        and database.read("by_class", "id", 0, 0).count() == 3
    )
