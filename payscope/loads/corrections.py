"""Apply a change feed of corrections to the salary table and track row history.

Corrections may arrive out of order or more than once. For each id, the valid correction with the
latest `changed_at` is applied; ties are broken by the highest `correction_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from payscope.functions.text import cleaned
from payscope.operators.frames import union_all
from payscope.operators.ordered import next_value, running_sum, with_window_scans
from payscope.operators.skew import find_hot_keys
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.schemas import EUR_TYPE, LOAD_FIELDS, SALARY_TABLE_COLUMNS
from payscope.session import run_concurrently
from payscope.sources.warehouse import Warehouse

CHANGE_ORDER = ("changed_at", "correction_id")


def get_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the deduplicated invalid corrections, with the validation error in `fault`."""
    return (
        corrections.withColumn("fault", _validation_error())
        .filter(col("fault").isNotNull())
        .distinct()
    )


def get_valid_changes(corrections: DataFrame) -> DataFrame:
    """Return valid corrections keyed by `id`, with title and level cleaned. Duplicates are kept."""
    return (
        corrections.filter(_validation_error().isNull())
        .withColumns(
            {name: cleaned(col(name)) for name in ("job_title", "experience_level")}
        )
        .select(
            col("salary_id").alias("id"),
            *CHANGE_ORDER,
            (col("change_kind") == "upsert").alias("sets_row"),
            *LOAD_FIELDS,
        )
    )


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change for each combination of `id` and any `extra_keys`.

    Partial aggregation within each task prevents skew from hot ids.
    """
    latest = F.max(struct(*CHANGE_ORDER, "sets_row", *LOAD_FIELDS))
    return (
        changes.groupBy("id", *extra_keys)
        .agg(latest.alias("latest"))
        .select("id", *extra_keys, "latest.*")
    )


def with_euros(changes: DataFrame, rate: EuroRate) -> DataFrame:
    """Add `salary_in_eur`, cast to the salary table's type. It is null for deletes."""
    eur_amount = rate.convert_exactly(col("salary_in_usd")).cast(EUR_TYPE)
    return changes.withColumn("salary_in_eur", when(col("sets_row"), eur_amount))


def apply_changes(
    salaries: DataFrame, changes: DataFrame, rate: EuroRate = FALLBACK_RATE
) -> DataFrame:
    """Apply the upserts and deletes from `get_valid_changes` to the salaries."""
    upserts = with_euros(get_latest_changes(changes).filter("sets_row"), rate)
    unchanged_df = salaries.join(changes.select("id").distinct(), "id", "left_anti")
    return union_all(unchanged_df, upserts).select(*SALARY_TABLE_COLUMNS)


def merge_corrections(
    initial_df: DataFrame,
    corrections: DataFrame,
    warehouse: Warehouse,
    table: str,
    rate: EuroRate = FALLBACK_RATE,
) -> DataFrame:
    """Idempotently merge corrections into the table, seeding it from `initial_df` if absent.

    Invalid corrections are written to `<table>_invalid`.
    """
    current_df = warehouse.read(table) if warehouse.exists(table) else initial_df
    merged_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            table, apply_changes(current_df, get_valid_changes(corrections), rate)
        ),
        lambda: warehouse.replace(
            f"{table}_invalid", get_invalid_corrections(corrections)
        ),
    )
    return merged_df


def build_row_history(initial_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each row and its validity period.

    The initial row is an id's first version, and each upsert adds another. A version is closed by
    the id's next change, whether an upsert or a delete.
    """
    changes = get_valid_changes(corrections)
    initial_versions = initial_df.select(
        "id", *LOAD_FIELDS, lit(True).alias("sets_row")
    )
    # Initial rows have a null changed_at, so they sort first.
    events = with_window_scans(
        union_all(initial_versions, changes.distinct()),
        keys=["id"],
        order=CHANGE_ORDER,
        scans={
            "version_no": running_sum(col("sets_row").cast("bigint")),
            "valid_to": next_value(col("changed_at")),
        },
        hot=find_hot_keys(changes, ["id"]),
    )
    valid_from = col("changed_at").alias("valid_from")
    return events.filter("sets_row").select(
        "id", "version_no", "correction_id", valid_from, "valid_to", *LOAD_FIELDS
    )


def _validation_error() -> Column:
    change_kind = col("change_kind")
    upsert_error = (
        when(isnull("job_title"), "no_job_title")
        .when(isnull("experience_level"), "no_experience_level")
        .when(
            isnull("salary_in_usd") | (col("salary_in_usd") <= 0), "salary_not_positive"
        )
    )
    return (
        when(isnull("salary_id"), "no_salary_id")
        .when(isnull("changed_at"), "no_changed_at")
        .when(change_kind == "upsert", upsert_error)
        .when(~change_kind.eqNullSafe("delete"), "unknown_change_kind")
    )
