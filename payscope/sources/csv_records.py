"""Extraction of salary records from CSV chunks, resolving columns by each file's header."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from payscope.functions.csv_text import split_fields, unquote
from payscope.functions.text import as_written, lower_case
from payscope.operators.frames import alias_columns
from payscope.operators.skew import shuffle_partitions
from payscope.schemas import LOAD_FIELDS, REQUIRED_FIELDS, SOURCE_FIELDS
from payscope.sources.csv_files import FILE_COLUMNS
from payscope.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class CsvLayout:
    """The columns to extract from a file, and those required for the file to be accepted.

    With `any_case`, header names are lowercased first, and a file with duplicate names is
    rejected. Otherwise names must match exactly, and the first of any duplicates is used.
    """

    columns: tuple[str, ...]
    required: tuple[str, ...]
    any_case: bool = False

    def names(self, header: Column) -> Column:
        """Return the header names, normalized for comparison."""
        return transform(header, lower_case) if self.any_case else header

    def absent(self, header: Column) -> Column:
        """Return the required columns missing from the header."""
        return array_except(lit(list(self.required)), self.names(header))

    def rejection(self, header: Column) -> Column:
        """Return the rejection reason for a file with this header, or null if it is accepted."""
        reason = when(header.isNull(), "unreadable")
        if self.any_case:
            has_duplicates = size(array_distinct(self.names(header))) < size(header)
            reason = reason.when(has_duplicates, "clashing_columns")
        return reason.when(size(self.absent(header)) > 0, "missing_columns")


LOAD_LAYOUT = CsvLayout(columns=LOAD_FIELDS, required=LOAD_FIELDS)
FULL_LAYOUT = CsvLayout(columns=SOURCE_FIELDS, required=REQUIRED_FIELDS, any_case=True)


@dataclass(frozen=True)
class ExtractResult:
    """The result of one extraction pass. Both DataFrames read from the shared scratch directory.

    `files` has one row per file, with its `header`, `absent_columns` and rejection `reason`, if
    any. `records` has `file_id`, `record_no` and the values of each record.
    """

    files: DataFrame
    records: DataFrame
    n_files: int
    n_accepted: int

    @property
    def rejected_files(self) -> DataFrame:
        """The rejected files and their rejection reasons."""
        rejected = self.files.filter(isnotnull("reason"))
        return rejected.select("file_id", "file_name", "reason", "absent_columns")

    @property
    def counted_files(self) -> DataFrame:
        """The files with their record counts in `n_records`."""
        counts = self.records.groupBy("file_id").agg(count("*").alias("n_records"))
        return self.files.join(counts, "file_id", "left").fillna(0, ["n_records"])


def extract(
    chunks: DataFrame, layout: CsvLayout = LOAD_LAYOUT, file_details: Sequence[str] = ()
) -> ExtractResult:
    """Validate the files and extract the layout's columns from the accepted ones in one pass.

    Values keep their original text. Missing values and fields absent from a file or short record
    are null. `file_details` lists extra chunk columns to include in the file metadata.
    """

    def extract_columns(records: DataFrame) -> DataFrame:
        indexed_columns = enumerate(layout.columns)
        fields = {name: get("fields", col("places")[i]) for i, name in indexed_columns}
        return (
            records.withColumns(fields)
            .withColumns({name: unquote(col(name)) for name in fields})
            .withColumns({name: as_written(col(name)) for name in fields})
        )

    return _parse_once(chunks, layout, isnull("reason"), extract_columns, file_details)


def extract_records(chunks: DataFrame, layout: CsvLayout = LOAD_LAYOUT) -> DataFrame:
    """Run `extract` and return only the records."""
    return extract(chunks, layout).records


def check_files(chunks: DataFrame, layout: CsvLayout = LOAD_LAYOUT) -> DataFrame:
    """Report each file's status, header and counts of records with too few or too many fields."""
    is_readable = isnotnull("header")
    field_diff = size("fields") - col("n_names")
    result = _parse_once(
        chunks, layout, is_readable, lambda df: df.withColumn("surplus", field_diff)
    )
    count_exprs = {
        "n_records": count("*"),
        "n_short": count_if(col("surplus") < 0),
        "n_long": count_if(col("surplus") > 0),
    }
    counts = result.records.groupBy("file_id").agg(*alias_columns(count_exprs))
    return result.files.join(counts, "file_id", "left").select(
        "file_id",
        coalesce("reason", lit("ok")).alias("verdict"),
        col("header").alias("header_names"),
        "absent_columns",
        *(when(is_readable, zeroifnull(name)).alias(name) for name in count_exprs),
    )


def _parse_once(
    chunks: DataFrame,
    layout: CsvLayout,
    should_parse: Column,
    add_columns: Callable[[DataFrame], DataFrame],
    file_details: Sequence[str] = (),
) -> ExtractResult:
    """Materialize a row per file and record, using `add_columns` to derive columns from `fields`.

    Chunks flagged `crowded` are materialized unparsed, then repartitioned for a second step.
    """
    header = col("header")
    offset = col("first_record_no")
    record_no = col("record_no")
    column_indices = array(
        *[array_position("names", column) - 1 for column in layout.columns]
    )
    rejection = {"reason": coalesce("fault", layout.rejection(header))}
    validated = chunks.withColumns({"names": layout.names(header), **rejection})
    missing_columns = layout.absent(header).alias("absent_columns")
    is_deferred = col("crowded") & (offset > 0)
    file_metadata = struct(
        *FILE_COLUMNS, *file_details, "header", "reason", missing_columns
    )
    prepared = validated.select(
        "file_id",
        offset,
        column_indices.cast("array<int>").alias("places"),
        array_size(header).alias("n_names"),
        when(offset == 0, file_metadata).alias("file"),
        when(should_parse & is_deferred, col("records")).alias("later"),
        when(should_parse & ~is_deferred, col("records")).alias("records"),
    )

    def parse_chunks(df: DataFrame) -> DataFrame:
        position = zeroifnull("pos")
        exploded = df.select("*", posexplode_outer("records"))
        rows = add_columns(exploded.withColumn("fields", split_fields(col("col"))))
        chunk_metadata = {
            name: when(position == 0, col(name)) for name in ("file", "places")
        }
        has_content = isnotnull("pos") | isnotnull("later") | (offset == 0)
        rows = rows.filter(has_content).withColumns(
            {"record_no": offset + position, **chunk_metadata}
        )
        return rows.drop("first_record_no", "records", "pos", "col", "fields")

    parsed, metrics = materialize_with_metrics(
        parse_chunks(prepared),
        n_files=count("file"),
        n_rejected=count("file.reason"),
        n_put_off=count("later"),
    )
    value_columns = parsed.drop(*prepared.columns, "record_no").columns
    records = parsed.filter((record_no > 0) & isnull("later")).select(
        "file_id", record_no, *value_columns
    )
    if metrics["n_put_off"]:
        deferred = parsed.filter(isnotnull("later")).withColumns(
            {"records": col("later"), "later": lit(None), "first_record_no": record_no}
        )
        deferred = deferred.repartition(
            shuffle_partitions(deferred.sparkSession), "file_id", offset
        )
        records = records.union(
            materialize(parse_chunks(deferred).select(*records.columns))
        )
    files = parsed.filter(record_no == 0).select("file.*")
    n_files = metrics["n_files"]
    return ExtractResult(files, records, n_files, n_files - metrics["n_rejected"])
