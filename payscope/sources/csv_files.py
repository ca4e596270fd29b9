"""Readers for CSV files stored in a directory, a table of file texts or a table of byte blocks.

Each reader returns a DataFrame of *chunks*, each holding consecutive records from one file:

    file_id, file_name, arrived_at
    digest           hash of the file's decompressed content
    fault            why the file cannot be read; null if it can
    header           the file's column names; null if it cannot be read
    first_record_no  the index of the chunk's first record, where the header is record 0
    records          the raw text of each record
    crowded          whether the chunk is from a large text whose chunks still share one partition

Every file has exactly one chunk with `first_record_no` 0. A file's `fault` is `broken_gzip` if it
is named `*.gz` but is not a complete gzip file, `not_utf8` if any byte is invalid, and `unreadable`
if it is null, has no header or ends inside quotes. These rules hold for any file size or source.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    transform,
    url_decode,
    when,
    xxhash64,
)

from payscope.functions import csv_text
from payscope.operators.frames import (
    with_columns_no_pushdown,
    alias_columns,
    require_columns,
    get_time_bounds,
    union_all,
)
from payscope.sources.csv_blocks import parse_splits
from payscope.sources.csv_pieces import (
    splits_from_blocks,
    splits_from_gzip,
    splits_from_lines,
)
from payscope.sources.scratch import materialize

MAX_WHOLE_FILE_BYTES = 64 * 2**20
FILE_COLUMNS = ("file_id", "file_name", "arrived_at")

_MAX_WHOLE_TEXT_BYTES = 2**20
_CHUNK_RECORDS = 2_000

# File extensions that Spark's text reader decompresses automatically.
_CODEC_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

CsvSource = DataFrame | str


def open_csv(
    spark: SparkSession,
    source: CsvSource,
    skip: DataFrame | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a file, directory or table of file texts into chunks. Raises if the path is missing.

    Files whose `file_id` is in `skip` are excluded before parsing, and those larger than
    `whole_file_bytes` are split across tasks. For path sources, `file_id` is a hash of the path.
    """
    text_limit = min(whole_file_bytes, _MAX_WHOLE_TEXT_BYTES)
    if isinstance(source, DataFrame):
        return parse_texts(_exclude_files(source, skip), text_limit)
    listing = spark.read.format("binaryFile").load(str(source))
    identity = _file_identity_columns(col("_metadata.file_path"))
    mtime_col = "_metadata.file_modification_time"
    name = col("_metadata.file_name")
    is_large = (col("_metadata.file_size") > whole_file_bytes) & ~name.rlike(
        _CODEC_SUFFIX_PATTERN
    )
    is_gzip = name.endswith(".gz")

    def select_files(condition: Column, *columns: Column) -> DataFrame:
        projection = [
            *alias_columns(identity),
            col(mtime_col).alias("arrived_at"),
            *columns,
        ]
        return _exclude_files(listing.filter(condition).select(*projection), skip)

    # These filters prune files before they are opened, so incremental runs read only recent ones.
    is_recent = lit(True)
    if skip is not None:
        is_recent = (
            col(mtime_col) >= get_time_bounds(select_files(is_recent), "arrived_at")[0]
        )
    small_files = select_files(
        is_recent & ~is_large & ~is_gzip,
        col("content").cast("string").alias("csv_text"),
    )
    empty_files = _exclude_files(
        _list_files(listing), listing.select(*alias_columns(identity))
    )
    chunks = parse_texts(
        union_all(small_files, _exclude_files(empty_files, skip)), text_limit
    )

    splits = []
    if not select_files(is_recent & is_large).isEmpty():
        lines = spark.read.text(str(source), lineSep="\n").filter(is_recent & is_large)
        splits.append(
            _exclude_files(splits_from_lines(lines, identity["file_id"]), skip)
        )
    if not select_files(is_recent & is_gzip).isEmpty():
        single_block = lit(0).alias("block_id"), col("content").alias("block_bytes")
        splits.append(
            splits_from_gzip(select_files(is_recent & is_gzip, *single_block))
        )
    if not splits:
        return chunks
    return union_all(
        chunks,
        _splits_to_chunks(select_files(is_recent & (is_large | is_gzip)), *splits),
    )


def open_blocks(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Read `files` (`file_id`, `file_name`) into chunks from a table of byte blocks.

    `blocks` has `file_id`, an increasing `block_id` and `block_bytes`, which may end at any byte.
    """
    is_gzip = col("file_name").endswith(".gz")
    return _splits_to_chunks(
        files.select(
            "file_id", "file_name", lit(None).cast("timestamp").alias("arrived_at")
        ),
        splits_from_blocks(blocks.join(files.filter(~is_gzip), "file_id", "semi")),
        splits_from_gzip(blocks.join(files.filter(is_gzip), "file_id", "semi")),
    )


def parse_texts(
    files: DataFrame, whole_text_bytes: int = _MAX_WHOLE_TEXT_BYTES
) -> DataFrame:
    """Parse each file's `csv_text` into one chunk, or into several if the text is large."""
    require_columns(files, [*FILE_COLUMNS, "csv_text"])
    text = col("csv_text")
    records = col("records")
    valid_text = when(is_valid_utf8(text), csv_text.strip_byte_order_mark(text))
    parsed = with_columns_no_pushdown(
        files, {"records": csv_text.split_records(valid_text)}
    )
    parsed = parsed.withColumn(
        "header", when(~csv_text.is_truncated(records), _parse_header(records))
    )
    is_large = col("header").isNotNull() & (octet_length(text) > whole_text_bytes)
    chunk_starts = sequence(lit(1), size(records), lit(_CHUNK_RECORDS))
    chunks = transform(
        chunk_starts, lambda start: F.slice(records, start, _CHUNK_RECORDS)
    )
    chunked_files = parsed.select(
        *FILE_COLUMNS,
        csv_text.digest(*csv_text.line_hashes(text, lit(0))).alias("digest"),
        _file_error(when(~is_valid_utf8(text), "not_utf8")).alias("fault"),
        "header",
        is_large.alias("crowded"),
        when(is_large, chunks).otherwise(array(records)).alias("runs"),
    )
    return (
        chunked_files.select("*", posexplode_outer("runs").alias("run_no", "records"))
        .withColumn("first_record_no", col("run_no").cast("bigint") * _CHUNK_RECORDS)
        .drop("runs", "run_no")
    )


def _splits_to_chunks(files: DataFrame, *splits: DataFrame) -> DataFrame:
    file_metadata, chunks = parse_splits(union_all(*splits))
    first_chunks = chunks.filter(col("first_record_no") == 0)
    headers = first_chunks.select(
        "file_id", _parse_header(col("records")).alias("header")
    )
    files = files.join(file_metadata, "file_id", "left").join(
        headers, "file_id", "left"
    )
    files = materialize(files.withColumn("fault", _file_error(col("fault"))))
    invalid_files = files.filter(isnotnull("fault")).withColumn(
        "first_record_no", lit(0)
    )
    return union_all(chunks.join(files, "file_id"), invalid_files).withColumn(
        "crowded", lit(False)
    )


def _parse_header(records: Column) -> Column:
    return transform(csv_text.split_fields(get(records, 0)), csv_text.unquote)


def _file_error(upstream_error: Column) -> Column:
    return coalesce(upstream_error, when(isnull("header"), "unreadable"))


def _exclude_files(files: DataFrame, skip: DataFrame | None) -> DataFrame:
    return (
        files
        if skip is None
        else files.join(skip.select("file_id"), "file_id", "left_anti")
    )


def _file_identity_columns(uri: Column) -> dict[str, Column]:
    """Return `file_name` (the percent-decoded URI minus any empty host) and its hash, `file_id`."""
    decoded_uri = url_decode(replace(uri, lit("+"), lit("%2B")))
    file_name = regexp_replace(decoded_uri, "^([a-z0-9]+):///", "$1:/")
    return {"file_id": xxhash64(file_name), "file_name": file_name}


def _list_files(listing: DataFrame) -> DataFrame:
    """List all input files, including empty ones that yield no rows. The list stays in the JVM."""
    spark = listing.sparkSession
    jvm = listing.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        listing._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(
        *alias_columns(_file_identity_columns(col("value")))
    )
