"""Division of files into line-aligned *splits* for parallel parsing.

A split has `file_id`, `block`, `piece`, `is_first` and `text`. Concatenating a file's splits in
`block`, `piece` order reproduces its content exactly, and all but the last end with a line feed.
A null `text` marks a file that could not be decompressed.
"""

import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)

from payscope.functions.csv_text import BYTE_ORDER_MARK
from payscope.functions.numbers import floor_divide
from payscope.operators.frames import record
from payscope.sources.scratch import materialize

SPLIT_LINES = 5_000
SPLIT_BYTES = 2**19
SPLIT_KEYS = ["file_id", "block", "piece"]

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_BYTES = 2**14
_LAST_BLOCK = 2**63 - 1


def concat_ordered_text(*order_by: str) -> Column:
    """Return an aggregate that concatenates a group's `text` values, sorted by `order_by`."""
    return array_join(sort_array(collect_list(struct(*order_by, "text")))["text"], "")


def splits_from_lines(
    lines: DataFrame, file_id: Column, split_lines: int = SPLIT_LINES
) -> DataFrame:
    """Group the LF-delimited lines from Spark's text reader into splits.

    The reader drops any byte-order mark and does not report whether the last line had a line feed.
    Both are inferred from the difference between the file size and the total size of its lines.
    """
    numbered_lines = lines.select(
        file_id.alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_size").alias("file_size"),
        monotonically_increasing_id().alias("line_no"),
        concat("value", lit("\n")).alias("text"),
    )
    split_id = floor_divide(col("line_no"), split_lines).alias("piece")
    text = col("text")
    splits = materialize(
        numbered_lines.groupBy("file_id", "file_size", "block", split_id).agg(
            concat_ordered_text("line_no").alias("text"),
            F.sum(octet_length(text)).alias("n_bytes"),
        )
    )
    position = struct("block", "piece")
    size_diff = col("n_lacking")
    file_stats = splits.groupBy("file_id").agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        (F.max("file_size") - F.sum("n_bytes")).alias("n_lacking"),
    )
    is_first = position == col("first")
    has_extra_newline = (position == col("last")) & size_diff.isin(-1, 2)
    body = _byte_substring(
        text, lit(1), octet_length(text) - has_extra_newline.cast("int")
    )
    original_text = concat(
        when(is_first & (size_diff >= 2), BYTE_ORDER_MARK).otherwise(""), body
    )
    return splits.join(materialize(file_stats), "file_id").select(
        *SPLIT_KEYS, is_first.alias("is_first"), original_text.alias("text")
    )


def splits_from_blocks(blocks: DataFrame) -> DataFrame:
    """Build splits from blocks (`file_id`, `block_id`, `block_bytes`) with arbitrary boundaries.

    Bytes after a block's last line feed go to the split of the next block that contains one.
    """
    text = col("block_bytes").cast("string")
    file_window = Window.partitionBy("file_id")
    desc_window = file_window.orderBy(desc("block_id"))
    newline_block = when(text.contains("\n"), col("block_id")).alias("own")
    next_newline_block = F.min("own").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    target_blocks = blocks.select("file_id", "block_id", newline_block).withColumns(
        {
            "next": coalesce(next_newline_block, lit(_LAST_BLOCK)),
            "first": coalesce(F.min("own").over(file_window), lit(_LAST_BLOCK)),
        }
    )
    # Latin-1 decodes one character per byte, even if a block ends inside a multibyte character.
    tail_length = F.length(
        substring_index(decode("block_bytes", "ISO-8859-1"), "\n", -1)
    )
    head_length = octet_length(text) - tail_length
    head = record(block=col("own"), text=_byte_substring(text, lit(1), head_length))
    tail = record(
        block=col("next"), text=_byte_substring(text, head_length + 1, tail_length)
    )
    return (
        blocks.join(target_blocks, ["file_id", "block_id"])
        .select("file_id", "block_id", "first", inline(array(head, tail)))
        .filter(col("text") != "")
        .groupBy("file_id", "block", (col("block") == col("first")).alias("is_first"))
        .agg(
            lit(0).cast("bigint").alias("piece"),
            concat_ordered_text("block_id").alias("text"),
        )
    )


def splits_from_gzip(blocks: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Decompress gzip file blocks into splits. A valid file contains only complete gzip members.

    Gzip is not splittable, so one task decompresses each file, buffering one split at a time.
    Spark's built-in decompression cannot be used because a corrupt file would fail the whole job.
    """

    def inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        decoder = zlib.decompressobj(_GZIP_WBITS)
        for block in (
            block.as_buffer() for batch in batches for block in batch["block_bytes"]
        ):
            for start in range(0, len(block), _INFLATE_BYTES):
                compressed = block[start : start + _INFLATE_BYTES]
                while len(compressed):
                    decoder = (
                        zlib.decompressobj(_GZIP_WBITS) if decoder.eof else decoder
                    )
                    yield decoder.decompress(compressed)
                    compressed = decoder.unused_data
        if not decoder.eof:
            raise zlib.error("The file ends within a member")

    def iter_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes | None]:
        buffer = bytearray()
        try:
            for content in inflate(batches):
                buffer += content
                if len(buffer) >= split_bytes and b"\n" in content:
                    lines, newline, buffer = buffer.rpartition(b"\n")
                    yield bytes(lines + newline)
            yield bytes(buffer)
        except zlib.error:
            yield None

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for file_id, file_rows in groupby(rows, lambda row: row["file_id"][0].as_py()):
            for split_id, text in enumerate(iter_splits(file_rows)):
                split_key = {"file_id": [file_id], "block": [0], "piece": [split_id]}
                yield pa.record_batch(
                    {**split_key, "text": pa.array([text], pa.binary())}
                )

    sorted_blocks = blocks.repartition("file_id").sortWithinPartitions(
        "file_id", "block_id"
    )
    splits = sorted_blocks.mapInArrow(
        decompress_partition, "file_id bigint, block bigint, piece bigint, text binary"
    )
    return splits.repartition(*SPLIT_KEYS).withColumns(
        {"is_first": col("piece") == 0, "text": col("text").cast("string")}
    )


def _byte_substring(text: Column, start: Column, length: Column) -> Column:
    return substring(text.cast("binary"), start, length).cast("string")
