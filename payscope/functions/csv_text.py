"""Split CSV text into records and fields.

Fields are delimited by commas, and records by LF or CRLF. A field that starts with a quote extends
to its closing quote and may contain commas, line breaks and doubled quotes. Other quotes, lone CRs
and backslashes are literal. Spark's CSV reader is unsuitable here: it requires the same header in
all files, does not number records and does not report a file that ends inside a quoted field.

The patterns never backtrack, so matching takes linear time and does not grow the stack. Character
runs use atomic groups, `(?>x+)`, which Java matches several times faster than the equivalent `x++`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED = r'"(?:(?>[^"]+)|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:(?>[^,\r\n]+)|\r(?!\n))*+'
_RECORD = rf'(?:(?>[^"\r\n]+)|{_FIELD}(?:,{_FIELD})*+)(?=\r?\n|\z)'

# A quoted field is a sequence of quoted segments; the `""` between two of them is an escaped quote.
_QUOTED_RUN = r'\G"((?>[^"]*))"(?=("?+))'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark from a file's text."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split text into records, skipping empty lines. An unclosed quote consumes the rest."""
    return regexp_extract_all(text, lit(rf"\G(?:\r?\n)*+(?!\z)({_RECORD}|(?s:.++))"), 1)


def is_truncated(records: Column) -> Column:
    """Check whether the last record from `split_records` has an unclosed quote; never null."""
    last_record = try_element_at(records, lit(-1))
    return last_record.rlike(rf"\A{_RECORD}\z").eqNullSafe(False)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    field_pattern = lit(rf"\G((?:{_QUOTED})?+(?>[^,]*)),")
    quote_aware_fields = regexp_extract_all(concat(record, lit(",")), field_pattern, 1)
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = regexp_replace(field, _QUOTED_RUN, "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)


def line_hashes(text: Column, line_offset: Column) -> list[Column]:
    """Compute two hashes over the text's lines, including line numbers and line endings.

    A file's hashes equal the XOR of its chunks' hashes for any split on line boundaries.
    """
    lines = regexp_extract_all(text, lit(r"(?>[^\n]+)\n?|\n"), 0)
    offset = line_offset.cast("bigint")

    def hash_lines(seed: int) -> Column:
        hashes = transform(lines, lambda line, i: xxhash64(lit(seed), offset + i, line))
        return aggregate(
            hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    return [hash_lines(0), hash_lines(1)]


def digest(high: Column, low: Column) -> Column:
    """Format the `line_hashes` of a whole file as a single hex digest."""
    return concat(F.hex(high), lit(":"), F.hex(low))
