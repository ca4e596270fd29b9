"""Missing-value handling and text cleaning."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, collate, lit, lower, substring, upper, when

# Missing-value tokens in salary exports. They are matched exactly, before any trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The 29 whitespace code points, from tab to ideographic space.
WHITE_SPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())

_VISIBLE_ASCII = string.ascii_letters + string.digits + string.punctuation


def is_missing(text: Column) -> Column:
    """Check whether the text is null or a missing-value token; never null."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def as_written(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def lower_case(text: Column) -> Column:
    """Convert to lowercase using Unicode's default case mapping.

    Without the collation, Spark uses the system locale, which turns `I` into a
    dotless i on a Turkish system.
    """
    return lower(collate(text, "UNICODE")).cast("string")


def upper_case(text: Column) -> Column:
    """Convert to uppercase using Unicode's default case mapping, regardless of system locale."""
    return upper(collate(text, "UNICODE")).cast("string")


def cleaned(text: Column) -> Column:
    """Trim whitespace and convert to lowercase. Blank text becomes an empty string, not null."""
    # Trimming by a character list is slow, and most values start and end with visible ASCII.
    is_trimmed = text.between("!", "~") & lit(_VISIBLE_ASCII).contains(
        substring(text, -1, 1)
    )
    return lower_case(when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE))))


def clean_field(text: Column) -> Column:
    """Trim and lowercase a source field, or return null if it is missing."""
    return when(~is_missing(text), cleaned(text))
