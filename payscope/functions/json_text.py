"""Strict parsing of a single member of a JSON object."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, to_json, when

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "troubled_text",
}
_END_SENTINEL = uuid.uuid4().hex


def parse_member(text: Column, member: str) -> Column:
    """Parse a JSON string for `is_object` and `get_member_json`; never fails on malformed input.

    `from_json` ignores anything after the first value, so the text is wrapped in an array and
    followed by a random sentinel, which the parser only reaches after exactly one valid value.
    """
    wrapped_json = concat(
        lit('{"items":['), text, lit(f',{{"end_mark":"{_END_SENTINEL}"}}]}}')
    )
    return _parse(wrapped_json, member, "variant")


def is_object(parsed: Column) -> Column:
    """Check whether the input was a single well-formed JSON object; never null."""
    return _item(parsed, 0).isNotNull() & _item(parsed, 1)["end_mark"].eqNullSafe(
        _END_SENTINEL
    )


def get_member_json(parsed: Column, member: str) -> Column:
    """Return a top-level member as JSON text (strings keep their quotes), or null if absent.

    For duplicate keys, the last value is used. An object value with duplicate keys yields null.
    """
    corrupt_record = parsed["troubled_text"]
    # A variant cannot hold an object with duplicate keys, so an earlier value would be returned.
    member_text = _item(_parse(corrupt_record, member, "string"), 0)[member]
    is_last_value = corrupt_record.isNull() | ~member_text.contains("{")
    return when(is_object(parsed) & is_last_value, to_json(_item(parsed, 0)[member]))


def _parse(wrapped_json: Column, member: str, member_type: str) -> Column:
    item_schema = f"struct<`{member}`: {member_type}, end_mark: string>"
    return from_json(
        wrapped_json, f"items array<{item_schema}>, troubled_text string", _OPTIONS
    )


def _item(parsed: Column, index: int) -> Column:
    return get(parsed["items"], index)
