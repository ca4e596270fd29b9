"""Pure-Python reference implementations of the parsing rules, used to verify the Spark code."""

import math
import re

from payscope.functions.text import MISSING_TOKENS
from payscope.schemas import LOAD_FIELDS, REQUIRED_FIELDS, SOURCE_FIELDS


def null_if_missing(text: str | None) -> str | None:
    return None if text in MISSING_TOKENS else text


def cleaned(text: str | None) -> str | None:
    return None if null_if_missing(text) is None else text.strip().lower()


def number(text: str | None) -> float | None:
    stripped = (text or "").strip(" \t\n\v\f\r")
    if re.fullmatch(r"[+-]?inf(inity)?", stripped, re.IGNORECASE | re.ASCII):
        return float(stripped)
    if not set(stripped) <= set("0123456789+-.eE"):
        return None
    try:
        return float(stripped) if math.isfinite(float(stripped)) else None
    except ValueError:
        return None


def percentile(values: list[float], fraction: float) -> float | None:
    if not values:
        return None
    sorted_values = sorted(values)
    position = (len(values) - 1) * fraction
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return (
        low if low == high else low + (high - low) * (position - math.floor(position))
    )


def fence(values: list[float]) -> tuple[float, float]:
    """Return the outlier bounds, or NaNs (which reject every value) if no finite bounds exist."""
    if values:
        p05 = percentile(values, 0.05)
        p95 = percentile(values, 0.95)
        low = p05 - 1.5 * (p95 - p05)
        high = p95 + 1.5 * (p95 - p05)
        if math.isfinite(low) and math.isfinite(high):
            return round(low, 6), round(high, 6)
    return math.nan, math.nan


def parse_csv(text: str | None) -> list[list[str]] | None:
    """Parse CSV character by character into records, header first. Return None if unparseable."""
    if text is None:
        return None
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = []
    state = "record start"
    i = 0
    while i < len(text):
        two_char_token = '""' if state == "quoted" else "\r\n"
        token = two_char_token if text.startswith(two_char_token, i) else text[i]
        i += len(token)
        if state == "quoted":
            if token == '"':
                state = "plain"
            else:
                fields[-1] += token[0]
        elif token in ("\n", "\r\n"):
            state = "record start"
        else:
            if state == "record start":
                fields = [""]
                records.append(fields)
            if token == ",":
                fields.append("")
                state = "field start"
            elif token == '"' and state != "plain":
                state = "quoted"
            else:
                fields[-1] += token
                state = "plain"
    return records if records and state != "quoted" else None


def csv_records(file: dict, all_columns: bool = False) -> list[dict] | None:
    """Return a file's records as dicts keyed by column name, or None if the file is rejected."""
    header, *records = parse_csv(file["csv_text"]) or [[]]
    columns, required = (
        (SOURCE_FIELDS, REQUIRED_FIELDS) if all_columns else (LOAD_FIELDS,) * 2
    )
    if all_columns:
        header = [name.lower() for name in header]
    if (
        not set(required) <= set(header)
        or all_columns
        and len(set(header)) < len(header)
    ):
        return None
    rows = []
    for record_no, fields in enumerate(records, start=1):
        fields_by_name = dict(reversed(list(zip(header, fields))))
        values = {name: null_if_missing(fields_by_name.get(name)) for name in columns}
        rows.append({"file_id": file["file_id"], "record_no": record_no, **values})
    return rows


def all_csv_records(files: list[dict], all_columns: bool = False) -> list[dict]:
    return [record for file in files for record in csv_records(file, all_columns) or []]
