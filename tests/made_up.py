"""Small synthetic input tables for tests, with deliberately malformed values."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from payscope.schemas import SOURCE_FIELDS

NOON = datetime(2025, 3, 31, 12, tzinfo=timezone.utc)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_USD = pa.decimal128(18, 2)
_EUR = pa.decimal128(18, 4)
_POST_FIELDS = {"experience_level": _TEXT, "work_setting": _TEXT}
INPUT_SCHEMAS = {
    "salary_rows": {
        "row_id": _ID,
        "batch_id": _ID,
        "received_at": _TIME,
        "submitted_at": _TIME,
    }
    | dict.fromkeys(SOURCE_FIELDS, _TEXT),
    "salary_files": {
        "file_id": _ID,
        "file_name": _TEXT,
        "arrived_at": _TIME,
        "csv_text": _TEXT,
    },
    "fx_responses": {"response_id": _ID, "fetched_at": _TIME, "currency": _TEXT}
    | {"status": pa.int32(), "body": _TEXT},
    "stored_salaries": {
        "id": _ID,
        "job_title": _TEXT,
        "salary_in_usd": _USD,
        "salary_in_eur": _EUR,
    }
    | _POST_FIELDS,
    "salary_corrections": {"correction_id": _ID, "salary_id": _ID, "change_kind": _TEXT}
    | {"changed_at": _TIME, "job_title": _TEXT, "salary_in_usd": _USD}
    | _POST_FIELDS,
    "mode_labels": dict.fromkeys(["locale", "label_key", "label_text"], _TEXT),
    "value_aliases": dict.fromkeys(["field_name", "spelling", "standard_value"], _TEXT),
    "title_keywords": {"rule_no": _ID, "keyword": _TEXT, "job_family": _TEXT},
    "export_files": {"file_id": _ID, "gz_suffix": pa.bool_()},
    "export_blocks": {"block_id": _ID, "file_id": _ID, "block_bytes": pa.binary()},
}

_TITLES = ["Data Engineer"] * 9 + [
    *(
        "data analyst",
        "Data Analyst ",
        "data analist",
        "ML Engineer",
        "c++ dev",
        "Ingénieur",
    ),
    *(
        'Data "Wrangler"',
        "engineer\nof data, r&d",
        "📈" * 255,
        "x" * 256,
        " ",
        " NA ",
        "NA",
        None,
    ),
]
_LEVELS = ["Senior"] * 4 + ["mid", "Mid ", "entry", "executive"]
_LEVELS += ["Junior", " ", "y" * 51, "n/a", None]
_SETTINGS = ["In-person"] * 3 + [
    "Remote",
    "Remote",
    "Hybrid",
    "remote ",
    "in_person",
    "",
    None,
]
_EDGE_CASE_AMOUNTS = [
    *(
        "85,000",
        "85k",
        "8.5e4",
        " 70000.125\t",
        "90000.",
        "+61000",
        "0",
        "-5000",
        "9000000",
    ),
    *("inf", "-Infinity", "1e400", "1d", "NaN", "", None),
]
_YEARS = ["2024"] * 4 + [
    "2025",
    "2025",
    "2023.0",
    "2021",
    "23",
    "2023.5",
    "FY2023",
    "NULL",
    None,
]
_FX_RESPONSE_BODIES = [
    *(
        "<html>",
        "",
        "[1]",
        '{"conversion_rate": 0.9',
        '{"conversion_rate": "0.9"}',
        None,
    ),
    *('{"conversion_rate": null}', '{"inner": {"conversion_rate": 0.9}}'),
]


def offset_by_minutes(minutes: float) -> datetime:
    """Return the default exchange rate timestamp shifted by the given number of minutes."""
    return NOON + timedelta(minutes=minutes)


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling missing fields with null."""
    return pa.Table.from_pylist(rows, pa.schema(INPUT_SCHEMAS[table_name]))


def write_tables(data_dir: Path, tables: dict[str, list[dict]], part: int = 0) -> str:
    """Write one Parquet part file to every input table in the data directory."""
    for table_name in INPUT_SCHEMAS:
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        # Readers ignore underscore-prefixed files, so they never see a partial write.
        temp_path = table_dir / "_unfinished"
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])), temp_path
        )
        temp_path.rename(table_dir / f"part-{part}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate input tables with nulls, ties, duplicates and hot keys holding a third of the rows."""
    rng = random.Random(seed)

    def to_records(table_name: str, *rows: tuple) -> list[dict]:
        return [dict(zip(INPUT_SCHEMAS[table_name], row)) for row in rows]

    return {
        "salary_rows": _generate_salary_rows(rng),
        "salary_files": _generate_salary_files(rng),
        "fx_responses": _add_duplicates(rng, _generate_fx_responses(rng)),
        "stored_salaries": [
            {"id": 3 * i, **_generate_stored_values(rng)} for i in range(400)
        ],
        "salary_corrections": _add_duplicates(rng, _generate_corrections(rng)),
        "mode_labels": to_records(
            "mode_labels",
            ("de", "remote", "Fern"),
            ("fr", "hybrid", "Mixte"),
            ("FR", "x", "X"),
        ),
        "value_aliases": to_records(
            "value_aliases",
            ("experience_level", " JUNIOR", "mid"),
            ("experience_level", "junior", "entry"),
            ("experience_level", "entry", "Beginner"),
            ("experience_level", "n/a", "senior"),
            ("work_setting", "Remote", "Remote"),
            ("Work_Setting", "hybrid", "Other"),
        ),
        "title_keywords": to_records(
            "title_keywords",
            (5, " ", "blank"),
            (30, "engineer", "builders"),
            (20, "C++", "coders"),
            (10, "d_ta", "wildcards"),
            (25, " Data ", "data people"),
        ),
    }


def _generate_source_fields(rng: random.Random) -> dict:
    usd_salary = rng.randrange(40, 200) * 1000
    currency, rate = rng.choice([("USD", 1), ("usd ", 1), ("EUR", 0.9), ("N/A", 1)])
    local_salary = (
        usd_salary
        * rate
        * rng.choice([1] * 8 + [0.95, 1.05, 1.2, rng.uniform(0.99, 1.01)])
    )
    return {
        "work_year": rng.choice(_YEARS),
        "job_title": rng.choice(_TITLES),
        "job_category": rng.choice(["Building", "building ", "Reporting", "", None]),
        "salary_currency": currency,
        "salary": (
            f"{local_salary:.2f}"
            if rng.random() < 0.9
            else rng.choice(_EDGE_CASE_AMOUNTS)
        ),
        "salary_in_usd": (
            str(usd_salary) if rng.random() < 0.8 else rng.choice(_EDGE_CASE_AMOUNTS)
        ),
        "experience_level": rng.choice(_LEVELS),
        "employment_type": rng.choice(["Full-time", "Contract", None]),
        "work_setting": rng.choice([*_SETTINGS, "Remote" + " " * 45]),
        "company_location": rng.choice(["France", "Korea, Republic of", "<NA>"]),
        "company_size": None,
    }


def _generate_salary_rows(rng: random.Random) -> list[dict]:
    submissions = [
        {
            "submitted_at": rng.choice(
                [None, *[offset_by_minutes(-10 * rng.randrange(500))] * 9]
            )
        }
        | _generate_source_fields(rng)
        for _ in range(500)
    ]
    hot_key_submission = submissions[0] | {
        "submitted_at": offset_by_minutes(-30),
        "salary_in_usd": "100000",
    }
    submissions += [hot_key_submission] * 250 + rng.choices(submissions, k=50)
    rng.shuffle(submissions)
    row_ids = rng.sample(range(-100, 5000), len(submissions))
    return [
        {
            "row_id": row_id,
            "batch_id": rng.choice([1, rng.randrange(2, 12), rng.randrange(12, 150)]),
            "received_at": offset_by_minutes(
                rng.choice([0, 0, -10 * rng.randrange(500)])
            ),
            **submission,
        }
        for row_id, submission in zip(row_ids, submissions)
    ]


def _generate_csv_text(rng: random.Random, header: list[str], n_records: int) -> str:
    def format_field(value: str | None) -> str:
        needs_quotes = (
            any(char in (value or "") for char in ',"\n') or rng.random() < 0.1
        )
        return (
            '"' + (value or "").replace('"', '""') + '"'
            if needs_quotes
            else value or ""
        )

    lines = [",".join(header)]
    for _ in range(n_records):
        record = _generate_source_fields(rng)
        fields = [format_field(record.get(name.lower())) for name in header] + [
            "surplus"
        ]
        lines.append(
            ",".join(fields[: rng.choice([len(header)] * 9 + [0, 2, len(fields)])])
        )
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\n\n"])


def _generate_salary_files(rng: random.Random) -> list[dict]:
    fields = list(SOURCE_FIELDS)
    csv_texts = [
        _generate_csv_text(rng, rng.sample(fields, len(fields)), n)
        for n in (200, 30, 12, 2, 1, 0)
    ]
    csv_texts += [
        "\N{BYTE ORDER MARK}" + _generate_csv_text(rng, fields, 10),
        _generate_csv_text(rng, [name.upper() for name in fields], 10),
        _generate_csv_text(rng, [*fields, "Job_Title", "notes"], 10),
        _generate_csv_text(rng, [*fields, "job_title"], 5),
        _generate_csv_text(rng, ["job_title", "salary_in_usd", "experience_level"], 5),
        _generate_csv_text(rng, fields, 5) + '\n2025,"cut off',
        ";".join(fields),
        *("", "\n\r\n", None),
    ]
    csv_texts += [csv_texts[1], csv_texts[1], csv_texts[5], csv_texts[7], None]
    return [
        {
            "file_id": i,
            "file_name": "pay.csv",
            "arrived_at": offset_by_minutes(-i // 3),
            "csv_text": text,
        }
        for i, text in enumerate(csv_texts)
    ]


def _generate_fx_responses(rng: random.Random) -> list[dict]:
    def build_response(
        response_id: int, currency: str, fetched_at: datetime, success: bool
    ) -> dict:
        valid_body = (
            f'{{"to": "{currency}", "conversion_rate": {rng.uniform(0.8, 1.1):.5f}}}'
        )
        status, body = rng.choice(
            [(200, rng.choice(_FX_RESPONSE_BODIES)), (500, valid_body), (None, None)]
        )
        response = (
            {"status": 200, "body": valid_body}
            if success
            else {"status": status, "body": body}
        )
        return {
            "response_id": response_id,
            "fetched_at": fetched_at,
            "currency": currency,
            **response,
        }

    responses = []
    for i in range(300):
        currency, n = rng.choice(["EUR"] * 3 + ["GBP"]), rng.choice(
            [0, rng.randrange(500)]
        )
        fetched_at = offset_by_minutes(rng.choice([-40, 100, 100]) - 10 * n)
        responses.append(
            build_response(i, currency, fetched_at, success=rng.random() < 0.6)
        )
    edge_cases = [
        ("CHF", -9000, False),
        ("CHF", -6000, True),
        ("CHF", 0, False),
        ("eur", -60, True),
    ]
    return responses + [
        build_response(900 + i, code, offset_by_minutes(n), ok)
        for i, (code, n, ok) in enumerate(edge_cases)
    ]


def _generate_stored_values(rng: random.Random) -> dict:
    usd_salary = rng.choice(
        [Decimal(rng.randrange(40, 200) * 1000)] * 8 + [Decimal("-0.01"), Decimal(0)]
    )
    title = rng.choice(_TITLES)
    level = rng.choice(_LEVELS)
    return {
        "job_title": title and rng.choice([title.lower()] * 9 + [title]),
        "salary_in_usd": rng.choice([usd_salary] * 9 + [None]),
        "salary_in_eur": rng.choice(
            [round(usd_salary * Decimal("0.9123457"), 4)] * 9 + [None]
        ),
        "experience_level": level and level.lower(),
        "work_setting": rng.choice(_SETTINGS),
    }


def _generate_corrections(rng: random.Random) -> list[dict]:
    edge_case_ids = [None, 2**20, 2**40, -7]
    return [
        {
            "correction_id": correction_id,
            "salary_id": rng.choice(
                [6, 6, *[rng.randrange(90)] * 3, rng.choice(edge_case_ids)]
            ),
            "change_kind": rng.choice(
                ["upsert"] * 6 + ["delete", "delete", "UPSERT", None]
            ),
            "changed_at": rng.choice(
                [offset_by_minutes(rng.randrange(8))] * 9 + [None]
            ),
            **_generate_stored_values(rng),
        }
        for correction_id in rng.sample(range(1000), 400)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
