"""Column names, table schemas and categorical values for salary data."""

# String fields of a source salary record, in their usual order.
SOURCE_FIELDS = (
    "work_year",
    "job_title",
    "job_category",
    "salary_currency",
    "salary",
    "salary_in_usd",
    "experience_level",
    "employment_type",
    "work_setting",
    "company_location",
    "company_size",
)

# Fields that the main load selects from a source.
LOAD_FIELDS = ("job_title", "salary_in_usd", "experience_level", "work_setting")

# Fields that a valid salary row must have.
REQUIRED_FIELDS = ("job_title", "salary_in_usd", "experience_level")

# Monetary fields, in the order that outlier removal is applied.
AMOUNT_FIELDS = ("salary", "salary_in_usd")
NUMERIC_FIELDS = (*AMOUNT_FIELDS, "work_year")

# Experience levels (by ascending seniority) and work settings expected by the analyses.
LEVELS = ("entry", "mid", "senior", "executive")
WORK_SETTINGS = ("In-person", "Remote", "Hybrid")

# The table that the main load overwrites, and the sequence number column for appended loads.
SALARY_TABLE = "salaries"
LOAD_NO = "load_no"

# Salary table schema: columns, decimal types and maximum string lengths in code points.
SALARY_TABLE_COLUMNS = (
    "id",
    "job_title",
    "salary_in_usd",
    "salary_in_eur",
    "experience_level",
    "work_setting",
)
USD_TYPE = "decimal(18,2)"
EUR_TYPE = "decimal(18,4)"
TEXT_LIMITS = {"job_title": 255, "experience_level": 50, "work_setting": 50}

# Input schemas for streaming reads, which require an explicit schema.
STREAM_SCHEMAS = {
    "salary_rows": (
        "row_id bigint, batch_id bigint, received_at timestamp, submitted_at timestamp, "
        + ", ".join(f"{field} string" for field in SOURCE_FIELDS)
    ),
    "salary_files": "file_id bigint, file_name string, arrived_at timestamp, csv_text string",
    "fx_responses": (
        "response_id bigint, fetched_at timestamp, currency string, status int, body string"
    ),
    "stored_salaries": (
        f"id bigint, job_title string, salary_in_usd {USD_TYPE}, salary_in_eur {EUR_TYPE}, "
        "experience_level string, work_setting string"
    ),
    "salary_corrections": (
        "correction_id bigint, salary_id bigint, change_kind string, changed_at timestamp, "
        f"job_title string, salary_in_usd {USD_TYPE}, experience_level string, work_setting string"
    ),
}
