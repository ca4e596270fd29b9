"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import math
import random
import re
import string
from hashlib import sha256

import pytest

from payscope.llm import jobs
from tests.helpers import assert_same_rows
from tests.llm.made_up import create_documents_df

HEX = "0f3a9c1e7b5d2468ace013579bdf2e4c"
KEY = "q8Zr1LwX5tKb9NfU2cYh7JmD4sVe6PgA"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def expected_secret_matches(text: str) -> tuple:
    matches = {
        "assign": [
            m.span()
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        (start, i, kind, end)
        for i, kind in enumerate(matches)
        for start, end in matches[kind]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *map(len, matches.values()),
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_secret_scan_matches_reference_without_false_positives(spark, texts, tmp_path):
    injected_texts = [
        f"📈é API_Key\" :  '{HEX}' and {HEX[:23]} and é{HEX[:24]}.",
        "token=short token=token=abcdef passwd:\tnot-this ſecret=abcdefg toKen=abcdefg",
        f"secret=AKIA{'Q' * 16} AKIA{'Q' * 15} AKIAAKIA{'7' * 12}",
        "password=EXAMPLE-changeme token=token:abcdefgh",
    ]
    texts = texts | dict(enumerate(injected_texts, 10**13))
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, *expected_secret_matches(text or "")) for doc_id, text in texts.items()
    ]
    assert_same_rows(jobs.secret_scan(spark, str(tmp_path)), expected)
