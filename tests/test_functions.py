"""Tests for text, number, money and JSON parsing. All malformed values are synthetic."""

import json
import math
import random
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException, SparkRuntimeException
from pyspark.sql.functions import lit

from payscope.functions.money import divide_for_rounding, to_cents
from payscope.functions.numbers import is_integer_text, to_decimal, to_number, to_year
from payscope.functions.text import (
    MISSING_TOKENS,
    WHITE_SPACE,
    as_written,
    cleaned,
    upper_case,
)
from payscope.rates.responses import parse_responses
from tests import by_hand
from tests.helpers import evaluate_expression, create_input_df


def test_only_exact_missing_tokens_become_null(spark):
    texts = [" NA ", "none", "NAN", " "]
    assert (
        evaluate_expression(spark, as_written, [*MISSING_TOKENS, *texts])
        == [None] * 19 + texts
    )


def test_cleaning_follows_unicode_rules(spark):
    texts = [
        WHITE_SPACE + "A  b" + WHITE_SPACE,
        "\N{ZERO WIDTH SPACE}A",
        "İI",
        "ΟΔΟΣ",
        " ",
        "ß",
    ]
    assert len(WHITE_SPACE) == 29
    assert evaluate_expression(spark, cleaned, [*texts, None]) == [
        t.strip().lower() for t in texts
    ] + [None]
    assert evaluate_expression(spark, upper_case, texts) == [
        text.upper() for text in texts
    ]


def test_number_parsing_matches_reference(spark):
    rng = random.Random(0)
    parts = [
        *"0019..eE+-df_, \t\n\x1f\xa0２",
        "inf",
        "INITY",
        "nan",
        "400",
        "9" * 16,
        "ı",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(30_000)]
    assert evaluate_expression(spark, to_number, texts) == list(
        map(by_hand.number, texts)
    )


def test_to_year_accepts_only_integers_in_bigint_range(spark):
    texts = [
        "2023.0",
        "23",
        "2.023e3",
        "-9223372036854775808",
        "2023.5",
        "1e19",
        "inf",
        "FY23",
    ]
    years = evaluate_expression(spark, lambda text: to_year(to_number(text)), texts)
    assert years == [2023, 23, 2023, -(2**63), None, None, None, None]


def test_strict_to_year_raises_only_for_fractional_values(spark):
    def parse_year_strict(text):
        return to_year(to_number(text), strict=True)

    assert evaluate_expression(spark, parse_year_strict, ["2023", "FY23", None]) == [
        2023,
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="2023.5"):
        evaluate_expression(spark, parse_year_strict, ["2023.5"])


def test_is_integer_text_requires_integer_literal_in_bigint_range(spark):
    texts = [
        " +7\t",
        "9223372036854775807",
        "9223372036854775808",
        "7.",
        "1e2",
        "\x1f7",
        None,
    ]
    assert (
        evaluate_expression(spark, is_integer_text, texts) == [True, True] + [False] * 5
    )


def test_to_decimal_avoids_double_rounding(spark):
    texts = [
        "1.005",
        "-1.005\f",
        "1.00499999999999999999",
        ".5e1",
        "1e-999999999",
        "1e16",
        "1e300",
    ]
    amounts = evaluate_expression(
        spark, lambda t: to_decimal(t, to_number(t), "decimal(18,2)"), texts
    )
    assert amounts == [*map(Decimal, ["1.01", "-1.01", "1.00", "5", "0"]), None, None]


def test_to_cents_rounds_half_away_from_zero(spark):
    cents = evaluate_expression(
        spark, to_cents, [0.125, 2.675, -0.125, 4.75 * 0.94, 1.0049]
    )
    assert cents == list(map(Decimal, ["0.13", "2.68", "-0.13", "4.47", "1.00"]))
    with pytest.raises(ArithmeticException):
        evaluate_expression(spark, to_cents, [1e9])


def test_mean_just_below_half_cent_rounds_down(spark):
    def mean(total):
        return to_cents(divide_for_rounding(total, lit(10**13)))

    totals = [Decimal("49999999999.9999"), Decimal("50000000000.0000")]
    assert evaluate_expression(spark, mean, totals) == [
        Decimal("0.00"),
        Decimal("0.01"),
    ]


def expected_fx_outcome(body: str) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return "bad_body", None
    if not isinstance(document, dict):
        return "bad_body", None
    rate = document.get("conversion_rate")
    return (
        ("ok", rate)
        if isinstance(rate, float) and math.isfinite(rate)
        else ("no_rate", None)
    )


def test_response_bodies_are_parsed_as_strict_json(spark):
    rng = random.Random(0)
    keys = ['"conversion_rate"'] * 3
    keys += ['"Conversion_Rate"', '"conversion\\u005frate"', '"end_mark"']
    values = [
        *(
            "0.93",
            "1",
            "-2.5E-1",
            "1e400",
            "9" * 45,
            "0." + "3" * 45,
            '"0.93"',
            "null",
            "true",
        ),
        *(
            "NaN",
            "01",
            "+1",
            "1.",
            "'a'",
            "[1]",
            '{"conversion_rate":2}',
            '{"a":1,"a":2}',
            '"\\q"',
        ),
    ]
    noise = [
        "",
        "",
        "",
        " ",
        "\n",
        "\f",
        "x",
        ",",
        "]",
        "}",
        "{}",
        "]}",
        '"',
        ",{}",
        "//",
    ]

    def generate_body() -> str:
        members = [
            f"{rng.choice(keys)}: {rng.choice(values)}" for _ in range(rng.randrange(4))
        ]
        text = "{" + ",".join(members) + "}"
        offset = rng.choice([0, len(text), len(text), rng.randrange(len(text))])
        return (
            text[:offset] + rng.choice(noise) + rng.choice([text[offset:]] * 5 + [""])
        )

    bodies = (
        [generate_body() for _ in range(5000)] + values + ['[{"conversion_rate": 1}]']
    )
    responses_df = create_input_df(
        spark, "fx_responses", [{"status": 200, "body": body} for body in bodies]
    )
    actual = parse_responses(responses_df).select("outcome", "rate").collect()
    assert dict(zip(bodies, map(tuple, actual))) == {
        body: expected_fx_outcome(body) for body in bodies
    }
