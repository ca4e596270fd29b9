"""Estimate the effects of title, level and work setting on pay, each controlling for the others.

Fits least squares on log pay with one fixed effect per title, for any number of titles. Demeaning
every variable within its title eliminates the title effects (the Frisch-Waugh-Lovell theorem).
This leaves five equations for the levels and settings, and each title's effect is recovered from
their solution. The result is exact and requires a single pass over the data.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log

from payscope.operators.frames import create_literal_df, union_all
from payscope.schemas import LEVELS, WORK_SETTINGS
from payscope.sources.scratch import materialize_with_metrics

# The first value of each factor is its baseline, with effect 1.
_FACTORS = {"experience_level": LEVELS, "work_setting": WORK_SETTINGS}
_TERMS = [
    (factor, value) for factor, values in _FACTORS.items() for value in values[1:]
]

# Variables are indexed by position: one indicator per term, followed by log pay.
_LOG_PAY = len(_TERMS)
_PAIRS = list(combinations_with_replacement(range(_LOG_PAY + 1), 2))[:-1]


def fit_factor_effects(salaries_df: DataFrame) -> DataFrame:
    """Fit the model and return `factor`, `factor_value`, `n_rows` and `effect`.

    Fitted pay is the product of the effects, and a title's effect is its entry-level in-person pay.
    If the system is underdetermined, the minimum-norm solution for levels and settings is used.
    """
    n_rows = col("n_rows")
    agg_exprs = {f"count_{i}": F.sum(f"sum_{i}") for i in range(_LOG_PAY)}
    for i, j in _PAIRS:
        centred_moment = col(f"product_{i}_{j}") - col(f"sum_{i}") / n_rows * col(
            f"sum_{j}"
        )
        agg_exprs[f"moment_{i}_{j}"] = F.sum(centred_moment)
    titles_df, metrics = materialize_with_metrics(
        _title_sums(salaries_df), n=F.sum(n_rows), **agg_exprs
    )
    metrics = {name: total or 0 for name, total in metrics.items()}

    log_effects = _solve_least_squares(metrics)
    explained_log_pay = sum(
        col(f"sum_{i}") * effect for i, effect in enumerate(log_effects)
    )
    title_effects_df = titles_df.select(
        lit("job_title").alias("factor"),
        col("job_title").alias("factor_value"),
        n_rows,
        exp((col(f"sum_{_LOG_PAY}") - explained_log_pay) / n_rows).alias("effect"),
    )
    schema = "factor: string, factor_value: string, n_rows: bigint, effect: double"
    term_effects_df = create_literal_df(
        salaries_df.sparkSession, _term_rows(metrics, log_effects), schema
    )
    return union_all(title_effects_df, term_effects_df)


def _title_sums(salaries_df: DataFrame) -> DataFrame:
    valid_df = salaries_df.filter(
        col("job_title").isNotNull() & (col("salary_in_eur") > 0)
    )
    for factor, values in _FACTORS.items():
        valid_df = valid_df.filter(col(factor).isin(*values))
    variables = [(col(factor) == value).cast("bigint") for factor, value in _TERMS]
    variables.append(log("salary_in_eur"))
    return valid_df.groupBy("job_title").agg(
        count("*").alias("n_rows"),
        *[F.sum(variable).alias(f"sum_{i}") for i, variable in enumerate(variables)],
        *[
            F.sum(variables[i] * variables[j]).alias(f"product_{i}_{j}")
            for i, j in _PAIRS
        ],
    )


def _solve_least_squares(metrics: dict) -> list[float]:
    moments = np.zeros((_LOG_PAY + 1, _LOG_PAY + 1))
    for i, j in _PAIRS:
        moments[i, j] = moments[j, i] = metrics[f"moment_{i}_{j}"]
    return np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-12)[0].tolist()


def _term_rows(metrics: dict, log_effects: list[float]) -> list[tuple]:
    rows = [
        (factor, value, metrics[f"count_{i}"], math.exp(log_effects[i]))
        for i, (factor, value) in enumerate(_TERMS)
    ]
    for factor, (baseline, *_) in _FACTORS.items():
        n_non_baseline = sum(n for row_factor, _, n, _ in rows if row_factor == factor)
        rows.append((factor, baseline, metrics["n"] - n_non_baseline, 1.0))
    return [(factor, value, n, effect) for factor, value, n, effect in rows if n]
