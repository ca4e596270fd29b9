"""Tests that validate the models against reference solutions and held-out data."""

import math
import random
import re
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import isnull

from payscope.models.category import predict_categories, train_category_model
from payscope.models.effects import fit_factor_effects
from payscope.models.learning import load_model
from payscope.models.salary import predict_salaries, train_salary_model
from payscope.models.tiers import find_optimal_segments, cluster_titles
from payscope.plans import models
from payscope.schemas import LEVELS, WORK_SETTINGS
from payscope.session import session_setting
from payscope.sources.inputs import read_input
from payscope.sources.scratch import materialize
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    create_input_df,
    group_by_key,
    read_input_rows,
)
from tests.made_up import write_tables

FACTORS = ("job_title", "experience_level", "work_setting")


def read_posts_with_salary(data_dir: str) -> list[dict]:
    stored = read_input_rows(data_dir, "stored_salaries")
    return [
        r
        for r in stored
        if r["job_title"] is not None and (r["salary_in_eur"] or 0) > 0
    ]


def test_factor_effects_match_least_squares_solution(spark, data_dir):
    rows = [
        row
        for row in read_posts_with_salary(data_dir)
        if row["experience_level"] in LEVELS and row["work_setting"] in WORK_SETTINGS
    ]
    indices_by_term = group_by_key(
        ((f, row[f]), i) for i, row in enumerate(rows) for f in FACTORS
    )
    baselines = [("experience_level", "entry"), ("work_setting", "In-person")]
    free_terms = [term for term in indices_by_term if term not in baselines]
    design = np.zeros((len(rows), len(free_terms)))
    for column, term in enumerate(free_terms):
        design[indices_by_term[term], column] = 1
    log_salary = np.log([float(row["salary_in_eur"]) for row in rows])
    effects = dict(
        zip(
            free_terms,
            np.exp(np.linalg.solve(design.T @ design, design.T @ log_salary)),
        )
    )
    expected = [
        (*term, len(indices), float(effects.get(term, 1)))
        for term, indices in indices_by_term.items()
    ]
    assert_same_rows(models.pay_factor_effects(spark, data_dir), expected)


def test_factor_effects_fit_rank_deficient_data(spark):
    rows = [
        ("a", "mid", "Remote", 100),
        ("a", "senior", "Remote", 150),
        ("b", "mid", "Hybrid", 70),
    ]
    stored = [
        dict(zip(FACTORS, row), salary_in_eur=Decimal(row[3])) for row in rows * 3
    ]
    effect_rows = fit_factor_effects(
        create_input_df(spark, "stored_salaries", stored)
    ).collect()
    effects = {row.factor_value: row.effect for row in effect_rows}
    fitted = [
        effects[title] * effects[level] * effects[setting]
        for title, level, setting, _ in rows
    ]
    assert fitted == pytest.approx([100, 150, 70])


def test_optimal_segments_match_brute_force():
    points = sorted(random.Random(0).sample(range(1000), 14))

    def cost(starts) -> float:
        segments = [points[a:b] for a, b in zip(starts, [*starts[1:], None])]
        return sum(statistics.pvariance(segment) * len(segment) for segment in segments)

    starts, min_cost = find_optimal_segments(points, [1] * 14, 4)
    assert min_cost == pytest.approx(cost(starts))
    assert min_cost == pytest.approx(
        min(cost([0, *splits]) for splits in combinations(range(1, 14), 3))
    )


def assert_near_optimal_tiers(rows: list) -> None:
    rows = sorted(rows, key=lambda row: row.median_eur)
    medians = [row.median_eur for row in rows]
    tiers = [row.tier for row in rows]
    assert tiers == sorted(tiers) and set(tiers) == set(
        range(1, min(5, len(set(medians))) + 1)
    )
    assert len(set(zip(medians, tiers))) == len(set(medians))
    for centroid, members in group_by_key(
        (row.tier_centre, row.median_eur) for row in rows
    ).items():
        assert centroid == pytest.approx(statistics.fmean(members))
    cost = sum((row.median_eur - row.tier_centre) ** 2 for row in rows)
    assert cost <= 1.05 * find_optimal_segments(medians, [1] * len(medians), 5)[1]


def test_tiers_are_near_optimal(spark, data_dir):
    salaries = group_by_key(
        (row["job_title"], row["salary_in_eur"])
        for row in read_posts_with_salary(data_dir)
    )
    actual = models.pay_tiers(spark, data_dir).collect()
    expected = [
        (title, len(v), float(statistics.median(v))) for title, v in salaries.items()
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert_near_optimal_tiers(actual)


@pytest.mark.parametrize(
    "pay",
    [["0.1"] * 3, [5, 5, 9, 7], [*range(1, 200), 10**7, 10**13]],
    ids=["one", "few", "far"],
)
def test_tiers_handle_few_distinct_or_extreme_medians(spark, pay):
    stored = [
        {"job_title": str(i), "salary_in_eur": Decimal(eur)}
        for i, eur in enumerate(pay)
    ]
    assert_near_optimal_tiers(
        cluster_titles(create_input_df(spark, "stored_salaries", stored)).collect()
    )


def test_salary_model_beats_median_baseline_and_matches_after_reload(
    spark, sample_dir, warehouse
):
    predictions = models.salary_prediction(spark, sample_dir, warehouse).collect()
    assert all(0 < row.predicted_usd < math.inf for row in predictions)
    labelled = group_by_key(
        (row.held_out, row) for row in predictions if row.actual_usd
    )
    train_median = statistics.median(row.actual_usd for row in labelled[False])
    model_error = statistics.median(
        abs(math.log(r.predicted_usd / r.actual_usd)) for r in labelled[True]
    )
    baseline_error = statistics.median(
        abs(math.log(train_median / r.actual_usd)) for r in labelled[True]
    )
    assert model_error < 0.5 * baseline_error
    raw_df = read_input(spark, sample_dir, "salary_rows").drop(
        "salary", "salary_in_usd"
    )
    rescored_df = predict_salaries(raw_df, load_model(warehouse, "salary_model"))
    assert_same_rows(
        rescored_df.select("row_id", "predicted_usd"),
        [(r[0], r[3]) for r in predictions],
    )


def test_category_model_is_accurate_and_matches_after_reload(
    spark, sample_dir, warehouse
):
    raw_rows = read_input_rows(sample_dir, "salary_rows")
    titles = {row["row_id"]: by_hand.cleaned(row["job_title"]) for row in raw_rows}
    predictions = models.job_category_prediction(spark, sample_dir, warehouse).collect()
    assert sorted(row.row_id for row in predictions) == sorted(
        i for i in titles if titles[i] is not None
    )
    labelled = group_by_key(
        (row.held_out, row) for row in predictions if row.given_category is not None
    )
    train_titles = {titles[row.row_id] for row in labelled[False]}
    unseen = [row for row in labelled[True] if titles[row.row_id] not in train_titles]
    for rows, min_accuracy in ((labelled[True], 0.9), (unseen, 0.75)):
        assert (
            statistics.fmean(r.given_category == r.predicted_category for r in rows)
            > min_accuracy
        )
    model = warehouse.read("category_model")
    rescored_df = predict_categories(
        read_input(spark, sample_dir, "salary_rows"), model
    )
    rescored_rows = set(rescored_df.select("row_id", "predicted_category").collect())
    assert {
        (row.row_id, row.predicted_category) for row in predictions
    } <= rescored_rows


@pytest.mark.parametrize(
    "job", [models.salary_prediction, models.job_category_prediction]
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_tables, odd_dir, tmp_path, job
):
    label_overrides = {"salary_in_usd": "1", "salary": "1"}
    if job is models.job_category_prediction:
        label_overrides = {"job_category": "Other"}
    relabelled = [
        r | label_overrides if r["row_id"] % 5 == 0 else r
        for r in odd_tables["salary_rows"]
    ]
    before_df = job(spark, odd_dir)
    after_df = job(spark, write_tables(tmp_path, {"salary_rows": relabelled}))
    assert before_df.filter(isnull(before_df.columns[-1])).isEmpty()
    assert_same_rows(
        *(df.select("row_id", df.columns[-1]) for df in (before_df, after_df))
    )


@pytest.mark.parametrize(
    "job", [models.salary_prediction, models.job_category_prediction]
)
def test_new_batch_is_scored_without_retraining(
    spark, odd_dir, warehouse, tmp_path, job
):
    batch_dir = write_tables(
        tmp_path, {"salary_rows": [{"row_id": 1, "job_title": "ML Engineer"}]}
    )
    assert job(spark, batch_dir, warehouse).first()[-1] is None
    job(spark, odd_dir, warehouse)
    assert job(spark, batch_dir, warehouse, train=False).first()[-1] is not None


def test_salary_model_is_robust_to_outliers(spark):
    rows = [("junior", "50000"), ("senior", "100000")] * 10
    rows += [("junior", "1e150"), ("senior", "1e-300"), ("senior", "8333")]
    raw_df = create_input_df(
        spark,
        "salary_rows",
        [{"job_title": t, "salary_in_usd": usd} for t, usd in rows],
    )
    predictions_df = predict_salaries(raw_df, train_salary_model(raw_df)).select(
        "job_title", "predicted_usd"
    )
    assert dict(predictions_df.collect()) == pytest.approx(
        {"junior": 5e4, "senior": 1e5}, rel=0.01
    )


def test_models_train_on_single_example(spark):
    example = {"job_title": " ", "job_category": "Only", "salary_in_usd": "500"}
    train_df, unseen_df = (
        create_input_df(spark, "salary_rows", [row])
        for row in (example, {"job_title": "new"})
    )
    assert predict_salaries(unseen_df, train_salary_model(train_df)).first()[
        -1
    ] == pytest.approx(500)
    assert (
        predict_categories(unseen_df, train_category_model(train_df)).first()[-1]
        == "only"
    )


def test_category_model_handles_high_cardinality_labels(spark):
    rows = [{"job_title": f"job{i}x", "job_category": f"kind {i}"} for i in range(120)]
    raw_df = create_input_df(spark, "salary_rows", rows)
    predictions_df = predict_categories(raw_df, train_category_model(raw_df))
    assert predictions_df.filter("predicted_category = job_category").count() == 120


def test_scoring_avoids_shuffling_titles_per_token_and_rows_of_frequent_titles(
    spark, capsys
):
    rows = [
        {"row_id": i, "job_title": "data engineer", "job_category": "data"}
        for i in range(4)
    ]
    raw_df = create_input_df(spark, "salary_rows", rows)
    model = train_category_model(raw_df)
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        patch(
            "payscope.models.category.materialize", wraps=materialize
        ) as materialize_spy,
    ):
        predict_categories(raw_df, model).explain("formatted")
        for call in materialize_spy.call_args_list:
            call.args[0].explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs
    assert not [
        columns
        for columns in shuffle_inputs
        if "token#" in columns and "job_title#" in columns
    ]
    assert not [columns for columns in shuffle_inputs if "row_id#" in columns]


def expected_category(title: str | None, examples: list[tuple[str, str]]) -> str:
    def tokenize(text: str) -> list[str]:
        return [
            token for w in set(text.split()) for token in (w, f"{w[:4]}-", f"-{w[-4:]}")
        ]

    label_counts = Counter(label for _, label in examples)
    token_counts = {
        k: Counter(t for text, label in examples if label == k for t in tokenize(text))
        for k in label_counts
    }
    vocabulary = set().union(*token_counts.values())
    known_tokens = [token for token in tokenize(title or "") if token in vocabulary]
    majority_label = min(label_counts, key=lambda label: (-label_counts[label], label))

    def loss(label: str) -> float:
        likelihoods = [
            (token_counts[label][t] + 1)
            / (token_counts[label].total() + len(vocabulary))
            for t in known_tokens
        ]
        return round(-math.log(label_counts[label] * math.prod(likelihoods)), 9)

    return min(
        sorted(
            k
            for k in label_counts
            if k == majority_label or token_counts[k].keys() & known_tokens
        ),
        key=loss,
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 3_000, 10**6], ids=["none", "some", "all"]
)
def test_categories_match_reference_at_any_broadcast_threshold(spark, broadcast_bytes):
    rng = random.Random(0)
    words = ["data", "database", "analyst", "catalyst", *(f"w{i}rd" for i in range(20))]
    titles = ["data analyst"] * 20 + [
        " ".join(rng.choices(words, k=3)) for _ in range(120)
    ]
    examples = [(title, rng.choice("abc")) for title in titles[:80]]
    train_rows = [
        {"job_title": title, "job_category": label} for title, label in examples
    ]
    model = train_category_model(create_input_df(spark, "salary_rows", train_rows))
    titles += [None, " ", "unseen"]
    raw_df = create_input_df(
        spark, "salary_rows", [{"job_title": title} for title in titles]
    )
    predictions_df = predict_categories(raw_df, model, broadcast_bytes)
    assert predictions_df.columns == [*raw_df.columns, "predicted_category"]
    expected = [(title, expected_category(title, examples)) for title in titles]
    assert_same_rows(predictions_df.select("job_title", "predicted_category"), expected)


def test_salary_model_handles_large_title_vocabulary(spark):
    salary_by_title = {f"job{i}x": 60_000 * (1 + i % 2) for i in range(1000)}
    rows = [
        {"job_title": title, "salary_in_usd": str(usd)}
        for title, usd in salary_by_title.items()
    ]
    raw_df = create_input_df(spark, "salary_rows", rows * 2)
    predictions = predict_salaries(raw_df, train_salary_model(raw_df)).collect()
    assert (
        statistics.fmean(
            0.9 < r.predicted_usd / salary_by_title[r.job_title] < 1.1
            for r in predictions
        )
        > 0.95
    )
