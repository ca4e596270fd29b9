"""Tests for the quality rules and quality classifier. Low-quality texts are synthetic."""

import random
import statistics
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, length, when

from payscope.llm import jobs
from payscope.llm.network import fit_temperature, fit_network
from payscope.llm.quality_classifier import QualityModel
from payscope.llm.quality_rules import Rule, RuleEstimate, apply_rules, cascade_order
from payscope.llm.word_vectors import build_context_table
from payscope.sources.inputs import read_input
from tests.helpers import read_input_rows
from tests.llm import by_hand
from tests.llm.made_up import create_documents_df, generate_text, words


def test_metrics_match_reference_and_only_low_quality_is_rejected(
    spark, corpus_dir, sample_dir, texts
):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }
    actual = jobs.quality_rules(spark, corpus_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row[1:6] == by_hand.expected_text_metrics(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        if row.base_failed or row.doc_id in quality_by_id:
            assert row.kept == (not row.base_failed and quality_by_id[row.doc_id] == 1)


def test_each_rule_rejects_matching_low_quality_text(spark):
    rng = random.Random(0)
    texts_by_rule = {
        None: generate_text(rng, 100),
        "too_short": generate_text(rng, 49),
        "repeated_phrases": " ".join(words(rng, 30) * 2),
        "symbols": "# ".join(words(rng, 100)),
        "shouting": generate_text(rng, 100).upper(),
        "repeated_lines": " ".join(words(rng, 100)) + "\nmenu" * 9,
        "word_length": " ".join(word * 9 for word in words(rng, 100)),
    }
    actual = apply_rules(
        create_documents_df(spark, enumerate(texts_by_rule.values()))
    ).collect()
    assert {row.rejected_by: row.text for row in actual} == texts_by_rule


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rule_stats = {
        "slow": (9, {1, 2, 3, 4}),
        "twin": (1.1, {1, 2}),
        "quick": (1, {1, 2}),
    }
    rule_stats["rare"] = (2, {5})
    estimates = [
        RuleEstimate(Rule(name, bool), *stats) for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in cascade_order(estimates)] == [
        "quick",
        "rare",
        "slow",
        "twin",
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule("empty", lambda text: not text.words),
        Rule("odd", lambda text: 1 / text.n_words > 1),
    ]
    result_df = apply_rules(
        create_documents_df(spark, {1: "", 2: "word"}), rules, sample_rows=0
    )
    assert dict(result_df.select("doc_id", "kept").collect()) == {1: False, 2: True}


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }
    scored_rows = jobs.quality_scores(spark, sample_dir).collect()
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert statistics.fmean(row.predicted == label for row in held_out_rows) >= 0.9

    is_held_out = col("doc_id").isin(
        [row.doc_id for row in scored_rows if row.held_out]
    )
    flipped_quality = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_input(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_input(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(11).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = dict(
        jobs.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun_scores == pytest.approx({row.doc_id: row.score for row in scored_rows})


def test_scores_match_after_reload_and_default_to_half_without_labels(
    spark, odd_texts, tmp_path
):
    docs_df = create_documents_df(spark, odd_texts)
    labels_df = docs_df.select(
        "doc_id", (length("text") > 500).cast("int").alias("quality")
    )
    model = QualityModel.fit(docs_df, labels_df, max_labelled=50)
    model.save(spark, f"{tmp_path}/model")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model")
    assert sorted(loaded_model.score(docs_df).collect()) == sorted(
        model.score(docs_df).collect()
    )
    unlabelled_model = QualityModel.fit(docs_df, labels_df.limit(0))
    assert {row.score for row in unlabelled_model.score(docs_df).collect()} == {0.5}


def test_words_with_same_context_get_same_vector(spark):
    table = build_context_table(
        create_documents_df(
            spark, {1: "the cat sleeps", 2: "the dog sleeps", 3: "alone"}
        )
    )
    nonzero_vectors = table[table.any(1)]
    assert len(nonzero_vectors) == 4 and len(np.unique(nonzero_vectors, axis=0)) == 3


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(1) > 0).astype(float)
    network = fit_network(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = (rng.logistic(size=len(log_odds)) < log_odds).astype(float)
    assert fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.05)
