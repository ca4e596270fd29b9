"""End-to-end pipeline tests and edge cases for each stage and operator. Credentials are fake."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from payscope.llm import jobs
from payscope.llm.quality_classifier import QualityModel
from tests.helpers import assert_same_rows
from tests.llm.made_up import apply_random_edits, create_documents_df, generate_text

RNG = random.Random(2)
FIRST, SECOND, THIRD, PASSAGE = (generate_text(RNG, n) for n in (300, 200, 150, 60))

# Names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "_work",
    "_WORK_",
    "document",
    "kept",
    "N_Words",
    "ids",
    "id",
    "start",
    "count",
    "a.b",
]


def fit_and_score(docs_df):
    return QualityModel.fit(
        docs_df, docs_df.select("doc_id", lit(1).alias("quality"))
    ).score(docs_df)


@pytest.fixture(scope="module")
def awkward_docs(spark):
    """Documents with duplicate rows, a duplicate ID, a null ID, null text and invalid UTF-8."""
    rows = [
        (1, FIRST),
        (1, FIRST),
        (2, f"a {SECOND}"),
        (2, f"b {THIRD}"),
        (None, FIRST),
        (3, None),
    ]
    invalid_utf8_df = spark.sql(
        "SELECT 4L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text"
    )
    extra_columns = {name: lit("own") for name in CONFLICTING_COLUMN_NAMES}
    extra_columns |= {
        "n_chars": lit(None).cast("bigint"),
        "tags": create_map(lit(1), lit(2)),
    }
    return (
        create_documents_df(spark, rows)
        .union(invalid_utf8_df)
        .withColumns(extra_columns)
    )


def test_pipeline_applies_every_stage_and_preserves_clean_text(
    spark, tmp_path, tokenizer_dir
):
    texts = {
        1: f"{FIRST} {PASSAGE}",
        2: f"{FIRST} {PASSAGE}",
        3: apply_random_edits(RNG, f"{FIRST} {PASSAGE}", 2),
        4: f"{SECOND} {PASSAGE}",
        5: f"{THIRD} password=made-up-123 end",
        6: PASSAGE,
        7: "spam " * 100,
        8: None,
    }
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.PACKING_TOKENIZER))
    expected_texts = {1: texts[1], 4: SECOND, 5: f"{THIRD} password=[SECRET] end"}
    pieces = run(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(piece.doc_id, np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces],
        [
            (doc_id, [*tokenizer.encode(text).ids, 1])
            for doc_id, text in expected_texts.items()
        ],
    )


def test_n_chars_is_updated_only_for_modified_text(spark):
    docs_df = create_documents_df(
        spark, {1: "token=made-up-123", 2: "clean"}
    ).withColumn("n_chars", lit(-1))
    result_df = dict(STAGES)["secret_scan"](spark, docs_df, "")
    assert_same_rows(result_df, [(1, "token=[SECRET]", 14), (2, "clean", -1)])


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [1, 1, 2, 2, None]),
        ("near_dedup", [1, 2, None, 3, 4]),
        ("substring_dedup", [1, 2, None, 3, 4]),
        ("secret_scan", [1, 1, 2, 2, None, 3, 4]),
        ("packing", [1, 1, 2, 2, None, 3, 4]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, awkward_docs, name, ids):
    stage = dict(STAGES)[name]
    result_df, empty_result_df = (
        stage(spark, df, "") for df in (awkward_docs, awkward_docs.limit(0))
    )
    assert_same_rows(result_df.select("doc_id"), [[doc_id] for doc_id in ids])
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )
    if name != "packing":
        assert result_df.dtypes == awkward_docs.dtypes
        assert set(
            result_df.select(
                *(f"`{column}`" for column in CONFLICTING_COLUMN_NAMES)
            ).first()
        ) == {"own"}
