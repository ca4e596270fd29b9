"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to the expensive deduplication stages. Each stage is
checkpointed as Parquet in the shared directory before the next one reads it, so losing an executor
only reruns tasks of the current stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size, when

from payscope.llm.documents import apply_text_operator
from payscope.llm.jobs import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, read_documents
from payscope.llm.minhash import drop_near_duplicates
from payscope.llm.packing import pack_documents
from payscope.llm.quality_rules import apply_rules
from payscope.llm.secret_scan import redact_secrets
from payscope.llm.substring_dedup import remove_repeated_windows
from payscope.llm.tasks import checkpointed


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with no text."""
    return apply_text_operator(docs, apply_rules, keep=col("kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words and drop documents left empty."""
    has_removals = col("n_removed") > 0
    all_removed = col("n_removed") == col("n_words")
    return apply_text_operator(
        docs,
        remove_repeated_windows,
        when(has_removals, col("kept_text")),
        keep=~(has_removals & all_removed),
    )


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return apply_text_operator(
        docs, redact_secrets, when(size("secrets") > 0, col("redacted"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks into 2048-token sequences."""
    chunks_df = pack_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT_ID)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
