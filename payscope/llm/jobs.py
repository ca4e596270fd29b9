"""Named corpus jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from payscope.llm.documents import sanitized_text
from payscope.llm.embedding_dedup import find_near_duplicate_vectors
from payscope.llm.minhash import SimilarityConfig, cluster_near_duplicates
from payscope.llm.packing import pack_documents
from payscope.llm.quality_classifier import QualityModel
from payscope.llm.quality_rules import BASE_RULES, apply_rules
from payscope.llm.secret_scan import KNOWN_FORMS, find_secrets
from payscope.llm.sentence_pieces import round_trip
from payscope.llm.substring_dedup import remove_repeated_windows
from payscope.llm.suffix_dedup import remove_repeated_bytes
from payscope.llm.token_counts import count_tokens
from payscope.sources.inputs import read_input

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = PIECE_MODEL,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the context limit."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Remove previously seen word windows; return counts and a hash of the remaining text."""
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_windows(read_documents(spark, data_dir), window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, cut_off: float = 0.7
) -> DataFrame:
    """Train a quality classifier, holding out a quarter of the labels, and score each document."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = QualityModel.fit(
        docs, read_input(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= cut_off).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Assign each document piece to a position in a 2048-token training sequence."""
    docs = read_documents(spark, data_dir)
    pieces = pack_documents(docs, tokenizer_file, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def minhash_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster using MinHash."""
    config = SimilarityConfig(shingle_words, threshold)
    return cluster_near_duplicates(read_documents(spark, data_dir), config)


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document with SentencePiece and check whether decoding restores its text."""
    return round_trip(read_documents(spark, data_dir), model_file).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == sanitized_text()).alias("round_trip"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for credentials; return all spans, plus counts and a hash of known formats."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_FORMS
        ],
        sha2(format_spans(filter_by_kind(*KNOWN_FORMS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic text metrics for each document and whether it passes the quality rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_rules(read_documents(spark, data_dir), report=metrics)
    # The base rules only compare metrics, so they also work on DataFrame columns.
    too_short, repetitive = (rule.rejects(results) for rule in BASE_RULES)
    return results.select(
        "doc_id", *metrics, (too_short | repetitive).alias("base_failed"), "kept"
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, window: int = 100
) -> DataFrame:
    """Remove previously seen byte sequences; return counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir), window).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Find each vector's similarity links within its label, and its near-duplicate cluster."""
    return find_near_duplicate_vectors(
        read_input(spark, data_dir, "embeddings"), threshold
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has fewer partitions than cores."""
    docs = read_input(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores, "doc_id")
        if docs.rdd.getNumPartitions() < n_cores
        else docs
    )
