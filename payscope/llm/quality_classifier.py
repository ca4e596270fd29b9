"""A document quality classifier: a two-layer network over pooled random-indexing word vectors."""

import io
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from payscope.llm.arrays import matrix_to_binary
from payscope.llm.documents import sanitized_text
from payscope.llm.network import Network, fit_network
from payscope.llm.tasks import checkpointed, with_computed_columns
from payscope.llm.word_vectors import POOLED_DIM, build_context_table, pooled_vectors


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier network, about 8 MB regardless of corpus size."""

    contexts: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
    ) -> "QualityModel":
        """Train word vectors on all texts, and the network on `labels` (`doc_id`, `quality`).

        The network uses at most `max_labelled` documents, sampled by a hash of their id. Labels
        other than 0 and 1, null ids and labels with no matching document are ignored. Duplicate
        ids use the lowest label and a single text. With no labels, every score is 0.5.
        """
        contexts = build_context_table(docs)
        broadcast_contexts = docs.sparkSession.sparkContext.broadcast(contexts)
        sample = _sample_labels(
            labels.join(docs.select("doc_id"), "doc_id", "semi"), max_labelled
        )

        def embed_texts(texts: pa.Array) -> list:
            return [matrix_to_binary(pooled_vectors(texts, broadcast_contexts.value))]

        labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        pooled = with_computed_columns(
            labelled, embed_texts, [sanitized_text()], "pooled binary"
        )
        rows = (
            pooled.groupBy("doc_id", "quality")
            .agg(F.min("pooled").alias("pooled"))
            .collect()
        )
        rows.sort()
        features = np.frombuffer(b"".join(row.pooled for row in rows), np.float32)
        targets = np.array([row.quality for row in rows], np.float64)
        return cls(contexts, fit_network(features.reshape(-1, POOLED_DIM), targets))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, based only on the text.

        Null, empty and blank texts are all scored as a text with no words.
        """
        broadcast_contexts = docs.sparkSession.sparkContext.broadcast(self.contexts)
        network = self.network

        def score_batch(texts: pa.Array) -> list:
            return [
                network.probabilities(pooled_vectors(texts, broadcast_contexts.value))
            ]

        return with_computed_columns(
            docs, score_batch, [sanitized_text()], "score double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory on any file system that Spark can access."""
        buffer = io.BytesIO()
        np.savez(buffer, contexts=self.contexts, **asdict(self.network))
        spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]})).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        arrays = dict(np.load(io.BytesIO(spark.read.parquet(path).first().arrays)))
        return cls(arrays.pop("contexts"), Network(**arrays))


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` valid labels by id hash, sorting only about twice that many rows."""
    valid_labels = labels.filter(col("quality").isin(0, 1))
    valid_labels = checkpointed(
        valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    return (
        valid_labels.filter(bucket < 2 * max_rows)
        .orderBy(bucket, "doc_id")
        .limit(max_rows)
    )
