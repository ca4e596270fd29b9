"""Shared model utilities: holdout split, title tokenization and model persistence."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, coalesce, col, lit, regexp_extract_all

from payscope.operators.frames import create_literal_df
from payscope.sources.warehouse import Warehouse

# Every Nth row is held out from training for model evaluation.
HOLD_OUT_EVERY = 5


def is_held_out() -> Column:
    """Return whether a row belongs to the holdout set."""
    return col("row_id") % HOLD_OUT_EVERY == 0


def tokenize_title(title: Column) -> Column:
    """Split a cleaned title into distinct words, returning an empty array for null."""
    words = regexp_extract_all(coalesce(title, lit("")), lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    return array_distinct(words)


def save_model(model: PipelineModel | None, warehouse: Warehouse, name: str) -> None:
    """Save the model, if any, to a new directory and then record its location in table `name`."""
    if model is None:
        return
    location = warehouse.folder(f"_models/{name}/{uuid.uuid4().hex}")
    model.write().session(warehouse.spark).save(location)
    warehouse.replace(
        name, create_literal_df(warehouse.spark, [[location]], "location: string")
    )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under `name`."""
    return PipelineModel.load(warehouse.read(name).first().location)
