"""Jobs that train and apply models on salary data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payscope.functions.text import clean_field
from payscope.loads.cleaning import drop_missing_titles
from payscope.models import category, effects, salary, tiers
from payscope.models.learning import is_held_out, load_model, save_model
from payscope.sources.inputs import read_input, read_repartitioned
from payscope.sources.scratch import materialize
from payscope.sources.warehouse import Warehouse


def pay_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how title, experience and work mode each affect pay, controlling for the others."""
    return effects.fit_factor_effects(read_input(spark, data_dir, "stored_salaries"))


def pay_tiers(spark: SparkSession, data_dir: str, n_tiers: int = 5) -> DataFrame:
    """Cluster job titles into pay tiers by median pay."""
    return tiers.cluster_titles(read_input(spark, data_dir, "stored_salaries"), n_tiers)


def salary_prediction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    train: bool = True,
) -> DataFrame:
    """Train and save `salary_model`, then predict pay for every submission.

    If `train` is false, score the input with the most recently saved model.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    model_name = "salary_model"
    raw_df = read_repartitioned(spark, data_dir, "salary_rows")
    if train:
        model = salary.train_salary_model(raw_df.filter(~is_held_out()))
        save_model(model, warehouse, model_name)
    else:
        model = load_model(warehouse, model_name)
    return salary.predict_salaries(raw_df, model).select(
        "row_id",
        is_held_out().alias("held_out"),
        salary.reported_pay().alias("actual_usd"),
        "predicted_usd",
    )


def job_category_prediction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    train: bool = True,
) -> DataFrame:
    """Train and save `category_model`, then predict a category for every row with a job title.

    If `train` is false, score the input with the most recently saved model.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    model_name = "category_model"
    raw_df = drop_missing_titles(read_input(spark, data_dir, "salary_rows"))
    if train:
        model = materialize(
            category.train_category_model(raw_df.filter(~is_held_out()))
        )
        if not model.isEmpty():
            warehouse.replace(model_name, model)
    else:
        model = warehouse.read(model_name)
    return category.predict_categories(raw_df, model).select(
        "row_id",
        is_held_out().alias("held_out"),
        clean_field(col("job_category")).alias("given_category"),
        "predicted_category",
    )
