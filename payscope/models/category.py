"""Predict a post's job category from its title alone.

Uses Naive Bayes on the title's words and their prefixes and suffixes, which also handles misspelt
and unseen titles. The model is a table of counts applied with a join, so it scales to any number
of tokens and categories. Training and scoring operate on distinct titles.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exp,
    explode,
    expm1,
    flatten,
    floor,
    left,
    lit,
    log,
    log1p,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    rint,
    struct,
    transform,
    when,
)

from payscope.functions.text import clean_field, is_missing
from payscope.loads.cleaning import clean_text, drop_missing_titles
from payscope.models.learning import tokenize_title
from payscope.operators.frames import null_safe_join, record, union_all
from payscope.sources.scratch import materialize

BROADCAST_BYTES = 16 * 2**20

_WORD_END_LENGTH = 4
_ROW_OVERHEAD_BYTES = 64

# Added to every title so that titles with no known tokens fall back to the most frequent category.
_BIAS_TOKEN = ""


def train_category_model(raw_df: DataFrame) -> DataFrame:
    """Train the model, returning one row per co-occurring `token` and `job_category`.

    With Laplace (add-one) smoothing, a category's log score is its `prior`, minus its `cost` for
    each in-vocabulary token of the title, plus the `gain` of each token seen with that category.
    """
    title_counts_df = (
        drop_missing_titles(raw_df)
        .groupBy("job_title", "job_category")
        .agg(count("*").alias("n"))
    )
    examples_df = clean_text(title_counts_df.filter(~is_missing(col("job_category"))))
    token_counts_df = materialize(
        examples_df.select(_explode_tokens(col("job_title")), "job_category", "n")
        .groupBy("token", "job_category")
        .agg(F.sum("n").alias("n"))
    )
    is_word = col("token") != _BIAS_TOKEN
    vocab_size = max(
        token_counts_df.filter(is_word).select("token").distinct().count(), 1
    )
    categories_df = materialize(
        token_counts_df.groupBy("job_category").agg(
            log(F.sum(when(~is_word, col("n")))).alias("prior"),
            log(F.sum(when(is_word, col("n")).otherwise(0)) + vocab_size).alias("cost"),
        )
    )
    top_category_df = categories_df.orderBy(desc("prior"), "job_category").limit(1)
    weights_df = union_all(
        null_safe_join(
            token_counts_df.filter(is_word), categories_df, ["job_category"], "inner"
        ),
        top_category_df.withColumns({"token": lit(_BIAS_TOKEN), "n": lit(0)}),
    )
    return weights_df.select(
        "token", "job_category", "prior", "cost", log1p("n").alias("gain")
    )


def predict_categories(
    raw_df: DataFrame, model_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add `predicted_category`, which is null only if the model is empty.

    The most frequent tokens and titles are broadcast, up to about `broadcast_bytes` each, and the
    rest use a shuffle join. The limit does not affect the predictions.
    """
    # Key tokens by title ID: repeating the text on every token would be quadratic in title length.
    title_counts_df = raw_df.groupBy("job_title").agg(count("*").alias("n_uses"))
    titles_df = materialize(
        title_counts_df.withColumn("title_id", monotonically_increasing_id())
    )
    tokens_df = titles_df.select(
        "title_id", _explode_tokens(clean_field(col("job_title")))
    )
    matched_df = _look_up(
        tokens_df, _group_weights_by_token(model_df), "token", "inner", broadcast_bytes
    )
    predictions_df = titles_df.join(_best_categories(matched_df), "title_id").drop(
        "title_id"
    )
    lookup_df = predictions_df.withColumn(
        "n_bytes", _estimate_row_bytes("job_title", "predicted_category")
    )
    return _look_up(raw_df, lookup_df, "job_title", "left", broadcast_bytes)


def _group_weights_by_token(model_df: DataFrame) -> DataFrame:
    """Return one row per token, with its per-category weights collected in `offers`."""
    n_posts = when(col("token") == _BIAS_TOKEN, exp("prior")).otherwise(expm1("gain"))
    return model_df.groupBy("token").agg(
        collect_list(struct("job_category", "prior", "cost", "gain")).alias("offers"),
        F.sum(rint(n_posts)).alias("n_uses"),
        F.sum(_estimate_row_bytes("token", "job_category")).alias("n_bytes"),
    )


def _best_categories(matched_df: DataFrame) -> DataFrame:
    """Return the top-scoring `predicted_category` per `title_id` from its matched token weights."""
    # Count each token once, using the first element of its `offers` array.
    n_known_tokens = F.sum("n_first").over(Window.partitionBy("title_id")) - 1
    score = col("prior") - n_known_tokens * col("cost") + col("gain")
    best_category = F.min(record(loss=col("loss"), category=col("job_category")))[
        "category"
    ]
    return (
        matched_df.select("title_id", posexplode("offers").alias("place", "offer"))
        .select("title_id", "place", "offer.*")
        .groupBy("title_id", "job_category", "prior", "cost")
        .agg(F.sum("gain").alias("gain"), count_if(col("place") == 0).alias("n_first"))
        .withColumn("loss", F.round(-score, 9))
        .groupBy("title_id")
        .agg(best_category.alias("predicted_category"))
    )


def _look_up(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str, max_bytes: int
) -> DataFrame:
    """Perform an inner or left join, shuffling only the rows with infrequent keys.

    `lookup_df` has one row per key, with its frequency (`n_uses`) and row size (`n_bytes`). Keys
    are bucketed by log2 of their frequency, and the top buckets that fit `max_bytes` are broadcast.
    """
    lookup_df = materialize(lookup_df)
    bucket = floor(log2("n_uses"))
    sizes = dict(
        sorted(lookup_df.groupBy(bucket).agg(F.sum("n_bytes")).collect(), reverse=True)
    )
    hot_buckets = [
        b for b, total in zip(sizes, accumulate(sizes.values())) if total <= max_bytes
    ]
    hot_df = broadcast(
        lookup_df.filter(bucket.isin(hot_buckets)).drop("n_uses", "n_bytes")
    )
    # Force a sort-merge join: the rest exceeds the broadcast budget, even if Spark underestimates
    # its size from the compressed files.
    rare_df = (
        lookup_df.filter(~bucket.isin(hot_buckets))
        .drop("n_uses", "n_bytes")
        .hint("merge")
    )
    if len(hot_buckets) == len(sizes):
        return null_safe_join(df, hot_df, [join_key], how)
    unmatched_df = null_safe_join(df, hot_df, [join_key], "left_anti")
    return null_safe_join(df, hot_df, [join_key], "inner").union(
        null_safe_join(unmatched_df, rare_df, [join_key], how)
    )


def _estimate_row_bytes(*text_columns: str) -> Column:
    return octet_length(concat_ws("", *text_columns)) + _ROW_OVERHEAD_BYTES


def _explode_tokens(title: Column) -> Column:
    def expand_word(word: Column) -> Column:
        prefix = concat(left(word, lit(_WORD_END_LENGTH)), lit("-"))
        suffix = concat(lit("-"), right(word, lit(_WORD_END_LENGTH)))
        return array(word, prefix, suffix)

    tokens = flatten(transform(tokenize_title(title), expand_word))
    return explode(array_append(tokens, _BIAS_TOKEN)).alias("token")
