"""Approximate jobs that trade a small, documented error for much lower shuffle and memory costs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from taglens.defaults import VOCAB_SIZE
from taglens.functions.text import decode_utf8
from taglens.operators import similarity, sketches
from taglens.operators.uploads import tag_lines
from taglens.sources.store import Store
from taglens.sources.tables import read_archive, read_table


def approx_vocabulary(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    error: float = 2e-5,
) -> DataFrame:
    """Estimate the most frequent tags in the tag files.

    The columns are `tag_id`, `tag` and `n_estimate`. Estimates never exceed the true count, and
    undercount by at most `error` times the total number of lines.
    """
    lines = tag_lines(read_table(spark, data_dir, "tag_files"))
    return sketches.frequent_tags(lines, vocab_size, error).select(
        "tag_id", decode_utf8("tag").alias("tag"), col("n").alias("n_estimate")
    )


def approx_tags_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tags for each predicted class.

    One row per class predicted for a tagged photo, with `n_photos_estimate` and `n_tags_estimate`.
    Both have a standard error below 1%.
    """
    return sketches.approx_distinct_per_class(*read_archive(spark, data_dir))


def approx_tag_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily tag sketches and use them to estimate distinct tag counts over time.

    One row per `day`, with daily, rolling 30-day and cumulative distinct counts. All have a
    standard error below 1%.
    """
    daily_sketches = sketches.daily_tag_sketches(
        read_table(spark, data_dir, "photo_tags")
    )
    return sketches.tag_growth(
        Store(spark, out_dir).write("daily_sketches", daily_sketches)
    )


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate each class's score percentiles for setting per-class confidence thresholds.

    One row per class and `percent`. `score` is one of the class's `n` observed scores, with a rank
    error of at most 0.05%.
    """
    return sketches.score_quantiles(
        read_table(spark, data_dir, "photo_scores"), percents
    )


def approx_probability_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC without sorting its test examples.

    One row per class, with exact positive and negative counts and an `area_estimate` accurate to
    about 0.002.
    """
    return sketches.approx_roc_auc(read_table(spark, data_dir, "scored_labels"))


def approx_similar_tags(
    spark: SparkSession, data_dir: str, k: int = 5, min_recall: float = 0.95
) -> DataFrame:
    """Find tags used for similar image content, such as translations and spelling variants.

    Up to `k` rows per tag that appears on at least five photos with a predicted class, each with a
    `neighbour` and the exact `cosine` similarity. Nearest-neighbour recall is approximately
    `min_recall` or higher.
    """
    tags, scores = read_archive(spark, data_dir)
    return similarity.similar_tags(tags, scores, k, min_recall=min_recall)
