"""Jobs that analyse the classifier's scores for the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from taglens.defaults import TOP_K
from taglens.operators import agreement, class_names, classification, score_statistics
from taglens.sources.scratch import broadcast_if_small
from taglens.sources.tables import read_archive, read_label_lines, read_table


def top_k_classes(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Select each photo's top-k classes from its full score vector.

    Returns one row per `photo_id` and 1-based `rank` with the `class_id` and its original `score`.
    """
    vectors = read_table(spark, data_dir, "score_vectors")
    top_k = classification.explode_predictions(
        vectors, classification.top_k_from_vector("scores", k)
    )
    return top_k.drop("scores")


def top_k_score_mass(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Compute the cumulative score mass of the top-k classes to help choose k.

    Returns one row per `k` with the mean and minimum sum of a photo's top-k scores, and
    `n_cut_short`, the number of photos with more than k detected classes.
    """
    return score_statistics.score_mass(
        read_table(spark, data_dir, "score_vectors"), max_k
    )


def name_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the human-readable class name to every stored prediction, including unscored ones.

    Returns one row per photo and class. `name` is '' for unnamed classes.
    """
    scores = read_table(spark, data_dir, "photo_scores").drop("scored_at").distinct()
    labels = class_names.class_labels(*read_label_lines(spark, data_dir))
    return class_names.with_class_names(scores, broadcast_if_small(labels))


def unmatched_synsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the classes whose uid has no name, and count the stored predictions they affect.

    Returns one row per unnamed class with its `uid`, the mapping's `line_no`, and `n_predictions`.
    """
    labels = class_names.class_labels(*read_label_lines(spark, data_dir))
    unnamed_classes = broadcast_if_small(class_names.unnamed_classes(labels))
    prediction_counts = (
        read_table(spark, data_dir, "photo_scores")
        .join(unnamed_classes, "class_id", "left_semi")
        .groupBy("class_id")
        .agg(count_distinct("photo_id").alias("n_predictions"))
    )
    return unnamed_classes.join(prediction_counts, "class_id", "left").fillna(
        {"n_predictions": 0}
    )


def class_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each class's support, top-1 count and score distribution.

    Returns one row per class with its photo count `n`, top-1 count, high-confidence count, and
    exact mean, median and maximum score.
    """
    return score_statistics.class_profile(read_table(spark, data_dir, "photo_scores"))


def class_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the class pairs that the image model confuses, based on its top two predictions.

    Returns one row per `best_class` and `second_class` with the pair's photo count, its `share` of
    the top class's photos, and the mean margin between the two scores.
    """
    return score_statistics.confusions(read_table(spark, data_dir, "photo_scores"))


def class_top_photos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List each class's highest-scoring photos with their tags for manual review.

    Returns one row per class and 1-based `rank`, with ties broken by lowest photo id. Untagged
    photos are included with an empty tag list.
    """
    return score_statistics.top_photos(*read_archive(spark, data_dir), k)


def class_name_tag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a class is predicted for photos tagged with its name.

    Returns one row per named class with counts of photos tagged with its name (`n_named`), photos
    with it as top class (`n_best`), photos meeting both conditions (`n_named_best`), and photos
    tagged with its name where it is predicted at any rank (`n_named_kept`). `agreement` is
    `n_named_best / n_named`.
    """
    labels = class_names.class_labels(*read_label_lines(spark, data_dir))
    return agreement.name_agreement(*read_archive(spark, data_dir), labels)


def score_calibration_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check score calibration against user tags to validate the score thresholds.

    Returns one row per top-1 score bin (`band`, 0 to 9) with its photo count, the number of photos
    with a tag matching their top class's name, and the mean score.
    """
    labels = class_names.class_labels(*read_label_lines(spark, data_dir))
    return agreement.calibration(*read_archive(spark, data_dir), labels)
