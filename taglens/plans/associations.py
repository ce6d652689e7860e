"""Jobs that analyse associations between the archive's tags and predicted classes."""

from pyspark.sql import DataFrame, SparkSession

from taglens.defaults import MIN_CONFIDENT_SCORE, PAGE_SIZE, VOCAB_SIZE
from taglens.operators import (
    affinity,
    archive,
    class_names,
    pairs,
    rules,
    similarity,
    suggestions,
)
from taglens.operators.vocabulary import with_tags
from taglens.sources.scratch import broadcast_if_small, materialize
from taglens.sources.tables import read_archive, read_label_lines


def _load_pairs(
    spark: SparkSession, data_dir: str, vocab_size: int, vocab_path: str | None
) -> DataFrame:
    tags, scores = read_archive(spark, data_dir)
    vocabulary = archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    return pairs.archive_pairs(tags, scores, vocabulary)


def _load_labelled_tag_sets(
    spark: SparkSession, data_dir: str, vocab_size: int, vocab_path: str | None
) -> DataFrame:
    tags, scores = read_archive(spark, data_dir)
    vocabulary = archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    return archive.labelled_tag_sets(tags, scores, vocabulary)


def all_pairs_by_class(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    page_size: int = PAGE_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Return all (vocabulary tag, score) pairs for each class, unfiltered and paginated.

    One row per class and `page`, with parallel arrays `tag_ids` and `scores` sorted ascending by
    tag ID, then score. `n_pairs` is the class's total across all pages.
    """
    pairs_df = _load_pairs(spark, data_dir, vocab_size, vocab_path)
    return pairs.paginate_pairs(pairs_df, "class_id", "tag_id", page_size)


def all_pairs_by_tag(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    page_size: int = PAGE_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Return all (class, score) pairs for each vocabulary tag, unfiltered and paginated.

    One row per tag and `page`, with parallel arrays `class_ids` and `scores` sorted ascending by
    class ID, then score. `n_pairs` is the tag's total across all pages.
    """
    pairs_df = _load_pairs(spark, data_dir, vocab_size, vocab_path)
    return pairs.paginate_pairs(pairs_df, "tag_id", "class_id", page_size)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Count the pairs, photos and groups retained at each score threshold, for threshold tuning.

    One row per threshold in `tenths`, with counts of the pairs above it, their distinct photos,
    and the classes and tags that retain at least two pairs.
    """
    return pairs.threshold_sweep(_load_pairs(spark, data_dir, vocab_size, vocab_path))


def tag_class_lift(
    spark: SparkSession, data_dir: str, min_score: float = MIN_CONFIDENT_SCORE
) -> DataFrame:
    """Compute the lift between each tag and each confidently predicted class.

    One row per class and tag that co-occur in at least two photos, including out-of-vocabulary
    tags, with `confidence`, `lift` and their underlying counts.
    """
    return affinity.lift(*read_archive(spark, data_dir), min_score)


def class_signature_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` most discriminative tags for each class.

    One row per class and `rank`. Tags are ranked by `f1` rather than frequency, treating the tag's
    presence as a prediction that this is the photo's top class.
    """
    signature_tags = affinity.signature_tags(*read_archive(spark, data_dir), k)
    labels = class_names.class_labels(*read_label_lines(spark, data_dir))
    enriched = class_names.with_class_names(signature_tags, broadcast_if_small(labels))
    return enriched.select("class_id", "rank", "name", "tag", "n_both", "f1")


def tag_class_entropy(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Compute each tag's entropy over classes to identify tags that describe image content.

    One row per vocabulary tag, with counts of its scored photos and their distinct top classes,
    the most frequent class and its share, and the `entropy` in bits.
    """
    tags, scores = read_archive(spark, data_dir)
    vocabulary = materialize(
        archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )
    entropy = affinity.class_entropy(
        archive.labelled_tag_sets(tags, scores, vocabulary)
    )
    return with_tags(entropy, vocabulary).select(
        "tag_id", "tag", *entropy.drop("tag_id").columns
    )


def similar_classes(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    k: int = 5,
    vocab_path: str | None = None,
) -> DataFrame:
    """Find the `k` most similar classes for each class, based on tag usage.

    One row per class and `rank`, with the `other_class` and the `cosine` similarity of their
    TF-IDF vectors over the vocabulary.
    """
    return similarity.similar_classes(
        _load_labelled_tag_sets(spark, data_dir, vocab_size, vocab_path), k
    )


def suggest_tags(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    k: int = 3,
    vocab_path: str | None = None,
) -> DataFrame:
    """Suggest new tags from predicted classes for every scored photo, including untagged photos.

    One row per photo and `rank`, with a vocabulary tag the photo does not already have and its
    recommendation score, `strength`.
    """
    tags, scores = read_archive(spark, data_dir)
    vocabulary = materialize(
        archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )
    suggested = suggestions.suggest_tags(tags, scores, vocabulary, vocab_size, k)
    return with_tags(suggested, vocabulary).select(
        "photo_id", "rank", "tag_id", "tag", "strength"
    )


def tag_class_mismatches(
    spark: SparkSession, data_dir: str, min_score: float = MIN_CONFIDENT_SCORE
) -> DataFrame:
    """Find photos whose tags disagree with a high-confidence class prediction.

    One row per mismatched photo, with its top class and score, the `other_class` with the most
    tag votes, and that vote count.
    """
    return affinity.mismatches(*read_archive(spark, data_dir), min_score)


def tag_set_class_rules(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    max_size: int = 3,
    vocab_path: str | None = None,
) -> DataFrame:
    """Mine association rules from small tag sets to the image model's predicted class.

    One row per rule, with the `tag_set` as comma-separated IDs, the class, the number of photos
    with the tag set, the number of those with this top class, and the `confidence`.
    """
    return rules.mine_class_rules(
        _load_labelled_tag_sets(spark, data_dir, vocab_size, vocab_path), max_size
    )
