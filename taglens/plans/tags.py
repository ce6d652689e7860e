"""Jobs that use only the archive's tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from taglens.defaults import VOCAB_SIZE
from taglens.operators import archive, tag_statistics
from taglens.sources.tables import read_table


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all tags, including the long tail.

    One row per `tag`: occurrence count `n`, distinct photo count `n_photos` and zero-based `rank`.
    """
    return tag_statistics.rank_all_tags(read_table(spark, data_dir, "photo_tags"))


def encode_tags(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Encode each photo's tags as vocabulary ids, preserving order and duplicates.

    One row per `photo_id`, with `tag_ids` (possibly empty) and `n_unknown`, the number of
    out-of-vocabulary tag occurrences.
    """
    tags = read_table(spark, data_dir, "photo_tags")
    return archive.encode_tags(
        tags, archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )


def vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (10, 100, 1_000, 10_000, 100_000),
) -> DataFrame:
    """Compute coverage of tag occurrences and photos, to help choose a vocabulary size.

    One row per `vocab_size`, with the actual number of tags, the rarest tag's frequency `min_n`,
    and the rows and photos covered, as counts and fractions.
    """
    return tag_statistics.vocabulary_coverage(
        read_table(spark, data_dir, "photo_tags"), sizes
    )


def tag_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the rank-frequency distribution of all tags into a table small enough to plot.

    One row per frequency `n`, with the number of tags `n_tags`, their minimum rank `first_rank`,
    and the `cumulative_share` of occurrences from tags at least that frequent.
    """
    return tag_statistics.frequency_spectrum(read_table(spark, data_dir, "photo_tags"))


def vocabulary_monthly_drift(
    spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE
) -> DataFrame:
    """Measure month-over-month vocabulary drift, to help decide when to rebuild the vocabulary.

    One row per `month`, with its tag occurrence count, its vocabulary size, the `n_kept` tags
    retained from the previous month, and the fraction of occurrences the prior vocabulary covers.
    """
    return tag_statistics.monthly_drift(
        read_table(spark, data_dir, "photo_tags"), vocab_size
    )


def tag_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Find co-occurring vocabulary tags to identify redundant features.

    One row per pair of tags that share at least two photos, with the joint and per-tag photo
    counts and the `jaccard` index.
    """
    tags = read_table(spark, data_dir, "photo_tags")
    vocabulary = archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    return tag_statistics.cooccurrence(archive.tag_sets(tags, vocabulary))
