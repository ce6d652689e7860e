"""Build and query a ranked vocabulary of the most frequent tags. Tags may be string or binary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    negative,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    when,
)

from taglens.defaults import VOCAB_SIZE

# Length of a hex-encoded SHA-256 digest.
KEY_BYTES = 64


def count_tags(occurrences: DataFrame) -> DataFrame:
    """Aggregate one row per tag occurrence into (tag, n) counts."""
    return occurrences.groupBy("tag").agg(count("*").alias("n"))


def top_tags(counts: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """Return the top `size` rows by `n`, breaking ties by tag in ascending byte order."""
    return counts.orderBy(desc("n"), "tag").limit(size)


def build_vocabulary(counts: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """Return the top tags with their zero-based rank as `tag_id`, then all `counts` columns."""
    entry = struct(negative("n").alias("rarity"), "tag", struct("*").alias("counts"))
    return (
        top_tags(counts, size)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("tag_id", "entry"))
        .select("tag_id", "entry.counts.*")
    )


def read_vocabulary(
    spark: SparkSession, path: str, size: int = VOCAB_SIZE
) -> DataFrame:
    """Read the top `size` tags from a vocabulary stored as Parquet."""
    return spark.read.parquet(path).filter(col("tag_id") < size)


def _tag_key() -> Column:
    """Build a join key from a short tag's bytes or a long tag's SHA-256 digest.

    Raw keys are always shorter than digests, so the two cannot collide.
    """
    tag = col("tag").cast("binary")
    return when(octet_length("tag") < KEY_BYTES, tag).otherwise(
        sha2(tag, 256).cast("binary")
    )


def look_up_tags(
    df: DataFrame, vocabulary: DataFrame, column: str, how: str
) -> DataFrame:
    """Add a numeric vocabulary column to `df` using a broadcast join on `tag`.

    The broadcast is bounded: the vocabulary size is fixed and each key is at most `KEY_BYTES` long.
    """
    lookup = vocabulary.select(_tag_key().alias("tag_key"), column)
    return df.join(broadcast(lookup), _tag_key() == col("tag_key"), how).drop("tag_key")


def with_tag_ids(df: DataFrame, vocabulary: DataFrame, how: str = "inner") -> DataFrame:
    """Add `tag_id` by looking up each row's `tag` in the vocabulary."""
    return look_up_tags(df, vocabulary, "tag_id", how)


def with_tags(df: DataFrame, vocabulary: DataFrame, how: str = "inner") -> DataFrame:
    """Add `tag` by looking up each row's `tag_id` in the vocabulary.

    Pass a vocabulary read from storage so Spark broadcasts it only if its files are small.
    """
    return df.join(vocabulary.select("tag_id", "tag"), "tag_id", how)
