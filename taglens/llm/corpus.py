"""Input table schemas, readers and preprocessing helpers shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
)

from taglens.sources import hadoop

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read an input table, or return None if it does not exist."""
    table_exists = hadoop.exists(spark, f"{data_dir}/{name}.parquet")
    return read_table(spark, data_dir, name) if table_exists else None


def deduplicate_by_key(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select `key` and `columns`, drop null keys, and keep the greatest row per key.

    The duplicate check only uses the key column, so full rows are not shuffled if keys are unique.
    """
    df = df.select(col(key).cast("long"), *columns).filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    max_row = F.max(struct(*df.columns[1:])).alias("row")
    return df.groupBy(key).agg(max_row).select(key, "row.*")


def document_texts(docs: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Return one non-null (doc_id, text) per document, with any `passthrough_cols` in `carried`."""
    passthrough = (
        [struct(*passthrough_cols).alias("carried")] if passthrough_cols else []
    )
    return deduplicate_by_key(
        docs, "doc_id", coalesce("text", lit("")).alias("text"), *passthrough
    )


def unpack_carried(df: DataFrame) -> DataFrame:
    """Flatten the `carried` struct, skipping fields whose names collide with existing columns."""
    if "carried" not in df.columns:
        return df
    existing_cols = [name for name in df.columns if name != "carried"]
    passthrough_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name not in existing_cols
    ]
    return df.select(
        *existing_cols, *(df.carried[name].alias(name) for name in passthrough_cols)
    )


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def split_into_words(text: Column | str) -> Column:
    """Split a text on ASCII whitespace into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    The optimizer may inline a regular projection into a filter, or into a higher-order array
    function where it runs once per element. A generator acts as an optimization barrier.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))
