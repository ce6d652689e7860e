"""Turn raw documents into packed training sequences: `python corpus_pipeline.py run DATA_DIR`.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last return documents, so a stage can be skipped or run on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length

from taglens.cli import main
from taglens.llm.chosen_path import near_duplicate_groups
from taglens.llm.corpus import (
    document_texts,
    deduplicate_by_key,
    read_optional_table,
    read_table,
)
from taglens.llm.encoding import encode_documents
from taglens.llm.jobs import BALANCED_MIX
from taglens.llm.line_rules import clean_lines
from taglens.llm.mixing import get_mixing_attributes, mix_to_targets
from taglens.llm.packing import pack_tokens
from taglens.llm.suffixes import remove_repeats
from taglens.sources.manifest import InputTracker
from taglens.sources.scratch import materialize, shuffle_cleanup_scope
from taglens.sources.store import Store
from taglens.sources.tables import table_path

ATTRIBUTES = ("lang", "source")
OPTIONAL_TABLES = ("topics", "token_counts")


def _select_documents(rows: DataFrame, text: str) -> DataFrame:
    n_chars = length(text).cast("long").alias("n_chars")
    return rows.select("doc_id", col(text).alias("text"), *ATTRIBUTES, n_chars)


def _filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    unique_docs = deduplicate_by_key(docs, "doc_id", "text", *ATTRIBUTES, "n_chars")
    return unique_docs.join(keep_flags.filter("kept"), "doc_id", "left_semi")


def _estimate_remaining_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame | None:
    """Scale the raw token counts, if provided, by the fraction of each text's bytes remaining."""
    counts = read_optional_table(spark, sf_dir, "token_counts")
    if counts is None:
        return None
    raw_sizes, remaining_sizes = (
        document_texts(df).select("doc_id", octet_length("text").alias(name))
        for name, df in {
            "n_raw": read_table(spark, sf_dir, "documents"),
            "n_left": docs,
        }.items()
    )
    joined = (
        counts.select("doc_id", "n_tokens")
        .join(raw_sizes, "doc_id")
        .join(remaining_sizes, "doc_id")
    )
    return joined.selectExpr(
        "doc_id", "ceil(n_tokens * try_divide(n_left, n_raw)) AS n_tokens"
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop documents that are rejected or have null or empty text."""
    return _select_documents(
        clean_lines(docs, carry=ATTRIBUTES).filter("kept"), "clean_text"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, and all texts without words."""
    return _filter_kept_documents(
        docs, near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring, and drop documents left empty."""
    trimmed = remove_repeats(docs, min_bytes=100, as_text=True, carry=ATTRIBUTES)
    return _select_documents(trimmed.filter("kept != ''"), "kept")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balancing sources, languages and topics. Blank texts are dropped.

    Uses the `topics` (doc_id, topic) and `token_counts` (doc_id, n_tokens) tables if they exist,
    dropping documents without a count. Otherwise, topics and counts are derived from the text.
    """
    mixing_attributes = get_mixing_attributes(
        docs.select("doc_id", "text", *ATTRIBUTES),
        read_optional_table(spark, sf_dir, "topics"),
        _estimate_remaining_tokens(spark, docs, sf_dir),
    )
    return _filter_kept_documents(docs, mix_to_targets(mixing_attributes, BALANCED_MIX))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize texts and pack them into sequences. Null or empty text yields only the end token."""
    return pack_tokens(materialize(encode_documents(docs)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the data directory's `documents` table and return the packed sequences.

    Each stage's output is checkpointed as Parquet under `out_dir` (by default, a new directory on
    the cluster's shared storage) and read back by the next stage. An interrupted run resumes after
    its last completed stage, unless an input table has changed. Every stage drops rows with a null
    id, deduplicates by id and ignores extra columns.
    """
    store = Store(spark, out_dir)
    available = (
        name
        for name in OPTIONAL_TABLES
        if read_optional_table(spark, sf_dir, name) is not None
    )
    tables = ["documents", *available]
    store.claim(
        {"input": sf_dir, "tables": tables, "stages": [name for name, _ in STAGES]}
    )
    for name in tables:
        InputTracker(store).path(name, table_path(sf_dir, name))
    docs = read_table(spark, sf_dir, "documents")
    with shuffle_cleanup_scope(spark):
        for name, stage in STAGES:
            is_done = store.find(name)
            docs = (
                store.read(name)
                if is_done
                else store.write(name, stage(spark, docs, sf_dir))
            )
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
