"""Language-agnostic boilerplate detection: find short lines shared by many unrelated documents.

Duplicate documents also share lines, which must be preserved so deduplication can keep one copy.
A line is therefore counted by the distinct *bodies* it appears in, where a body is identified by a
prefix of the line at the text's midpoint. Exact duplicates have one body, and near-duplicates only
a few.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    get,
    left,
    lit,
    regexp_count,
    split,
    transform,
    xxhash64,
)

from taglens.llm.corpus import with_computed_columns
from taglens.operators.salting import HotKeys
from taglens.sources.scratch import materialize, materialize_with_metrics, release

BODY_CHARS = 24
# Up to this many shared lines are inlined in the plan. Above that, a join gives the same result.
MAX_LISTED_LINES = 10_000
USES_PER_SLICE = 100_000


def _extract_line_occurrences(
    texts: DataFrame, min_words: int, max_words: int
) -> DataFrame:
    """Return (doc_id, version, body, line) per distinct line within the word count limits.

    The last three columns are hashes.
    """
    whitespace = r"[\x20\x09-\x0D]*+"
    word = r"[^\x20\x09-\x0D]++"
    short_line_pattern = rf"\A{whitespace}(?:{word}{whitespace}){{{min_words},{max(min_words, max_words)}}}+\z"
    df = with_computed_columns(
        texts.select("doc_id", "text"), lines=split("text", "\n")
    )
    middle_index = regexp_count(expr("left(text, int(length(text) / 2))"), lit("\n"))
    body_hash = xxhash64(left(get("lines", middle_index), lit(BODY_CHARS)))
    short_hashes = _distinct_line_hashes(
        F.filter("lines", lambda line: line.rlike(short_line_pattern))
    )
    df = with_computed_columns(
        df, version=xxhash64("text"), body=body_hash, short=short_hashes
    )
    return df.select("doc_id", "version", "body", explode("short").alias("line"))


def _distinct_line_hashes(lines: Column) -> Column:
    return array_distinct(transform(lines, lambda line: xxhash64(line)))


def with_shared_lines(
    texts: DataFrame, min_documents: int, min_words: int, max_words: int
) -> DataFrame:
    """Add a `shared` array to (doc_id, text) rows with the `xxhash64` of each shared line.

    A line of `min_words` to `max_words` words is shared if it appears in at least `min_documents`
    distinct bodies, and that count is more than half the number of distinct texts containing it.
    """
    occurrences = materialize(_extract_line_occurrences(texts, min_words, max_words))
    shared_lines, n_shared = materialize_with_metrics(
        occurrences.groupBy("line", "body")
        .agg(count_distinct("version").alias("n_versions"))
        .groupBy("line")
        .agg(count("*").alias("n_bodies"), F.sum("n_versions").alias("n_versions"))
        .filter(f"n_bodies >= {min_documents} AND 2 * n_bodies > n_versions")
        .select("line"),
        "count(*)",
    )
    if n_shared <= MAX_LISTED_LINES:
        hash_literals = (
            ", ".join(f"{row.line}L" for row in shared_lines.collect()) or "NULL"
        )
        release(occurrences, shared_lines)
        df = texts.withColumn("shared", _distinct_line_hashes(split("text", "\n")))
        df = with_computed_columns(
            df, found=expr(f"filter(shared, line -> line IN ({hash_literals}))")
        )
    else:
        hot_keys = HotKeys(occurrences, "line", USES_PER_SLICE)
        matches = hot_keys.salt(occurrences, "doc_id").join(
            hot_keys.replicate(shared_lines), ["line", "salt"]
        )
        matches_by_doc = materialize(
            matches.groupBy("doc_id").agg(collect_list("line").alias("found"))
        )
        release(occurrences, shared_lines)
        df = texts.join(matches_by_doc, "doc_id", "left")
    return df.select(*texts.columns, coalesce("found", array()).alias("shared"))
