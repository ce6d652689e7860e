"""DuckDB reference queries for the jobs in `steps`."""

from taglens.plans.shared_sql import (
    ARCHIVE,
    DECODED_TAG,
    files_with_item_ids_sql,
    tag_lines_sql,
    class_scores_sql,
)

SPLIT_TAGS = f"""
    WITH lists AS (
        SELECT path, list(tag ORDER BY pos) AS tags
        FROM (SELECT path, pos, {DECODED_TAG} AS tag FROM ({tag_lines_sql("tag_files")})) GROUP BY path)
    SELECT path, item_id, coalesce(tags, []) AS tags
    FROM ({files_with_item_ids_sql("tag_files", "tags", ".txt")}) LEFT JOIN lists USING (path)"""

BATCH_INFERENCE = f"""
    SELECT path, item_id, list(score ORDER BY class_id) AS scores
    FROM ({class_scores_sql("image_files")}) GROUP BY path, item_id"""

VOCABULARY_IDS = f"WITH {ARCHIVE} SELECT * FROM vocabulary"

CLASS_SUPPORT = f"""
    WITH {ARCHIVE}
    SELECT class_id, count(*) AS n, n > 3 AS is_frequent FROM observations GROUP BY class_id"""


def _groups(min_score: float, *leading_cols: str) -> str:
    return f"""
        WITH {ARCHIVE}
        SELECT {", ".join(leading_cols)}, photo_id, pos, score,
               count(*) OVER (PARTITION BY {leading_cols[0]}) AS n_entries
        FROM pairs JOIN vocabulary USING (tag_id) WHERE score > {min_score} QUALIFY n_entries > 1"""


PAIRS_BY_CLASS = _groups(0.5, "class_id", "tag_id", "tag")

PAIRS_BY_TAG = _groups(0.2, "tag_id", "tag", "class_id")
