"""DuckDB reference queries for the jobs in `maintenance`, using full recomputation."""

from taglens.plans.shared_sql import (
    IS_VALID_CHANGE,
    top_classes_sql,
    tag_lines_sql,
    vocabulary_sql,
)


def apply_changes_sql(table: str) -> str:
    """Build a query for the files in `table` after applying the change log."""
    return f"""
        WITH applied AS (
            SELECT latest.* FROM (
                SELECT * FROM file_changes WHERE {IS_VALID_CHANGE}
                QUALIFY row_number() OVER (
                    PARTITION BY path ORDER BY modified_at DESC, change_id DESC) = 1) latest
            LEFT JOIN {table} stored USING (path)
            WHERE stored.path IS NULL OR latest.modified_at > stored.modified_at)
        SELECT path, modified_at, content, change_id FROM applied WHERE op = 'put'
        UNION ALL
        SELECT path, modified_at, content, NULL FROM {table} ANTI JOIN applied USING (path)"""


MERGE_FILE_CHANGES = f"""
    WITH files AS (SELECT * FROM image_files UNION ALL SELECT * FROM tag_files)
    SELECT path, modified_at, octet_length(content) AS n_bytes, md5(content) AS content_md5,
           change_id
    FROM ({apply_changes_sql("files")})"""

REFRESH_VOCABULARY = f"""
    WITH new_files AS ({apply_changes_sql("tag_files")}),
    old_lines AS ({tag_lines_sql("tag_files")}),
    new_lines AS ({tag_lines_sql("new_files")})
    SELECT fresh.tag_id, fresh.tag, fresh.n, earlier.tag_id AS old_tag_id,
           (SELECT count(*) FROM old_lines WHERE raw = fresh.raw) AS old_n
    FROM ({vocabulary_sql("new_lines")}) fresh
    LEFT JOIN ({vocabulary_sql("old_lines")}) earlier USING (raw)"""

REFRESH_PREDICTIONS = f"""
    WITH new_files AS ({apply_changes_sql("image_files")})
    SELECT path, rank, class_id, score,
           new_files.content IS DISTINCT FROM image_files.content AS rescored
    FROM ({top_classes_sql("new_files")})
    JOIN new_files USING (path) LEFT JOIN image_files USING (path)"""

RESUME_CLASSIFICATION = f"""
    SELECT path, rank, item_id, class_id, score FROM ({top_classes_sql("image_files")})"""
