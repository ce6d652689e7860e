"""DuckDB reference queries for the jobs in `tags`."""

from taglens.plans.shared_sql import ARCHIVE, utc_day

TAG_COUNTS = f"""
    WITH {ARCHIVE}
    SELECT tag, n, count(*) AS n_photos, rank
    FROM ranked_tags JOIN has_tag USING (tag) GROUP BY ALL"""

ENCODE_TAGS = f"""
    WITH {ARCHIVE}
    SELECT photo_id,
           coalesce(list(tag_id ORDER BY pos) FILTER (tag_id IS NOT NULL), []) AS tag_ids,
           count(tag) - count(tag_id) AS n_unknown
    FROM (SELECT DISTINCT * FROM photo_tags) LEFT JOIN vocabulary USING (tag)
    GROUP BY photo_id"""

VOCABULARY_COVERAGE = f"""
    WITH {ARCHIVE}
    SELECT vocab_size, count(DISTINCT tag) AS n_tags, min(n) AS min_n, count(tag) AS n_rows,
           count(DISTINCT photo_id) AS n_photos,
           n_rows / (SELECT nullif(count(*), 0) FROM uses) AS row_share,
           n_photos / (SELECT nullif(count(DISTINCT photo_id), 0) FROM uses) AS photo_share
    FROM (VALUES (10), (100), (1000), (10000), (100000)) sizes(vocab_size)
    LEFT JOIN (SELECT * FROM uses JOIN ranked_tags USING (tag)) ON rank < vocab_size
    GROUP BY vocab_size"""

TAG_FREQUENCY_SPECTRUM = f"""
    WITH {ARCHIVE}
    SELECT n, count(*) AS n_tags, min(rank) AS first_rank,
           sum(sum(n)) OVER (ORDER BY n DESC) / (SELECT count(*) FROM uses) AS cumulative_share
    FROM ranked_tags GROUP BY n"""

VOCABULARY_MONTHLY_DRIFT = f"""
    WITH {ARCHIVE},
    monthly AS (
        SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, tag) <= 1000 AS is_top
        FROM (
            SELECT date_trunc('month', {utc_day("tagged_at")})::DATE AS month, tag, count(*) AS n
            FROM uses WHERE tagged_at IS NOT NULL GROUP BY ALL)),
    compared AS (
        SELECT this.*, coalesce(previous.is_top, false) AS was_top,
               this.month - INTERVAL 1 MONTH IN (SELECT month FROM monthly) AS has_previous
        FROM monthly this LEFT JOIN monthly previous
          ON previous.tag = this.tag AND previous.month = this.month - INTERVAL 1 MONTH)
    SELECT month, sum(n)::BIGINT AS n_rows, count(*) FILTER (is_top) AS n_tags,
           if(has_previous, count(*) FILTER (is_top AND was_top), NULL) AS n_kept,
           if(has_previous, sum(if(was_top, n, 0)) / sum(n), NULL) AS previous_coverage
    FROM compared GROUP BY month, has_previous"""

TAG_COOCCURRENCE = f"""
    WITH {ARCHIVE},
    counted AS (SELECT *, count(*) OVER (PARTITION BY tag_id) AS n FROM has_tag_id)
    SELECT a.tag_id AS tag_id_a, b.tag_id AS tag_id_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
           n_both / (n_a + n_b - n_both) AS jaccard
    FROM counted a JOIN counted b ON a.photo_id = b.photo_id AND a.tag_id < b.tag_id
    GROUP BY a.tag_id, b.tag_id, a.n, b.n HAVING n_both > 1"""
