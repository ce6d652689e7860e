"""DuckDB reference queries for the jobs in `features`, excluding random splits."""

from taglens.plans.shared_sql import ARCHIVE, VECTOR_ELEMENTS

SPARSE_OBSERVATIONS = f"""
    WITH {ARCHIVE}
    SELECT photo_id, class_id, 1000 AS width, tag_ids AS indices,
           list_transform(tag_ids, lambda tag_id: score) AS feature_values
    FROM observations"""

DENSE_OBSERVATIONS = f"""
    WITH {ARCHIVE}, {VECTOR_ELEMENTS}
    SELECT photo_id, class_id, list_transform(
        range(1000), lambda i: if(list_contains(tag_ids, i), score, 0)) AS features
    FROM elements JOIN tag_sets USING (photo_id) WHERE rank <= 5"""

VECTORS_BY_CLASS = f"""
    WITH {ARCHIVE},
    placed AS (
        SELECT *, count(*) OVER (PARTITION BY class_id) AS n_vectors,
               row_number() OVER (PARTITION BY class_id ORDER BY photo_id) - 1 AS place
        FROM observations)
    SELECT class_id, (place // 1000)::INT AS page, n_vectors,
           list(photo_id ORDER BY place) AS photo_ids, list(tag_ids ORDER BY place) AS indices,
           list(score ORDER BY place) AS scores
    FROM placed GROUP BY ALL"""

TARGET_LABEL_BALANCE = f"""
    WITH {ARCHIVE},
    counted AS (
        SELECT class_id, count(*) OVER () AS n, count(*) OVER (PARTITION BY photo_id) AS n_own
        FROM observations)
    SELECT class_id, count(*) AS n_positive, n - count(*) AS n_negative,
           sum(n_own - 1)::BIGINT AS n_same_photo_negative, count(*) / n AS positive_share
    FROM counted GROUP BY class_id, n HAVING count(*) > 3"""

FEATURE_STATISTICS = f"""
    WITH {ARCHIVE},
    cells AS (
        SELECT tag_id, if(list_contains(tag_ids, tag_id), score, 0) AS x
        FROM vocabulary, observations)
    SELECT tag_id, tag, count(*) FILTER (x > 0) AS n_nonzero, avg(x) AS mean,
           var_pop(x) AS variance, max(x) AS max_value
    FROM vocabulary LEFT JOIN cells USING (tag_id) GROUP BY tag_id, tag"""

TARGET_TAG_CHI_SQUARE = f"""
    WITH {ARCHIVE},
    tables AS (
        SELECT target, tag_id, tag,
               count(*) FILTER (class_id = target AND list_contains(tag_ids, tag_id)) AS a,
               count(*) FILTER (class_id <> target AND list_contains(tag_ids, tag_id)) AS b,
               count(*) FILTER (class_id = target AND NOT list_contains(tag_ids, tag_id)) AS c,
               count(*) FILTER (class_id <> target AND NOT list_contains(tag_ids, tag_id)) AS d
        FROM (VALUES (330::BIGINT), (364)) targets(target) CROSS JOIN vocabulary
        LEFT JOIN observations ON true GROUP BY ALL)
    SELECT target, tag_id, tag, a AS positive_with, b AS negative_with, c AS positive_without,
           d AS negative_without,
           (a + b + c + d) * (a * d - b * c) ** 2
               / nullif((a + b)::HUGEINT * (c + d) * (a + c) * (b + d), 0) AS chi_square
    FROM tables"""
