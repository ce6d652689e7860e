"""DuckDB reference queries for the jobs in `associations`."""

from taglens.plans.shared_sql import ARCHIVE, LABELS


def _paginated_pairs_sql(group_col: str, value_col: str) -> str:
    return f"""
        WITH {ARCHIVE},
        placed AS (
            SELECT *, count(*) OVER (PARTITION BY {group_col}) AS n_pairs,
                   row_number() OVER (PARTITION BY {group_col} ORDER BY {value_col}, score) - 1 AS place
            FROM pairs)
        SELECT {group_col}, (place // 1000)::INT AS page, n_pairs,
               list({value_col} ORDER BY place) AS {value_col}s, list(score ORDER BY place) AS scores
        FROM placed GROUP BY ALL"""


ALL_PAIRS_BY_CLASS = _paginated_pairs_sql("class_id", "tag_id")

ALL_PAIRS_BY_TAG = _paginated_pairs_sql("tag_id", "class_id")

THRESHOLD_SWEEP = f"""
    WITH {ARCHIVE},
    steps AS (SELECT range::INT AS tenths FROM range(10)),
    kept AS (
        SELECT *, count(*) OVER (PARTITION BY tenths, class_id) AS in_class,
               count(*) OVER (PARTITION BY tenths, tag_id) AS in_tag
        FROM steps JOIN pairs ON score > tenths / 10)
    SELECT tenths, count(photo_id) AS n_pairs, count(DISTINCT photo_id) AS n_photos,
           count(DISTINCT class_id) FILTER (in_class > 1) AS n_class_groups,
           count(DISTINCT tag_id) FILTER (in_tag > 1) AS n_tag_groups
    FROM steps LEFT JOIN kept USING (tenths) GROUP BY tenths"""

LABELLED_PHOTOS = f"""
    {ARCHIVE},
    judged AS (SELECT * FROM best SEMI JOIN uses USING (photo_id)),
    tag_sizes AS (
        SELECT tag, count(*) AS n_tag FROM has_tag JOIN judged USING (photo_id) GROUP BY tag)"""

TAG_CLASS_LIFT = f"""
    WITH {LABELLED_PHOTOS},
    showing AS (
        SELECT photo_id, class_id, count(*) OVER (PARTITION BY class_id) AS n_class
        FROM predictions SEMI JOIN judged USING (photo_id) WHERE score > 0.5)
    SELECT class_id, tag, count(*) AS n_both, n_tag, n_class, n_both / n_tag AS confidence,
           n_both * (SELECT count(*) FROM judged) / (n_tag * n_class) AS lift
    FROM showing JOIN has_tag USING (photo_id) JOIN tag_sizes USING (tag)
    GROUP BY class_id, tag, n_tag, n_class HAVING n_both > 1"""

CLASS_SIGNATURE_TAGS = f"""
    WITH {LABELLED_PHOTOS}, {LABELS},
    class_sizes AS (SELECT class_id, count(*) AS n_class FROM judged GROUP BY class_id),
    rated AS (
        SELECT class_id, tag, count(*) AS n_both, 2 * n_both / (n_tag + n_class) AS f1
        FROM judged JOIN has_tag USING (photo_id)
        JOIN tag_sizes USING (tag) JOIN class_sizes USING (class_id)
        GROUP BY class_id, tag, n_tag, n_class HAVING n_both > 1)
    SELECT class_id, row_number() OVER (PARTITION BY class_id ORDER BY f1 DESC, tag)::INT AS rank,
           coalesce(name, '') AS name, tag, n_both, f1
    FROM rated LEFT JOIN names USING (class_id) QUALIFY rank <= 10"""

TAG_CLASS_ENTROPY = f"""
    WITH {ARCHIVE},
    shares AS (
        SELECT tag_id, class_id, count(*) AS n_both,
               count(*) / sum(count(*)) OVER (PARTITION BY tag_id) AS p
        FROM has_tag_id JOIN best USING (photo_id) GROUP BY tag_id, class_id)
    SELECT tag_id, tag, sum(n_both)::BIGINT AS n_photos, count(*) AS n_classes,
           first(class_id ORDER BY n_both DESC, class_id DESC) AS top_class, max(p) AS top_share,
           sum(-p * log2(p)) AS entropy
    FROM shares JOIN vocabulary USING (tag_id) GROUP BY tag_id, tag"""

SIMILAR_CLASSES = f"""
    WITH {ARCHIVE},
    labelled AS (SELECT * FROM has_tag_id JOIN best USING (photo_id)),
    rarity AS (
        SELECT tag_id, ln((SELECT count(DISTINCT photo_id) FROM labelled) / count(*)) AS idf
        FROM labelled GROUP BY tag_id),
    profiles AS (
        SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY class_id)) AS norm
        FROM (
            SELECT class_id, tag_id, count(*) * idf AS weight
            FROM labelled JOIN rarity USING (tag_id) WHERE idf > 0 GROUP BY class_id, tag_id, idf)),
    cosines AS (
        SELECT a.class_id, b.class_id AS other_class,
               sum(a.weight * b.weight / (a.norm * b.norm)) AS cosine
        FROM profiles a JOIN profiles b ON a.tag_id = b.tag_id AND a.class_id <> b.class_id
        GROUP BY ALL)
    SELECT class_id, row_number() OVER (
               PARTITION BY class_id ORDER BY round(cosine, 9) DESC, other_class DESC)::INT AS rank,
           other_class, cosine
    FROM cosines QUALIFY rank <= 5"""

SUGGEST_TAGS = f"""
    WITH {LABELLED_PHOTOS},
    class_sizes AS (SELECT class_id, count(*) AS n_class FROM judged GROUP BY class_id),
    shares AS (
        SELECT class_id, tag_id, count(*) / n_class AS share
        FROM judged JOIN has_tag_id USING (photo_id) JOIN class_sizes USING (class_id)
        GROUP BY class_id, tag_id, n_class),
    strengths AS (
        SELECT photo_id, tag_id, sum(score * share) AS strength
        FROM predictions JOIN shares USING (class_id) WHERE score > 0.2 GROUP BY ALL)
    SELECT photo_id, row_number() OVER (
               PARTITION BY photo_id ORDER BY round(strength, 9) DESC, tag_id)::INT AS rank,
           tag_id, tag, strength
    FROM strengths ANTI JOIN has_tag_id USING (photo_id, tag_id) JOIN vocabulary USING (tag_id)
    QUALIFY rank <= 3"""

TAG_CLASS_MISMATCHES = f"""
    WITH {ARCHIVE},
    confident AS (
        SELECT *, count(*) OVER (PARTITION BY tag) AS n_tag
        FROM best JOIN has_tag USING (photo_id) WHERE score > 0.5),
    pointers AS (
        SELECT tag, class_id AS other_class FROM confident
        GROUP BY tag, class_id, n_tag HAVING count(*) > 3 AND count(*) > n_tag / 2),
    votes AS (
        SELECT photo_id, class_id, score, other_class, count(*) AS n_pointing
        FROM confident JOIN pointers USING (tag) GROUP BY ALL)
    SELECT * FROM votes
    WHERE photo_id NOT IN (SELECT photo_id FROM votes WHERE other_class = class_id)
    QUALIFY row_number() OVER (
        PARTITION BY photo_id ORDER BY n_pointing DESC, other_class DESC) = 1"""

TAG_SET_CLASS_RULES = f"""
    WITH {ARCHIVE},
    singles AS (
        SELECT photo_id, class_id, tag_id, tag_id::VARCHAR AS tag_set
        FROM has_tag_id JOIN best USING (photo_id)),
    doubles AS (
        SELECT photo_id, class_id, more.tag_id, tag_set || ',' || more.tag_id AS tag_set
        FROM singles JOIN has_tag_id more USING (photo_id) WHERE more.tag_id > singles.tag_id),
    triples AS (
        SELECT photo_id, class_id, more.tag_id, tag_set || ',' || more.tag_id AS tag_set
        FROM doubles JOIN has_tag_id more USING (photo_id) WHERE more.tag_id > doubles.tag_id),
    counts AS (
        SELECT tag_set, class_id, sum(count(*)) OVER (PARTITION BY tag_set)::BIGINT AS n_set,
               count(*) AS n_both
        FROM (FROM singles UNION ALL FROM doubles UNION ALL FROM triples)
        GROUP BY tag_set, class_id)
    SELECT *, n_both / n_set AS confidence FROM counts
    WHERE n_both > 3 AND confidence > 0.5
      AND n_both * 2000 >= (SELECT count(DISTINCT photo_id) FROM singles)"""
