"""DuckDB reference queries for the jobs in `scores`."""

import string

from taglens.plans.shared_sql import ARCHIVE, LABELS, VECTOR_ELEMENTS


def _normalise_text_sql(expr: str) -> str:
    lowercase_args = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    return f"translate(replace({expr}, ' ', ''), {lowercase_args})"


NAMING = f"""
    {ARCHIVE}, {LABELS},
    judged AS (SELECT * FROM best SEMI JOIN uses USING (photo_id)),
    synonyms AS (SELECT class_id, unnest(string_split(name, ',')) AS synonym FROM names),
    naming AS (
        SELECT DISTINCT photo_id, class_id
        FROM has_tag SEMI JOIN judged USING (photo_id)
        JOIN synonyms ON {_normalise_text_sql("tag")} = nullif({_normalise_text_sql("synonym")}, ''))"""

TOP_K_CLASSES = f"""
    WITH {VECTOR_ELEMENTS} SELECT photo_id, rank, class_id, score FROM elements WHERE rank <= 5"""

TOP_K_SCORE_MASS = f"""
    WITH {VECTOR_ELEMENTS},
    ks AS (SELECT range::INT AS k FROM range(1, 11)),
    masses AS (
        SELECT k, photo_id, sum(score) FILTER (rank <= k) AS mass,
               count(*) FILTER (score > 0.2) AS n_useful
        FROM elements, ks GROUP BY ALL)
    SELECT k, count(photo_id) AS n_photos, avg(mass) AS mean_mass, min(mass) AS min_mass,
           count(*) FILTER (n_useful > k) AS n_cut_short
    FROM ks LEFT JOIN masses USING (k) GROUP BY k"""

NAME_PREDICTIONS = f"""
    WITH {LABELS}
    SELECT DISTINCT photo_id, class_id, score, coalesce(name, '') AS name
    FROM photo_scores LEFT JOIN names USING (class_id)"""

UNMATCHED_SYNSETS = f"""
    WITH {LABELS}
    SELECT class_id, uid, line_no, count(DISTINCT photo_id) AS n_predictions
    FROM class_uids ANTI JOIN synsets USING (uid) LEFT JOIN photo_scores USING (class_id)
    GROUP BY ALL"""

CLASS_SCORE_PROFILE = f"""
    WITH {ARCHIVE}
    SELECT class_id, count(*) AS n, count(*) FILTER (place = 1) AS n_best,
           count(*) FILTER (score > 0.5) AS n_confident, avg(score) AS mean_score,
           median(score) AS median_score, max(score) AS max_score
    FROM predictions GROUP BY class_id"""

CLASS_CONFUSIONS = f"""
    WITH {ARCHIVE}
    SELECT best.class_id AS best_class, runner_up.class_id AS second_class, count(*) AS n_photos,
           count(*) / sum(count(*)) OVER (PARTITION BY best.class_id) AS share,
           avg(best.score - runner_up.score) AS mean_margin
    FROM best JOIN predictions runner_up USING (photo_id)
    WHERE runner_up.place = 2 GROUP BY best.class_id, runner_up.class_id"""

CLASS_TOP_PHOTOS = f"""
    WITH {ARCHIVE},
    tag_lists AS (SELECT photo_id, list(tag ORDER BY pos) AS tags FROM uses GROUP BY photo_id)
    SELECT class_id,
           row_number() OVER (PARTITION BY class_id ORDER BY score DESC, photo_id)::INT AS rank,
           photo_id, score, coalesce(tags, []) AS tags
    FROM predictions LEFT JOIN tag_lists USING (photo_id) QUALIFY rank <= 10"""

CLASS_NAME_TAG_AGREEMENT = f"""
    WITH {NAMING}
    SELECT *, n_named_best / nullif(n_named, 0) AS agreement FROM (
        SELECT class_id, name,
            (SELECT count(*) FROM naming WHERE class_id = names.class_id) AS n_named,
            (SELECT count(*) FROM judged WHERE class_id = names.class_id) AS n_best,
            (SELECT count(*) FROM naming JOIN best USING (photo_id, class_id)
             WHERE class_id = names.class_id) AS n_named_best,
            (SELECT count(*) FROM naming JOIN predictions USING (photo_id, class_id)
             WHERE class_id = names.class_id) AS n_named_kept
        FROM names WHERE name <> '')"""

SCORE_CALIBRATION_BY_TAGS = f"""
    WITH {NAMING}
    SELECT least(floor(score * 10), 9)::INT AS band, count(*) AS n_photos,
           count(naming.photo_id) AS n_confirmed, n_confirmed / n_photos AS confirmed_share,
           avg(score) AS mean_score
    FROM judged LEFT JOIN naming USING (photo_id, class_id) GROUP BY band"""
