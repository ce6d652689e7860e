"""DuckDB reference queries for the jobs in `evaluation`, excluding bootstrap intervals."""

from taglens.plans.shared_sql import CONFUSION_COUNTS

HOLDOUT_AREAS = f"""
    WITH counts AS (
        SELECT class_id, {CONFUSION_COUNTS}, avg(label) AS s
        FROM scored_labels WHERE prediction IS NOT NULL AND label IS NOT NULL GROUP BY class_id),
    rates AS (
        SELECT *, if(s > 0 AND s < 1, tp / (tp + fn), NULL) AS r,
               if(tp + fp > 0, tp / (tp + fp), s) AS p
        FROM counts)
    SELECT class_id, tp, fp, fn, tn, r * p + (1 - r) * (p + s) / 2 AS area_under_pr,
           (1 + r - fp / (fp + tn)) / 2 AS area_under_roc
    FROM rates"""


def _curve_sql(table_name: str) -> str:
    return f"""
        SELECT *, tp / (tp + fp) AS "precision", tp / nullif(n_positive, 0) AS recall,
               fp / nullif(n_negative, 0) AS false_positive_rate,
               2 * tp / (tp + fp + n_positive) AS f1
        FROM (
            SELECT class_id, row_number() OVER falling AS point, probability AS threshold,
                   sum(sum(label)) OVER falling::BIGINT AS tp,
                   sum(sum(1 - label)) OVER falling::BIGINT AS fp,
                   sum(sum(label)) OVER (PARTITION BY class_id)::BIGINT AS n_positive,
                   sum(sum(1 - label)) OVER (PARTITION BY class_id)::BIGINT AS n_negative
            FROM {table_name} WHERE probability IS NOT NULL AND label IS NOT NULL
            GROUP BY class_id, probability
            WINDOW falling AS (PARTITION BY class_id ORDER BY probability DESC))"""


PROBABILITY_AREAS = f"""
    WITH pooled AS (
        SELECT class_id, probability, label FROM scored_labels
        UNION ALL SELECT -1, probability, label FROM scored_labels),
    strips AS (
        SELECT class_id, n_positive, n_negative,
               (recall - lag(recall, 1, 0) OVER along)
                   * ("precision" + lag("precision", 1, "precision") OVER along) / 2 AS pr,
               (false_positive_rate - lag(false_positive_rate, 1, 0) OVER along)
                   * (recall + lag(recall, 1, 0) OVER along) / 2 AS roc
        FROM ({_curve_sql("pooled")}) WINDOW along AS (PARTITION BY class_id ORDER BY point))
    SELECT class_id, n_positive, n_negative, if(n_negative > 0, sum(pr), NULL) AS area_under_pr,
           sum(roc) AS area_under_roc
    FROM strips GROUP BY class_id, n_positive, n_negative"""

ROC_PR_CURVES = f"""
    SELECT * EXCLUDE (n_positive, n_negative),
           row_number() OVER (PARTITION BY class_id ORDER BY f1 DESC, point) = 1 AS is_best
    FROM ({_curve_sql("scored_labels")})"""
