"""DuckDB reference queries for the jobs in `graph`."""

from taglens.plans.shared_sql import ARCHIVE

LINKS = f"""
    {ARCHIVE},
    showing AS (
        SELECT photo_id, tag, class_id FROM has_tag JOIN predictions USING (photo_id)
        WHERE score > 0.2),
    tag_sizes AS (SELECT tag, count(DISTINCT photo_id) AS n_tag FROM showing GROUP BY tag),
    links AS (
        SELECT tag, class_id, n_tag, count(*) AS weight FROM showing JOIN tag_sizes USING (tag)
        GROUP BY ALL HAVING weight >= 2),
    arcs AS MATERIALIZED (
        SELECT 'tag' AS kind, tag AS node, 'class' AS to_kind, class_id::VARCHAR AS to_node,
               weight, n_tag
        FROM links
        UNION ALL SELECT 'class', class_id::VARCHAR, 'tag', tag, weight, n_tag FROM links)"""

TAG_CLASS_COMPONENTS = f"""
    WITH RECURSIVE {LINKS},
    reach(kind, node, source) AS (
        SELECT 'class', class_id::VARCHAR, class_id FROM links WHERE 4 * weight >= n_tag
        UNION
        SELECT to_kind, to_node, source FROM reach JOIN arcs USING (kind, node)
        WHERE 4 * weight >= n_tag),
    members AS (SELECT kind, node, min(source) AS family FROM reach GROUP BY ALL)
    SELECT *, count(*) FILTER (kind = 'class') OVER (PARTITION BY family) AS n_classes,
           count(*) FILTER (kind = 'tag') OVER (PARTITION BY family) AS n_tags
    FROM members"""

TARGET_RELATED_TAGS = f"""
    WITH RECURSIVE {LINKS},
    moves AS MATERIALIZED (
        SELECT kind, node, to_kind, to_node,
               0.85::DOUBLE * weight / sum(weight) OVER (PARTITION BY kind, node) AS share
        FROM arcs
        UNION ALL SELECT DISTINCT kind, node, 'class', NULL, 0.15 FROM arcs),
    walk(step, target, kind, node, mass) AS (
        SELECT DISTINCT 0, class_id, 'class', class_id::VARCHAR, 1::DOUBLE
        FROM links WHERE class_id IN (330, 364)
        UNION ALL
        SELECT step + 1, target, to_kind, coalesce(to_node, target::VARCHAR), sum(mass * share)
        FROM walk JOIN moves USING (kind, node) WHERE step < 20 GROUP BY ALL)
    SELECT target, kind, node, mass FROM walk WHERE step = 20"""

SPREAD_CLASS_SCORES = f"""
    WITH RECURSIVE {ARCHIVE},
    spread(step, target, photo_id, is_known, n_tags, estimate) AS (
        SELECT 0, target, photo_id, count(score) > 0, 0::BIGINT,
               max(if(class_id = target, score, 0))
        FROM has_tag LEFT JOIN predictions USING (photo_id),
             (VALUES (330::BIGINT), (364)) targets(target)
        GROUP BY target, photo_id
        UNION ALL
        SELECT step + 1, target, photo_id, is_known, count(*), if(is_known, estimate, avg(of_tag))
        FROM (
            SELECT *, avg(estimate) OVER (PARTITION BY target, tag) AS of_tag
            FROM spread JOIN has_tag USING (photo_id) WHERE step < 10)
        GROUP BY step, target, photo_id, is_known, estimate)
    SELECT target, photo_id, n_tags, estimate FROM spread WHERE step = 10 AND NOT is_known"""
