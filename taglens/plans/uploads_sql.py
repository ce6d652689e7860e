"""DuckDB SQL equivalents of the jobs in `uploads`."""

from taglens.plans.shared_sql import (
    IS_VALID_JPEG,
    LABELS,
    DECODED_TAG,
    top_classes_sql,
    is_named,
    files_with_item_ids_sql,
    tag_lines_sql,
    vocabulary_sql,
)

UPLOADS = f"""
    images AS (SELECT *, {IS_VALID_JPEG} AS is_sound FROM ({files_with_item_ids_sql("image_files", "im", ".jpg")})),
    lines AS ({tag_lines_sql("tag_files")}),
    vocabulary AS ({vocabulary_sql("lines")}),
    coded AS (SELECT path AS tag_path, pos, tag_id, tag FROM lines JOIN vocabulary USING (raw)),
    encoded AS (
        SELECT path AS tag_path, item_id, coalesce(
            (SELECT list(tag_id ORDER BY pos) FROM coded WHERE tag_path = path), []) AS tag_ids
        FROM ({files_with_item_ids_sql("tag_files", "tags", ".txt")})),
    photos AS (
        SELECT path AS image_path, tag_path, item_id, tag_ids, content, is_sound
        FROM images JOIN encoded USING (item_id))"""

CLASSIFIED_UPLOADS = f"""
    {UPLOADS},
    best_classes AS ({top_classes_sql("image_files")}),
    predictions AS (
        SELECT image_path, tag_path, rank, photos.item_id, tag_ids, class_id, score
        FROM photos JOIN best_classes ON path = image_path WHERE len(tag_ids) > 0),
    entries AS (SELECT * FROM predictions JOIN coded USING (tag_path)),
    class_entries AS (
        SELECT *, count(*) OVER (PARTITION BY class_id) AS n_entries
        FROM entries WHERE score > 0.5 QUALIFY n_entries > 1),
    tag_entries AS (
        SELECT *, count(*) OVER (PARTITION BY tag_id) AS n_entries
        FROM entries WHERE score > 0.2 QUALIFY n_entries > 1),
    frequent AS (SELECT class_id, count(*) AS n FROM predictions GROUP BY class_id HAVING n > 3)"""

VALIDATE_RAW_FILES = rf"""
    WITH {UPLOADS},
    files AS (
        SELECT *, {is_named("im", ".jpg")} AS is_image, false AS is_tag_file FROM image_files
        UNION ALL SELECT *, false, {is_named("tags", ".txt")} FROM tag_files),
    marked AS (
        SELECT *, replace(
            regexp_replace(hex(content), '(..)', '\1 ', 'g'), '0D 0A', 'CRLF') AS bytes
        FROM files)
    SELECT * FROM (
        SELECT path, unnest(CASE
            WHEN NOT is_image AND NOT is_tag_file THEN ['stray']
            WHEN bytes = '' THEN ['empty']
            WHEN is_image THEN [
                if(bytes NOT LIKE 'FF D8 %', 'bad_start', NULL),
                if(bytes NOT LIKE '%FF D9 ', 'bad_end', NULL)]
            ELSE [
                if(try(decode(content)) IS NULL, 'invalid_utf8', NULL),
                if(bytes LIKE 'EF BB BF %', 'byte_order_mark', NULL),
                if(contains(bytes, 'CRLF')::INT + contains(bytes, '0D')::INT
                   + contains(bytes, '0A')::INT > 1, 'mixed_line_ends', NULL),
                if(path IN (SELECT path FROM lines WHERE raw = ''), 'blank_line', NULL),
                if(path IN (SELECT path FROM lines GROUP BY path, raw HAVING count(*) > 1),
                   'repeated_tag', NULL)]
            END) AS problem, n_bytes
        FROM marked)
    WHERE problem IS NOT NULL"""

FILE_PAIRING_AUDIT = f"""
    WITH {UPLOADS},
    image_counts AS (
        SELECT item_id, count(*) AS a, count(*) FILTER (is_sound) AS b FROM images GROUP BY ALL),
    tag_counts AS (
        SELECT item_id, count(*) AS c, count(*) FILTER (len(tag_ids) > 0) AS d
        FROM encoded GROUP BY ALL)
    SELECT item_id, coalesce(a, 0) AS n_images, coalesce(b, 0) AS n_sound,
           coalesce(c, 0) AS n_tag_files, coalesce(d, 0) AS n_tagged,
           CASE WHEN a IS NULL THEN 'no_image' WHEN c IS NULL THEN 'no_tag_file'
                WHEN d = 0 THEN 'no_vocabulary_tag' WHEN b = 0 THEN 'broken_image'
                WHEN b * d > 1 THEN 'multiplied' ELSE 'ok' END AS status
    FROM image_counts FULL JOIN tag_counts USING (item_id)"""

TAG_FILE_LINES = f"""
    SELECT path, pos, item_id, {DECODED_TAG} AS tag FROM ({tag_lines_sql("tag_files")})"""

TAG_VOCABULARY = f"""
    WITH lines AS ({tag_lines_sql("tag_files")}) SELECT tag_id, tag, n FROM ({vocabulary_sql("lines")})"""

CLASS_NAME_LOOKUP = f"WITH {LABELS} SELECT * FROM names"

PHOTO_INDEX = f"""
    WITH {UPLOADS}
    SELECT image_path, tag_path, item_id, tag_ids, octet_length(content) AS n_bytes,
           md5(content) AS image_md5
    FROM photos"""

CLASSIFY_TAGGED_PHOTOS = f"""
    WITH {CLASSIFIED_UPLOADS}, {LABELS}
    SELECT predictions.*, coalesce(name, '') AS name
    FROM predictions LEFT JOIN names USING (class_id)"""

TAGS_BY_CLASS = f"""
    WITH {CLASSIFIED_UPLOADS}
    SELECT class_id, image_path, tag_path, pos, tag_id, tag, score, n_entries FROM class_entries"""

CLASSES_BY_TAG = f"""
    WITH {CLASSIFIED_UPLOADS}
    SELECT tag_id, tag, image_path, tag_path, pos, class_id, score, n_entries FROM tag_entries"""

CLASSES_TO_TRAIN = f"""
    WITH {CLASSIFIED_UPLOADS}, {LABELS}
    SELECT class_id, (row_number() OVER (ORDER BY class_id) - 1)::INT AS place,
           coalesce(name, '') AS name, n
    FROM frequent LEFT JOIN names USING (class_id)"""

FULL_STUDY_RUN = f"""
    WITH {CLASSIFIED_UPLOADS}
    SELECT 'vocabulary' AS output, count(*) AS n FROM vocabulary
    UNION ALL SELECT 'index', count(*) FROM photos
    UNION ALL SELECT 'tagged', count(*) FROM photos WHERE len(tag_ids) > 0
    UNION ALL SELECT 'quarantined', count(*) FROM photos WHERE len(tag_ids) > 0 AND NOT is_sound
    UNION ALL SELECT 'predictions', count(*) FROM predictions
    UNION ALL SELECT 'frequent_classes', count(*) FROM frequent
    UNION ALL SELECT 'class_groups', count(DISTINCT class_id) FROM class_entries
    UNION ALL SELECT 'tag_groups', count(DISTINCT tag_id) FROM tag_entries
    UNION ALL SELECT 'reports', 2"""
