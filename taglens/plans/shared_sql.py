"""Shared CTEs and SQL fragments used to build the jobs' DuckDB queries.

These are reference definitions, written for clarity rather than performance.
"""

# Tokenize a hex-encoded line into UTF-8 characters, truncated sequences and invalid bytes.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_UNIT = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}"
    f"|(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}{{0,2}}"
    "|.."
)

# Decode the `raw` column (hex-encoded tag bytes) to text.
DECODED_TAG = f"""coalesce(array_to_string(list_transform(
    regexp_extract_all(raw, '{_UTF8_UNIT}'),
    lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))), ''), '')"""


def is_named(prefix: str, suffix: str) -> str:
    """Return a SQL predicate matching the base name of `path` by prefix and suffix."""
    return f"string_split(path, '/')[-1] LIKE '{prefix}%{suffix}'"


def files_with_item_ids_sql(files_table: str, prefix: str, suffix: str) -> str:
    """Return SQL that filters files by prefix and suffix and extracts their item ids."""
    stem = "string_split(string_split(path, '/')[-1], '.')[1]"
    return f"""
        SELECT *, substr({stem}, {len(prefix) + 1}) AS item_id
        FROM {files_table} WHERE {is_named(prefix, suffix)}"""


def tag_lines_sql(files_table: str) -> str:
    """Return SQL that splits the tag files in `files_table` into lines, hex-encoded as `raw`."""
    return rf"""
        SELECT path, item_id, modified_at,
               (generate_subscripts(lines, 1) - 1)::INT AS pos,
               replace(unnest(lines), ' ', '') AS raw
        FROM (
            SELECT *, CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END AS lines
            FROM (
                SELECT *, string_split_regex(
                    regexp_replace(hex(content), '(..)', '\1 ', 'g'), '0D 0A |0D |0A ') AS parts
                FROM ({files_with_item_ids_sql(files_table, "tags", ".txt")})))"""


def vocabulary_sql(lines_table: str) -> str:
    """Return SQL that builds the vocabulary from a table produced by `tag_lines_sql`."""
    return f"""
        SELECT (row_number() OVER (ORDER BY n DESC, raw) - 1)::INT AS tag_id,
               {DECODED_TAG} AS tag, n, raw
        FROM (
            SELECT raw, count(*) AS n FROM {lines_table} GROUP BY raw ORDER BY n DESC, raw LIMIT 1000)"""


IS_VALID_JPEG = "starts_with(hex(content), 'FFD8') AND ends_with(hex(content), 'FFD9')"


def class_scores_sql(files_table: str) -> str:
    """Return SQL that scores every class for each valid image in `files_table`."""
    return f"""
        WITH sound AS (
            SELECT path, item_id, list_transform(
                regexp_extract_all(hex(content), '..'), lambda byte: ('0x' || byte)::INT) AS bytes
            FROM ({files_with_item_ids_sql(files_table, "im", ".jpg")}) WHERE {IS_VALID_JPEG}),
        histograms AS MATERIALIZED (
            SELECT path, item_id, len(bytes) AS n_bytes, list_transform(
                range(256), lambda b: len(list_filter(bytes, lambda x: x = b))::DOUBLE) AS counts
            FROM sound),
        powers AS (
            SELECT path, item_id, class_id,
                   exp(bias + list_dot_product(counts, weights) / n_bytes) AS power
            FROM histograms, model_weights)
        SELECT path, item_id, class_id, power / sum(power) OVER (PARTITION BY path) AS score
        FROM powers"""


def top_classes_sql(files_table: str) -> str:
    """Return SQL that selects the five highest-scoring classes for each valid image."""
    return f"""
        SELECT *, row_number() OVER (
            PARTITION BY path ORDER BY score DESC, class_id DESC)::INT AS rank
        FROM ({class_scores_sql(files_table)}) QUALIFY rank <= 5"""


IS_VALID_CHANGE = "(op = 'delete' OR (op = 'put' AND content IS NOT NULL))"

LABELS = """
    synsets AS (
        SELECT string_split(line, chr(9))[1] AS uid,
               arg_max(string_split(line, chr(9))[2], line_no) AS name
        FROM synset_lines WHERE strpos(line, chr(9)) > 1 GROUP BY uid),
    class_lines AS (
        SELECT line_no, try_cast(string_split(line, ': ')[2] AS BIGINT) AS class_id
        FROM class_map_lines WHERE regexp_full_match(line, '  target_class: [0-9]+')),
    uid_lines AS (
        SELECT line_no, string_split(line, '"')[2] AS uid
        FROM class_map_lines WHERE regexp_full_match(line, '  target_class_string: "[^"]*"')),
    class_uids AS (
        SELECT class_id, arg_max(uid, u.line_no) AS uid, max(u.line_no) AS line_no
        FROM uid_lines u ASOF JOIN class_lines c ON u.line_no > c.line_no
        GROUP BY class_id HAVING count(class_id) > 0),
    names AS (SELECT class_id, uid, name FROM class_uids JOIN synsets USING (uid))"""

ARCHIVE = """
    uses AS (SELECT DISTINCT photo_id, pos, tag, tagged_at FROM photo_tags WHERE tag IS NOT NULL),
    has_tag AS (SELECT DISTINCT photo_id, tag FROM uses),
    ranked_tags AS (
        SELECT tag, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, tag) - 1 AS rank
        FROM uses GROUP BY tag),
    vocabulary AS (SELECT rank::INT AS tag_id, tag, n FROM ranked_tags WHERE rank < 1000),
    coded AS (SELECT photo_id, pos, tag_id FROM uses JOIN vocabulary USING (tag)),
    has_tag_id AS (SELECT DISTINCT photo_id, tag_id FROM coded),
    tag_sets AS (
        SELECT photo_id, list(tag_id ORDER BY tag_id) AS tag_ids FROM has_tag_id GROUP BY photo_id),
    predictions AS (
        SELECT *, row_number() OVER (
            PARTITION BY photo_id ORDER BY score DESC, class_id DESC) AS place
        FROM (SELECT DISTINCT * FROM photo_scores WHERE score IS NOT NULL)),
    best AS (SELECT photo_id, class_id, score FROM predictions WHERE place = 1),
    observations AS (
        SELECT photo_id, class_id, score, tag_ids FROM predictions JOIN tag_sets USING (photo_id)),
    pairs AS (
        SELECT photo_id, pos, tag_id, class_id, score
        FROM coded JOIN predictions USING (photo_id))"""

VECTOR_ELEMENTS = """
    elements AS (
        SELECT *, row_number() OVER (
            PARTITION BY photo_id ORDER BY score DESC, class_id DESC)::INT AS rank
        FROM (
            SELECT photo_id, generate_subscripts(scores, 1) - 1 AS class_id, unnest(scores) AS score
            FROM score_vectors)
        WHERE score IS NOT NULL)"""

CONFUSION_COUNTS = """
    count(*) FILTER (prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn,
    count(*) FILTER (prediction = 0 AND label = 0) AS tn"""


def utc_day(timestamp_col: str) -> str:
    """Return SQL for a timestamp column's UTC date, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"
