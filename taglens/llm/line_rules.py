"""Line-level cleaning: filter out non-prose lines, then reject documents that lose too much text.

A first pass counts the hashes of short lines to find those shared by many documents. The rules
themselves are column expressions evaluated on each document's row.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from taglens.llm.corpus import (
    WORD_PATTERN,
    document_texts,
    unpack_carried,
    with_computed_columns,
    split_into_words,
)
from taglens.llm.shared_lines import with_shared_lines

# Characters that are rare in prose.
SYMBOLS = "#*$%&|<>"
# Terminal punctuation in Latin, East Asian, Indic, Arabic, Armenian, Ethiopic, Burmese, Khmer and
# Tibetan scripts, followed by any closing quotes and brackets.
SENTENCE_END_PATTERN = r"""[.!?…。！？।॥۔؟։።፧။។།]["'”’»)\]」』）]*"""
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"[|»›·•]| > "
# Navigation link labels, matched only when they make up the whole line.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
    "share this",
)
# Phrases typical of legal notices and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

RULE_NAMES = ("navigation", "boilerplate", "punctuation")
WINDOW_WORDS = 3
POSITION_BITS = 30
# A hard-wrapped sentence must end within this many following lines.
MAX_WRAPPED_LINES = 8


@dataclass(frozen=True)
class LineRules:
    """Cleaning thresholds. Shares are relative to a line's words or a text's characters."""

    # Navigation: maximum ratio of separators to words in a line.
    max_separator_share: float = 0.2
    # Boilerplate: a phrase match only drops lines of at most `max_notice_words` words.
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_words: int = 30
    # Short lines are also dropped if this many unrelated documents share them, unless very short.
    min_sharing_documents: int = 20
    min_shared_words: int = 4
    # Punctuation: noise is symbols and repeated marks; unterminated lines need sentence breaks.
    max_noise_share: float = 0.3
    max_words_per_sentence: int = 100
    # A line in this length range may be hard-wrapped, so its sentence can end on a later line.
    wrap_columns: tuple[int, int] = (40, 132)
    # Document-level filters.
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return "(?iu:" + ("|".join(map(re.escape, phrases)) or "(?!)") + ")"


def _is_wrapped(line_index: Column, rules: LineRules) -> Column:
    """Check whether `lines` from `line_index` on are full-width until one ends the sentence."""
    end_pattern = rf"{SENTENCE_END_PATTERN}(\s|$)"
    is_wrapped = lit(False)
    for step in range(MAX_WRAPPED_LINES, 0, -1):
        prev_line, line = (
            get("lines", line_index + offset)["text"] for offset in (step - 1, step)
        )
        is_full_width = length(prev_line).between(*rules.wrap_columns)
        is_wrapped = is_full_width & (line.rlike(end_pattern) | is_wrapped)
    return coalesce(is_wrapped, lit(False))


def _first_violated_rule(line: Column, line_index: Column, rules: LineRules) -> Column:
    """Return the name of the first rule that a (text, n_words) line violates, or null."""
    text, n_words = line["text"], line["n_words"]
    is_short = n_words <= rules.max_notice_words
    is_navigation = (
        _count_matches(text, MENU_SEPARATOR_PATTERN)
        > rules.max_separator_share * n_words
    ) | (is_short & text.rlike(rf"^\W*{_build_phrase_pattern(MENU_ENTRIES)}\W*$"))
    is_shared = array_contains("shared", xxhash64(text))
    is_boilerplate = is_short & (
        is_shared | text.rlike(_build_phrase_pattern(rules.boilerplate_phrases))
    )
    is_noisy = (
        _count_matches(text, f"[{SYMBOLS}]|[!?]{{2,}}")
        > rules.max_noise_share * n_words
    )
    n_sentences = _count_matches(text, rf"{SENTENCE_END_PATTERN}\s|[。！？]")
    is_unterminated = ~right(text, lit(32)).rlike(rf"{SENTENCE_END_PATTERN}\s*$") & (
        n_words > n_sentences.cast("long") * rules.max_words_per_sentence
    )
    return (
        when(n_words == 0, None)
        .when(is_navigation, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            is_noisy | is_unterminated & ~_is_wrapped(line_index, rules), "punctuation"
        )
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share their key with an adjacent element."""

    def is_duplicate(item: Column, index: Column) -> Column:
        prev_item = get(sorted_array, index - 1)
        next_item = get(sorted_array, index + 1)
        return (key(item) == key(prev_item)) | (key(item) == key(next_item))

    return F.filter(sorted_array, is_duplicate)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. Find candidate n-grams by sorting hashes, then verify their text."""
    words = col("words")

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(WINDOW_WORDS)]

    def hash_with_position(position: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(position)), POSITION_BITS).bitwiseOR(
            position
        )

    def resolve_ngram(entry: Column) -> Column:
        position = entry.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("text"), position.alias("place")
        )

    def get_word_positions(ngram: Column) -> Column:
        return sequence(ngram["place"], ngram["place"] + WINDOW_WORDS - 1)

    last_start = size(words) - WINDOW_WORDS
    positions = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())
    df = with_computed_columns(
        df, hashes=sort_array(transform(positions, hash_with_position))
    )
    candidates = _filter_adjacent_duplicates(
        col("hashes"), lambda entry: shiftright(entry, POSITION_BITS)
    )
    df = with_computed_columns(
        df, suspects=sort_array(transform(candidates, resolve_ngram))
    )
    repeats = _filter_adjacent_duplicates(
        col("suspects"), lambda candidate: candidate["text"]
    )
    n_covered = size(array_distinct(flatten(transform(repeats, get_word_positions))))
    return with_computed_columns(df, n_repeat_words=n_covered.cast("long"))


def _with_clean_text(df: DataFrame, rules: LineRules) -> DataFrame:
    """Add `lines`, `broken` (the first rule each line violates) and `clean_text`."""

    def to_line_struct(text: Column) -> Column:
        return struct(
            text.alias("text"), _count_matches(text, WORD_PATTERN).alias("n_words")
        )

    def build_dedup_key(line: Column, index: Column) -> Column:
        """Append the index to blank lines so that deduplication preserves paragraph breaks."""
        suffix = when(line["n_words"] == 0, index.cast("string"))
        return concat_ws("\n", line["text"], suffix)

    df = with_computed_columns(df, lines=transform(split("text", "\n"), to_line_struct))
    violations = transform(
        "lines", lambda line, index: _first_violated_rule(line, index, rules)
    )
    df = with_computed_columns(df, broken=violations)
    valid_lines = F.filter("lines", lambda _, index: col("broken")[index].isNull())
    distinct_keys = array_distinct(transform(valid_lines, build_dedup_key))
    deduplicated_lines = transform(
        distinct_keys, lambda key: substring_index(key, "\n", 1)
    )
    return with_computed_columns(df, clean_text=array_join(deduplicated_lines, "\n"))


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), carry: Sequence[str] = ()
) -> DataFrame:
    """Remove navigation, boilerplate, unpunctuated, noisy and duplicate lines, and check quality.

    Returns one row per document with the following columns, then the `carry` columns:

    - `doc_id` and statistics of the input text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
      (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a trigram
      that occurs more than once);
    - `base_failed`: too few words, or too many in repeated trigrams;
    - `kept`: not `base_failed`, and at most `max_lost_share` of the characters were removed;
    - `lost_share`, the number of lines that violated each rule, and `clean_text`.

    Boilerplate is a short line that contains a known phrase or occurs in many unrelated documents.
    Blank lines are preserved, and a text that violates no rule is returned unchanged. A null or
    empty text has all counts 0 and is rejected. Rows with the same id are treated as one document.
    """
    df = with_shared_lines(
        document_texts(docs, carry),
        rules.min_sharing_documents,
        rules.min_shared_words,
        rules.max_notice_words,
    )
    df = with_computed_columns(df, words=split_into_words("text"))
    df = _with_clean_text(_with_repeat_words(df), rules)
    non_blank_lines = F.filter("lines", lambda line: line["n_words"] > 0)["text"]
    n_words = size("words").cast("long")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    lost_share = expr("(length(text) - length(clean_text)) / greatest(length(text), 1)")

    def count_violations(rule: str) -> Column:
        return size(F.filter("broken", lambda name: name == rule)).cast("long")

    result = df.select(
        "doc_id",
        n_words.alias("n_words"),
        length(array_join("words", "")).cast("long").alias("word_chars"),
        _count_matches(col("text"), f"[{SYMBOLS}]").cast("long").alias("n_symbols"),
        (size(non_blank_lines) - size(array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        lost_share.alias("lost_share"),
        *(count_violations(rule).alias(f"n_{rule}_lines") for rule in RULE_NAMES),
        "clean_text",
        *(["carried"] if carry else []),
    )
    return unpack_carried(result)
