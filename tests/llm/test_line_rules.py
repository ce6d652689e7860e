"""Test line cleaning against a Python reference, per-rule examples and quality labels."""

import random
import re
import textwrap
from collections import Counter, defaultdict

import pytest

from taglens.llm import line_rules, shared_lines
from taglens.llm.corpus import read_table
from taglens.llm.jobs import line_quality_report
from taglens.llm.line_rules import clean_lines
from tests.helpers import get_final_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keep_rate_by_quality,
    generate_prose,
    words_in,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(7)
    fragments = ["a", "A", "b", "<é>", "🙂#", " ", " ", " ", "\n", "\r\n", "\t"]
    half_repeated = (
        f"{generate_prose(2, 25)} {generate_prose(3, 50)} {generate_prose(2, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 49),
        generate_prose(1, 50),
        half_repeated,
    ]
    texts += ["".join(rng.choices(fragments, k=3 * n)) for n in range(150)]
    actual = collect_by_id(clean_lines(documents(spark, texts)), *COUNTS)
    assert actual == dict(enumerate(map(plain_counts, texts)))


def reference_shared_lines(texts):
    fingerprints_by_line = defaultdict(list)
    for text in set(texts):
        lines = text.split("\n")
        for line in set(lines):
            fingerprints_by_line[line].append(
                lines[text[: len(text) // 2].count("\n")][:24]
            )
    return {
        line
        for line, fingerprints in fingerprints_by_line.items()
        if 4 <= len(words_in(line)) <= 30
        and len(set(fingerprints)) > max(19, len(fingerprints) / 2)
    }


def reference_is_prose(lines, index):
    line = lines[index]
    n_words = len(words_in(lines[index]))
    sentence_end = line_rules.SENTENCE_END_PATTERN
    is_menu_entry = (
        re.sub(r"^\W+|\W+$", "", line.lower(), flags=re.ASCII)
        in line_rules.MENU_ENTRIES
    )
    is_boilerplate = any(
        phrase in line.lower() for phrase in line_rules.BOILERPLATE_PHRASES
    )
    if (
        len(re.findall(line_rules.MENU_SEPARATOR_PATTERN, line)) > 0.2 * n_words
        or (n_words <= 30 and (is_menu_entry or is_boilerplate))
        or len(re.findall(r"[#*$%&|<>]|[!?]{2,}", line)) > 0.3 * n_words
    ):
        return False
    n_sentences = len(re.findall(rf"{sentence_end}\s|[。！？]", line))
    if re.search(rf"{sentence_end}\s*$", line) or n_words <= 100 * n_sentences:
        return True
    for current_line, next_line in zip(lines[index : index + 8], lines[index + 1 :]):
        if not 40 <= len(current_line) <= 132:
            break
        if re.search(rf"{sentence_end}(\s|$)", next_line):
            return True
    return False


def reference_clean_text(text, boilerplate_lines):
    """Return whether the document is kept, along with its cleaned text."""
    lines, kept_lines = text.split("\n"), []
    for index, line in enumerate(lines):
        is_new = line not in boilerplate_lines and line not in kept_lines
        if not words_in(line) or (is_new and reference_is_prose(lines, index)):
            kept_lines.append(line)
    clean_text = "\n".join(kept_lines)
    return not plain_counts(text)[-1] and 2 * len(clean_text) >= len(text), clean_text


def test_kept_flag_and_clean_text_match_python_reference(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    texts = [
        text or "" for text in (*EDGE_CASE_TEXTS, *(row.text for row in docs.collect()))
    ]
    boilerplate_lines = reference_shared_lines(texts)
    assert boilerplate_lines
    actual = collect_by_id(clean_lines(documents(spark, texts)), "kept", "clean_text")
    assert actual == {
        doc_id: reference_clean_text(text, boilerplate_lines)
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("max_listed", [10_000, 0], ids=["listed", "joined"])
def test_removes_shared_footer_in_any_language_but_preserves_duplicate_documents(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(shared_lines, "MAX_LISTED_LINES", max_listed)
    monkeypatch.setattr(shared_lines, "USES_PER_SLICE", 7)
    # Synthetic footers: one on 20 pages, one below the frequency threshold, one too short to classify.
    footer = "Alle Rechte bleiben dem Verlag."
    rare_footer = "Merci de votre visite."
    short_footer = "Ja, gut."
    pages = [generate_prose(seed, 60) for seed in range(20)]
    clean_texts = [
        f"{generate_prose(seed, 60)}\n{rare_footer}" for seed in range(20, 39)
    ]
    clean_texts += [
        f"{generate_prose(seed, 60)}\n{short_footer}" for seed in range(40, 70)
    ]
    clean_texts += [generate_prose(70, 60)] * 30
    clean_texts += [f"Copy {n} of a page.\n{generate_prose(71, 60)}" for n in range(50)]
    result = clean_lines(
        documents(spark, [f"{page}\n{footer}" for page in pages] + clean_texts)
    )
    expected = [(True, page, 1) for page in pages] + [
        (True, text, 0) for text in clean_texts
    ]
    assert collect_by_id(result, "kept", "clean_text", "n_boilerplate_lines") == dict(
        enumerate(expected)
    )


def test_removes_failing_lines_and_preserves_paragraph_breaks(spark):
    first, second, third = (generate_prose(seed, 40) for seed in range(3))
    truncated = "A paragraph may stop short. This one does"
    # Synthetic prose surrounded by synthetic navigation and boilerplate.
    page = [
        *("Home | News | Sport | Contact", "Skip to content", first, ""),
        *(
            "BUY!! NOW!! CHEAP!!",
            "a heading without a stop",
            second,
            "",
            first,
            third,
            truncated,
        ),
        "Copyright 2020 Example. All Rights Reserved.",
    ]
    result = clean_lines(documents(spark, ["\n".join(page)])).first()
    assert result.clean_text == "\n".join([first, "", second, "", third, truncated])
    assert (result.n_navigation_lines, result.n_boilerplate_lines) == (2, 1)
    assert (result.n_punctuation_lines, result.kept) == (2, True)


def test_preserves_prose_with_non_latin_punctuation_or_hard_wrapping(spark):
    words = words_in(generate_prose(1, 220).replace(".", ""))
    sentences = " ".join(
        " ".join(words[start : start + 22]) + "." for start in range(0, 220, 22)
    )
    clean_texts = [
        *(generate_prose(2, 80).replace(".", terminator) for terminator in "।۔።"),
        textwrap.fill(sentences, 72),
    ]
    result = clean_lines(
        documents(spark, [*clean_texts, textwrap.fill(" ".join(words), 72)])
    )
    expected = [*((True, text) for text in clean_texts), (False, "")]
    assert collect_by_id(result, "kept", "clean_text") == dict(enumerate(expected))


def test_rejects_document_when_too_much_text_is_removed(spark):
    clean_text = generate_prose(1, 60)
    menu = " | ".join(words_in(generate_prose(2, 70)))
    result = clean_lines(documents(spark, [clean_text, f"{clean_text}\n{menu}"]))
    actual = collect_by_id(result, "base_failed", "kept", "clean_text")
    assert actual == {0: (False, True, clean_text), 1: (False, False, clean_text)}


def test_line_quality_report_matches_labels_without_python_udfs_or_shuffle(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    report = line_quality_report(spark, data_dir)
    assert not [
        name
        for name in ("Python", "Arrow", "Exchange")
        if name in get_final_plan(report)
    ]
    labelled = report.filter("n_words >= 50").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = keep_rate_by_quality(labelled)
    assert keep_rates[1] > 0.98
    assert keep_rates[0] < 0.2
