"""Test the class bigram model against brute-force counts and on text with known word classes."""

import logging
import random
import zlib
from collections import Counter
from itertools import chain, pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from taglens.llm.class_model import ClassBigramModel, exchange, heavy, lexicon, lookup
from taglens.llm.class_model.gains import best_classes, log_likelihood, move_gains
from taglens.llm.corpus import read_table
from taglens.llm.jobs import language_model_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    words_in,
)

END = None


def brute_force(train_texts, eval_texts, word_to_class, n_classes):
    """Yield (n_tokens, n_known, train_tokens, base_score, score) for each evaluation text."""
    sequences = [[END, *words_in(text, lower=True), END] for text in train_texts]
    counts = Counter(token for seq in sequences for token in seq[1:])
    bigrams = Counter(
        pair for seq in sequences for pair in pairwise(map(word_to_class.get, seq))
    )
    totals = Counter(map(word_to_class.get, counts.elements()))
    sizes = Counter(map(word_to_class.get, counts))

    def log_prob(prev_token, token):
        prev_class = word_to_class[prev_token]
        curr_class = word_to_class[token]
        transition = (bigrams[prev_class, curr_class] + 0.1) / (
            totals[prev_class] + 0.1 * n_classes
        )
        return log10(
            transition
            * (counts[token] + 0.1)
            / (totals[curr_class] + 0.1 * (sizes[curr_class] + 1))
        )

    for text in eval_texts:
        tokens = [*words_in(text, lower=True), END]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        yield (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
            sum(map(log_prob, [END, *tokens], tokens)),
        )


def test_scores_match_brute_force_for_lexicon_and_joined_words(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_LISTED_WORDS", 40)
    monkeypatch.setattr(lookup, "WORDS_PER_BUCKET", 50)
    monkeypatch.setattr(lookup, "BYTES_PER_STEP", 200)
    train_texts = [*EDGE_CASE_TEXTS, *(generate_prose(n, 80) for n in range(30))]
    eval_texts = [*train_texts, generate_prose(99, 200), "never SEEN before"]
    model = ClassBigramModel.fit(documents(spark, train_texts), n_classes=6, n_sweeps=1)
    words = sorted({word for text in eval_texts for word in words_in(text, lower=True)})
    word_to_class = {END: 0, **dict(zip(words, model.classes_of(words)))}
    result = model.score(documents(spark, eval_texts))
    actual = collect_by_id(
        result, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    for doc_id, expected in enumerate(
        brute_force(train_texts, eval_texts, word_to_class, 6)
    ):
        assert actual[doc_id] == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("n_trained", [0, 30])
def test_save_and_load_preserves_scores(spark, tmp_path, n_trained):
    train_df = documents(spark, [generate_prose(n, 80) for n in range(n_trained)])
    eval_df = documents(
        spark, [*EDGE_CASE_TEXTS, generate_prose(0, 80), generate_prose(99, 200)]
    )
    model = ClassBigramModel.fit(train_df, n_classes=6, n_sweeps=1, clustered_words=5)
    model.save(str(tmp_path))
    expected = collect_by_id(model.score(eval_df), "n_known", "base_score", "score")
    loaded = ClassBigramModel.load(spark, str(tmp_path))
    for doc_id, actual in collect_by_id(
        loaded.score(eval_df), "n_known", "base_score", "score"
    ).items():
        assert actual == pytest.approx(expected.pop(doc_id), rel=1e-12)
    assert not expected
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path))


def test_fit_and_score_matches_separate_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_LISTED_WORDS", 5)
    monkeypatch.setattr(lookup, "WORDS_PER_BUCKET", 2)
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(30)) for _ in range(30)]
    rows = list(enumerate([*texts, "only held out", None, ""]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = when(col("doc_id") % 3 == 0, True)
    model, scores = ClassBigramModel.fit_and_score(
        docs, held_out, n_classes=4, n_sweeps=1
    )
    assert sorted(scores.collect()) == sorted(model.score(docs).collect())
    assert {row.train_tokens for row in scores.collect()} == {20 * 31 + 2}


def test_packing_preserves_counts_exceeding_32_bits():
    counts = np.array([2**32 - 1, 2**32, 3 * (2**32 - 1), 10**11, 1])
    units = np.array([4, 4, 1, 1, 4])
    neighbours = np.array([2, 0, 3, 1, 1])
    packed = exchange.pack_neighbours(np.array([1, 2, 4]), units, neighbours, counts)
    records, lengths = exchange.unpack_neighbours(packed)
    totals = Counter()
    for unit, (neighbour, count) in zip(
        np.repeat([1, 2, 4], lengths), records.tolist()
    ):
        totals[unit, neighbour] += count
    assert totals == dict(zip(zip(units, neighbours), counts))


def test_move_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 9, (12, 12)).astype(float)
    classes = np.arange(12) % 4

    def count_class_bigrams(assignment):
        return np.eye(4)[assignment].T @ counts @ np.eye(4)[assignment]

    others = np.eye(4)[classes] * (np.arange(12) != 5)[:, None]
    bigrams = count_class_bigrams(classes)
    gains = move_gains(
        bigrams, classes[5], counts[:, 5] @ others, counts[5] @ others, counts[5, 5]
    )
    moved = (
        count_class_bigrams(np.where(np.arange(12) == 5, target, classes))
        for target in range(4)
    )
    assert gains + log_likelihood(bigrams) == pytest.approx(
        list(map(log_likelihood, moved))
    )


def test_exchange_clustering_separates_parts_of_speech(spark):
    rng = random.Random(4)
    pos_groups = [[f"{pos}{i}" for i in range(12)] for pos in ("det", "noun", "verb")]
    texts = [
        " ".join(rng.choice(group) for group in pos_groups * 10) for _ in range(100)
    ]
    model = ClassBigramModel.fit(documents(spark, texts), n_classes=8)
    class_sets = [set(model.classes_of(group)) for group in pos_groups]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))


def test_frequent_words_outside_lexicon_are_clustered_individually(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lexicon, "MAX_LISTED_WORDS", 8)
    rng = random.Random(4)
    # Synthetic words with a common suffix; the verbs are too long for the lexicon's word list.
    stems = ("det", "noun", "verb" * 20)
    pos_groups = [[f"{stem}{i}ing" for i in range(12)] for stem in stems]
    train_texts = [
        " ".join(rng.choice(group) for group in pos_groups * 10) for _ in range(100)
    ]
    train_texts += [
        "",
        f"rare {pos_groups[2][0]} {pos_groups[2][0]} rarer det1ing det1ing",
    ]
    ClassBigramModel.fit(documents(spark, train_texts), n_classes=8).save(str(tmp_path))
    model = ClassBigramModel.load(spark, str(tmp_path))
    eval_texts = [*train_texts, f"unseen {pos_groups[2][3]} nothing noun7ing"]
    words = sorted({word for text in eval_texts for word in words_in(text)})
    word_to_class = {END: 0, **dict(zip(words, model.classes_of(words)))}
    class_sets = [set(map(word_to_class.get, group)) for group in pos_groups]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))

    result = model.score(documents(spark, eval_texts))
    actual = collect_by_id(
        result, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    for doc_id, expected in enumerate(
        brute_force(train_texts, eval_texts, word_to_class, 8)
    ):
        assert actual[doc_id] == pytest.approx(expected, rel=1e-10)


def test_batched_move_gains_match_per_unit_gains():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 9, (12, 12)) * (rng.random((12, 12)) < 0.3)
    classes = np.arange(12) % 4
    off_diagonal = counts - np.diag(counts.diagonal())
    membership = np.eye(4)[classes]
    bigrams = membership.T @ counts @ membership
    units = (
        classes,
        off_diagonal.T @ membership,
        off_diagonal @ membership,
        counts.diagonal(),
    )
    per_unit_gains = np.array([move_gains(bigrams, *unit) for unit in zip(*units)])
    assert move_gains(bigrams, *units) == pytest.approx(per_unit_gains)


def test_best_classes_breaks_ties_by_lowest_id_and_keeps_class_without_gain():
    bigrams = np.zeros((4, 4))
    neighbours = np.zeros((2, 4))
    bigrams[3, 3], neighbours[0, 3] = 10, 5
    best = best_classes(bigrams, np.array([3, 3]), neighbours, neighbours, np.zeros(2))
    assert list(best) == [1, 3]


def sequential_exchange(sequence, n_units, n_classes, n_sweeps):
    """Return the log likelihood before and after an exchange that updates counts on every move."""
    left, right = sequence[:-1], sequence[1:]
    classes = np.append(0, 1 + np.arange(n_units - 1) % (n_classes - 1))
    bigrams = np.zeros((n_classes, n_classes))
    np.add.at(bigrams, (classes[left], classes[right]), 1)
    initial_ll = log_likelihood(bigrams)
    unit_counts = np.bincount(sequence)
    positions = np.split(np.argsort(sequence), unit_counts.cumsum())
    for unit in [
        u for u in np.argsort(-unit_counts) if u and unit_counts[u]
    ] * n_sweeps:
        neighbours = sequence[positions[unit] - 1], sequence[positions[unit] + 1]
        prev_counts, next_counts = (
            np.bincount(classes[ids[ids != unit]], minlength=n_classes)
            for ids in neighbours
        )
        n_self_loops = (neighbours[1] == unit).sum()
        target = (
            1
            + move_gains(
                bigrams, classes[unit], prev_counts, next_counts, n_self_loops
            )[1:].argmax()
        )
        for class_id, sign in (classes[unit], -1), (target, 1):
            bigrams[:, class_id] += sign * prev_counts
            bigrams[class_id] += sign * next_counts
            bigrams[class_id, class_id] += sign * n_self_loops
        classes[unit] = target
    return initial_ll, log_likelihood(bigrams)


def get_logged_likelihoods(caplog):
    return [
        arg
        for record in caplog.records
        if "Sweep" in record.msg
        for arg in record.args[1:]
    ]


def test_exchange_converges_within_two_percent_of_sequential_gain(
    spark, data_root, caplog
):
    caplog.set_level(logging.INFO, "taglens")
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    model = ClassBigramModel.fit(docs)
    assert "not settled" not in caplog.text
    assert get_logged_likelihoods(caplog) == sorted(get_logged_likelihoods(caplog))
    token_lists = [words_in(row.text, lower=True) for row in docs.collect()]
    units, _ = model.lexicon.value.look_up(pa.array(chain(*token_lists), pa.binary()))
    sequence = np.insert(units, np.cumsum([0, *map(len, token_lists)]), 0)
    initial_ll, final_ll = sequential_exchange(
        sequence, model.lexicon.value.n_units, 64, n_sweeps=5
    )
    assert log_likelihood(model.class_bigrams) - initial_ll >= 0.98 * (
        final_ll - initial_ll
    )


def test_rolls_back_pass_that_lowers_likelihood_and_warns_if_not_converged(
    spark, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, "taglens")
    monkeypatch.setattr(heavy, "HEAVY_UNITS", 0)
    rng = random.Random(4)
    pos_groups = [[f"{pos}{i}" for i in range(12)] for pos in ("det", "noun", "verb")]
    texts = [
        " ".join(rng.choice(group) for group in pos_groups * 10) for _ in range(100)
    ]
    monkeypatch.setattr(
        exchange, "best_classes", lambda _, current, *counts: np.ones_like(current)
    )
    model = ClassBigramModel.fit(documents(spark, texts), n_classes=8, n_sweeps=1)
    assert get_logged_likelihoods(caplog) == [log_likelihood(model.class_bigrams)] * 2
    assert "not settled" in caplog.text and model.class_bigrams.any(axis=1).all()


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    scores = (
        language_model_scores(spark, str(data_root / "sf0.01")).toArrow().to_pandas()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in scores.doc_id
    ]
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert held_out.score.sum() > held_out.base_score.sum()
