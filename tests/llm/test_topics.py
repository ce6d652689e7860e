"""Test topic clustering on synthetic documents with known topics."""

import random
from collections import Counter

from pyspark.sql.functions import xxhash64

from taglens.llm.topics import N_DIMENSIONS, SKETCH_NORM, _compute_sketches, with_topics
from tests.llm.samples import collect_by_id, documents, random_words

SCHEMA = "doc_id long, text string, lang string, carried int"


def make_topic_corpus(n_docs, n_topics):
    """Yield topic-labelled documents in two languages, each with 50% topic-specific words."""
    rng = random.Random(3)
    lang_vocabs = {lang: random_words(rng, 150) for lang in ("en", None)}
    topic_vocabs = [random_words(rng, 80) for _ in range(n_topics)]
    for doc_id in range(n_docs):
        lang, topic = rng.choice(list(lang_vocabs)), rng.randrange(n_topics)
        words = rng.choices(lang_vocabs[lang], k=60) + rng.choices(
            topic_vocabs[topic], k=60
        )
        yield doc_id, " ".join(words), lang, topic


def test_recovers_topics_regardless_of_language_and_partitioning(spark):
    docs_df = spark.createDataFrame(list(make_topic_corpus(600, 4)), SCHEMA)
    actual = collect_by_id(with_topics(docs_df, n_topics=4), "carried", "topic")
    pair_counts = dict(Counter(actual.values()).most_common(4))
    assert [sorted(labels) for labels in zip(*pair_counts)] == [[0, 1, 2, 3]] * 2
    assert sum(pair_counts.values()) >= 0.98 * len(actual)
    assert (
        collect_by_id(
            with_topics(docs_df.repartition(3), n_topics=4), "carried", "topic"
        )
        == actual
    )


def test_sketch_equals_normalized_signed_counts_of_distinct_terms(spark):
    terms = [
        "harbour",
        "winter",
        "école",
        "漢字漢字漢",
        *(f"term{c}{c}" for c in "abcdefghijklmnop"),
    ]
    counts = [0] * N_DIMENSIONS
    for (term_hash,) in documents(spark, terms).select(xxhash64("text")).collect():
        counts[term_hash // 4 % N_DIMENSIONS] += -1 if term_hash & 2 else 1
    norm = sum(n * n for n in counts) ** 0.5
    sketches_df = _compute_sketches(
        documents(spark, [f"The HARBOUR, {'; '.join(terms)}", "a few 1234567"])
    )
    expected = [round(n / norm * SKETCH_NORM) for n in counts]
    assert collect_by_id(sketches_df, "sketch") == {0: (expected,), 1: (None,)}
