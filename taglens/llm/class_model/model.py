"""Class bigram model: P(word | previous word) = P(class | previous class) * P(word | class)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from taglens.llm.arrays import SMALL_BATCH_CONF, segment_sums
from taglens.llm.class_model.exchange import cluster_units
from taglens.llm.class_model.lexicon import (
    MAX_LISTED_WORDS,
    MIN_CLUSTERED_COUNT,
    Lexicon,
    count_words,
)
from taglens.llm.class_model.lookup import DictionaryEncodedTexts, WordLookup
from taglens.llm.corpus import document_texts
from taglens.session import PortableBroadcast, default_settings
from taglens.sources.scratch import (
    create_literal_df,
    materialize,
    materialize_with_metrics,
    release,
    shuffle_cleanup_scope,
)
from taglens.sources.store import Store

CLASS_BITS = 10

# The lexicon is rehashed for every batch of words, so limit batches by bytes, not by row count.
UNSPLIT_BATCH_CONF = SMALL_BATCH_CONF | {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "-1"
}

CLASSES_SCHEMA = (
    "n_clustered int, classes array<smallint>, class_bigrams array<array<double>>, "
    "class_sizes array<long>, smoothing double"
)


def _count_words_per_class(
    word_counts: DataFrame,
    lexicon: PortableBroadcast[Lexicon],
    classes: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_words = np.zeros(n_classes, np.int64)
        for batch in batches:
            units, _ = lexicon.value.look_up(batch["word"])
            overrides = batch["class"].fill_null(0).to_numpy()
            n_words += np.bincount(
                np.where(overrides > 0, overrides, classes[units]), minlength=n_classes
            )
        yield pa.record_batch({"class": np.arange(n_classes), "n": n_words})

    partial_counts = word_counts.select("word", "class").mapInArrow(
        count_partition, "class long, n long"
    )
    totals = dict(partial_counts.groupBy("class").sum("n").collect())
    return np.array([totals.get(class_id, 0) for class_id in range(n_classes)])


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for fitting a `ClassBigramModel`."""

    n_classes: int = 64
    n_sweeps: int = 6
    # Maximum number of lexicon words whose classes are broadcast. The rest are looked up by join.
    clustered_words: int = MAX_LISTED_WORDS
    smoothing: float = 0.1

    def __post_init__(self):
        if not 2 <= self.n_classes <= 2**CLASS_BITS:
            raise ValueError("there may be 2 to 1,024 classes")


@dataclass(frozen=True)
class ClassBigramModel:
    """Language model of class transitions and word emissions, both with additive smoothing.

    A text is tokenized into ASCII-lowercased words followed by an end token. The count of every
    training word is stored in the distributed `word_counts` table, which also holds the `class` of
    each frequent word outside the lexicon. Every class reserves probability for an unseen word.
    """

    word_counts: DataFrame
    lexicon: PortableBroadcast[Lexicon]
    classes: np.ndarray
    class_bigrams: np.ndarray
    class_sizes: np.ndarray
    smoothing: float

    @classmethod
    def fit(cls, docs: DataFrame, **settings) -> Self:
        """Count all words and bigrams, and cluster the words with the exchange algorithm.

        Frequent words are reassigned individually and rare words in groups by suffix. A word only
        changes class if that improves the objective, with ties going to the lowest class id. Empty
        input yields a uniform model. Keyword arguments are passed to `ModelSettings`.
        """
        model, lookup = cls._fit(document_texts(docs), ModelSettings(**settings))
        release(lookup.coded)
        return model

    @classmethod
    def fit_and_score(
        cls, docs: DataFrame, held_out: Column, **settings
    ) -> tuple[Self, DataFrame]:
        """Fit on the documents that are not `held_out`, then score all documents.

        Each text is tokenized and encoded once for both steps. `held_out` must be a deterministic
        predicate on `doc_id` and `text`; documents for which it is null are used for training.
        """
        texts = document_texts(docs)
        held_out = coalesce(held_out, lit(False))
        model, train_lookup = cls._fit(
            texts.filter(~held_out), ModelSettings(**settings)
        )
        held_out_lookup = model._code(texts.filter(held_out))
        scores = model._scores(
            replace(train_lookup, coded=train_lookup.coded.union(held_out_lookup.coded))
        )
        release(train_lookup.coded, held_out_lookup.coded)
        return model, scores

    @classmethod
    def _fit(cls, texts: DataFrame, settings: ModelSettings) -> tuple[Self, WordLookup]:
        spark = texts.sparkSession
        n_classes = settings.n_classes
        with shuffle_cleanup_scope(spark), default_settings(spark, UNSPLIT_BATCH_CONF):
            counts, n_words, n_tokens = materialize_with_metrics(
                count_words(texts), "count(*)", "sum(n)"
            )
            lexicon = PortableBroadcast(
                spark, Lexicon.of(counts, settings.clustered_words)
            )
            unlisted, max_unit = materialize_with_metrics(
                lexicon.value.unlisted_units(counts), "max(unit)"
            )
            if max_unit > np.iinfo(np.int32).max:
                raise ValueError("there may be up to about two billion frequent words")
            lookup = WordLookup.of(texts, lexicon, n_words)
            assignments, classes, bigrams = cluster_units(
                lookup,
                lexicon.value.n_units,
                unlisted,
                n_tokens,
                n_classes,
                settings.n_sweeps,
            )
            unlisted_classes = unlisted.join(assignments, "unit").select(
                "word", "class"
            )
            is_frequent = col("n") >= MIN_CLUSTERED_COUNT
            frequent_words = counts.filter(is_frequent).join(
                unlisted_classes, "word", "left"
            )
            rare_words = counts.filter(~is_frequent)
            word_counts = materialize(frequent_words).unionByName(
                rare_words, allowMissingColumns=True
            )
            sizes = _count_words_per_class(word_counts, lexicon, classes, n_classes)
        release(unlisted, assignments)
        sizes[0] = bigrams.any()
        return (
            cls(word_counts, lexicon, classes, bigrams, sizes, settings.smoothing),
            lookup,
        )

    def save(self, path: str) -> None:
        """Save the model so it outlives the Spark application. Fails if `path` is already used."""
        store = Store(self.word_counts.sparkSession, path)
        array_fields = ("classes", "class_bigrams", "class_sizes")
        row = {name: getattr(self, name).tolist() for name in array_fields}
        row.update(n_clustered=self.lexicon.value.n_clustered, smoothing=self.smoothing)
        store.write("word_counts", self.word_counts)
        store.write("classes", create_literal_df(store.spark, [row], CLASSES_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model, which can score new documents without the training corpus."""
        store = Store(spark, path)
        word_counts = store.read("word_counts")
        row = store.read("classes").first()
        if "class" not in word_counts.columns:
            word_counts = word_counts.withColumn("class", lit(None).cast("int"))
        lexicon = PortableBroadcast(spark, Lexicon.of(word_counts, row.n_clustered))
        counts = np.array(row.class_bigrams), np.array(row.class_sizes)
        return cls(
            word_counts,
            lexicon,
            np.array(row.classes, np.int16),
            *counts,
            row.smoothing,
        )

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each lowercased word, including words not seen in training."""
        encoded = pa.array(words, pa.binary())
        units, _ = self.lexicon.value.look_up(encoded)
        query_words = self.word_counts.sparkSession.createDataFrame(
            pa.table({"word": encoded})
        )
        matches = self.word_counts.filter("class IS NOT NULL").join(
            query_words, "word", "left_semi"
        )
        overrides = {bytes(row["word"]): row["class"] for row in matches.collect()}
        return list(
            map(overrides.get, encoded.to_pylist(), self.classes[units].tolist())
        )

    def _step_scores(self) -> np.ndarray:
        """Return log10(P(word | previous word) / smoothed count) by (previous class, class)."""
        transitions = self.class_bigrams + self.smoothing
        emission_totals = self.class_bigrams.sum(axis=0) + self.smoothing * (
            self.class_sizes + 1
        )
        return np.log10(
            transitions / transitions.sum(axis=1, keepdims=True) / emission_totals
        )

    def _sums(self, lookup_results: DataFrame) -> DataFrame:
        """Count each text's total and known tokens, and sum its log counts and `_step_scores`."""
        classes = self.classes
        smoothing = self.smoothing
        step_scores = self._step_scores()
        n_end_tokens = self.class_bigrams[0].sum()

        def sum_per_document(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in DictionaryEncodedTexts.each(batches):
                counts, overrides = np.divmod(texts.values, 2**CLASS_BITS)
                counts += texts.counts
                class_ids = texts.stream(
                    np.where(overrides > 0, overrides, classes[texts.units])
                )
                log_counts = segment_sums(
                    np.log10(counts + smoothing)[texts.codes], texts.lengths
                )
                columns = {
                    "doc_id": texts.doc_ids,
                    "n_tokens": texts.lengths + 1,
                    "n_known": segment_sums((counts > 0)[texts.codes], texts.lengths)
                    + (n_end_tokens > 0),
                    "log_counts": log_counts + math.log10(n_end_tokens + smoothing),
                    "log_steps": segment_sums(
                        step_scores[class_ids[:-1], class_ids[1:]], texts.lengths + 1
                    ),
                }
                yield pa.record_batch(columns)

        schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double"
        return lookup_results.mapInArrow(sum_per_document, schema)

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute each document's log10 probability (`score`) and per-token `perplexity`.

        Also returns `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and
        `base_score` (log10 probability under a unigram model with the same smoothing). A null or
        empty text consists of just the end token. Documents are deduplicated by id.
        """
        lookup = self._code(document_texts(docs))
        scores = self._scores(lookup)
        release(lookup.coded)
        return scores

    def _code(self, texts: DataFrame) -> WordLookup:
        with default_settings(texts.sparkSession, UNSPLIT_BATCH_CONF):
            return WordLookup.of(texts, self.lexicon, self.class_sizes[1:].sum())

    def _scores(self, lookup: WordLookup) -> DataFrame:
        spark = lookup.coded.sparkSession
        n_train_tokens = int(self.class_bigrams.sum())
        log_total = math.log10(
            n_train_tokens + self.smoothing * (self.class_sizes.sum() + 1)
        )
        with shuffle_cleanup_scope(spark), default_settings(spark, UNSPLIT_BATCH_CONF):
            packed_expr = f"shiftleft(n, {CLASS_BITS}) + coalesce(class, 0) AS value"
            lookup_table = self.word_counts.selectExpr("word", packed_expr)
            scores = self._sums(lookup.answered(lookup_table)).select(
                "doc_id",
                "n_tokens",
                "n_known",
                lit(n_train_tokens).cast("long").alias("train_tokens"),
                (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
                expr("log_counts + log_steps AS score"),
            )
            perplexity = expr("pow(10, -score / n_tokens)")
            return materialize(scores.withColumn("perplexity", perplexity))
