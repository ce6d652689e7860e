"""Select documents similar to a target set using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one on the target documents
and one on the whole corpus. A document's importance weight is its likelihood ratio under the two
models. Adding Gumbel noise to the log weights and taking the top `k` samples `k` documents without
replacement in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, log

from taglens.functions.draws import HASH_RANGE, splitmix64, ticket
from taglens.llm.arrays import (
    get_string_buffers,
    is_run_start,
    segment_ids,
    text_batches,
    to_binary_array,
)
from taglens.llm.corpus import document_texts
from taglens.llm.words import Words
from taglens.operators.buckets import assign_buckets
from taglens.operators.ranking import number_rows
from taglens.sources.scratch import materialize_with_metrics

# Category of each byte value: 0 for whitespace, 1 for alphanumeric or non-ASCII, 2 otherwise.
BYTE_CATEGORIES = np.array(
    [
        0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)


def _tokenize(texts: pa.Array) -> Words:
    """Lowercase texts and split them into alphanumeric and punctuation tokens."""
    data, offsets = get_string_buffers(pc.ascii_lower(texts))
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    categories = BYTE_CATEGORIES[data]
    is_boundary = np.append(is_run_start(categories), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = categories[boundaries[:-1]] > 0
    lengths = np.diff(boundaries[:-1][is_token].searchsorted(offsets))
    return Words.of(to_binary_array(data, boundaries).filter(is_token), lengths)


def hashed_ngrams(texts: pa.Array, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed feature index of every unigram and bigram."""
    tokens = _tokenize(texts)
    text_indices = segment_ids(tokens.lengths)
    unigrams = tokens.hashes()
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigrams = (splitmix64(unigrams[:-1]) + unigrams[1:])[is_same_text]
    features = assign_buckets(np.concatenate([unigrams, bigrams]), n_features)
    return np.concatenate([text_indices, text_indices[1:][is_same_text]]), features


def _sample_target_ids(target_ids: DataFrame, max_docs: int, seed: int) -> DataFrame:
    """Return the distinct target ids, downsampled by hash to about `max_docs` if there are more."""
    ids = target_ids.select(col("doc_id").cast("long")).dropna().distinct()
    sample_hash = ticket("doc_id", lit("target"), seed=seed)
    sampled_ids = ids.filter(sample_hash < HASH_RANGE * max_docs // max(ids.count(), 1))
    return sampled_ids.orderBy(sample_hash, "doc_id").limit(max_docs)


def _compute_log_ratios(
    texts: DataFrame, targets: DataFrame, n_features: int, prior: float
) -> np.ndarray:
    """Compute log(target probability / corpus probability) for each feature."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_raw, n_target = np.zeros((2, n_features), np.int64)
        for batch in text_batches(batches):
            text_indices, features = hashed_ngrams(batch["text"], n_features)
            in_target = np.asarray(batch["is_target"].is_valid())[text_indices]
            n_raw += np.bincount(features, minlength=n_features)
            n_target += np.bincount(features[in_target], minlength=n_features)
        seen = np.flatnonzero(n_raw)
        yield pa.record_batch(
            {"feature": seen, "n_raw": n_raw[seen], "n_target": n_target[seen]}
        )

    flagged_texts = texts.join(
        broadcast(targets.withColumn("is_target", lit(True))), "doc_id", "left"
    )
    counts = flagged_texts.mapInArrow(
        count_features, "feature long, n_raw long, n_target long"
    )
    feature, *sums = (
        counts.groupBy("feature").sum("n_raw", "n_target").toArrow().columns
    )
    totals = np.zeros((2, n_features))
    totals[:, feature.to_numpy()] = [column.to_numpy() for column in sums]
    corpus_probs = (totals[0] + 1) / (totals[0] + 1).sum()
    target_counts = totals[1] + prior * n_features * corpus_probs
    return np.log(target_counts / target_counts.sum() / corpus_probs)


def importance_weights(
    docs: DataFrame,
    target_ids: DataFrame,
    n_features: int = 10_000,
    prior: float = 10.0,
    max_target_docs: int = 100_000,
    seed: int = 42,
) -> DataFrame:
    """Return (doc_id, n_ngrams, log_weight) with each text's target-to-corpus log-likelihood ratio.

    The target model is fitted on the documents in `target_ids`, sampled down to at most
    `max_target_docs`. It is smoothed towards the corpus model, which is fitted on all documents,
    using `prior` pseudocounts per feature. All log weights are therefore 0 if there are no target
    documents. Null or empty texts also get 0. Null and unknown target ids are ignored, and
    documents are deduplicated by id.
    """
    texts = document_texts(docs)
    targets = _sample_target_ids(target_ids, max_target_docs, seed)
    log_ratios = _compute_log_ratios(texts, targets, n_features, prior)
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            text_indices, features = hashed_ngrams(batch["text"], n_features)
            columns = {
                "doc_id": batch["doc_id"],
                "n_ngrams": np.bincount(text_indices, minlength=len(batch)),
                "log_weight": np.bincount(
                    text_indices, log_ratios_bc.value[features], len(batch)
                ).astype(float),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        compute_weights, "doc_id long, n_ngrams long, log_weight double"
    )


def gumbel_top_k(weights: DataFrame, share: float, seed: int = 42) -> DataFrame:
    """Sample a fraction `share` of the `importance_weights` rows by weight, without replacement.

    Adds a Gumbel-perturbed `key`, a 1-based `rank` and a `kept` flag. The noise is derived from a
    hash of the id, and ties are broken by id. Ranking is range-partitioned, so it scales to any `k`.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    uniform = (ticket("doc_id", lit("gumbel"), seed=seed) + 0.5) / HASH_RANGE
    perturbed = weights.withColumn("key", col("log_weight") - log(-log(uniform)))
    perturbed, n_rows = materialize_with_metrics(perturbed, "count(*)")
    return number_rows(perturbed, [], [desc("key"), "doc_id"]).select(
        *perturbed.columns,
        expr("position + 1 AS rank"),
        (col("position") < round(share * n_rows)).alias("kept"),
    )
