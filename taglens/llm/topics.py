"""Assign topics to unlabelled documents with spherical k-means (Dhillon and Modha, 2001).

A text's *sketch* is a low-dimensional vector built by signed feature hashing of its distinct terms
(Weinberger et al., 2009). Sketches are mean-centred per language so that clusters do not form
around common words or the language itself. Each iteration assigns all documents to their nearest
centroid and sums the sketches per cluster. The implementation uses column expressions and integer
aggregates, so no text is shuffled and results do not depend on partitioning.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from taglens.llm.corpus import with_computed_columns
from taglens.sources.scratch import materialize, release

N_DIMENSIONS = 64
# A term is five or more consecutive letters. Shorter words are mostly stop words.
TERM_PATTERN = r"[\p{L}\p{M}]{5,}"
# Sketches and centroids are scaled to this L2 norm and rounded to integers.
SKETCH_NORM = 1_000
# Number of documents sampled per topic as candidates for the initial centroids.
CANDIDATES_PER_TOPIC = 32

Vector = list[int]


def _with_normalized_sketch(df: DataFrame, vector: Column) -> DataFrame:
    """Set `sketch` to `vector` scaled to `SKETCH_NORM`, or to null for a zero vector."""
    df = with_computed_columns(df, vector=vector)
    df = with_computed_columns(
        df, norm=expr("sqrt(aggregate(vector, 0D, (s, x) -> s + 1D * x * x))")
    )
    scaled = expr(
        f"if(norm > 0, transform(vector, x -> int(rint(x / norm * {SKETCH_NORM}))), NULL)"
    )
    return df.withColumn("sketch", scaled).drop("vector", "norm")


def _compute_sketches(texts: DataFrame) -> DataFrame:
    """Replace `text` with its feature-hashed `sketch`.

    Each term hashes to an odd number that encodes its dimension and sign. These are sorted together
    with even-numbered sentinels, so the gap between consecutive sentinels gives a slot's term count.
    """
    terms = regexp_extract_all(lower("text"), lit(TERM_PATTERN), 0)
    hashes = array_distinct(transform(terms, lambda term: xxhash64(term)))
    slots = transform(hashes, lambda h: h.bitwiseAND(4 * N_DIMENSIONS - 1).bitwiseOR(1))
    sorted_slots = sort_array(
        concat(slots, expr(f"sequence(0L, {4 * N_DIMENSIONS}, 2)"))
    )
    boundaries = transform(
        sorted_slots, lambda slot, i: when(slot.bitwiseAND(1) == 0, i)
    )
    df = with_computed_columns(texts, fences=array_compact(boundaries)).drop("text")
    signed_counts = expr(f"""transform(sequence(0, {2 * N_DIMENSIONS - 2}, 2),
            at -> 2 * fences[at + 1] - fences[at] - fences[at + 2])""")
    return _with_normalized_sketch(df, signed_counts).drop("fences")


def _sums(df: DataFrame, key: Column) -> DataFrame:
    """Sum sketches by key and dimension, returning (key, dimension, total, n)."""
    entries = with_computed_columns(df.select("lang", "sketch"), key=key).selectExpr(
        "key", "posexplode(sketch) AS (dimension, value)"
    )
    aggregates = F.sum("value").alias("total"), count("*").alias("n")
    return entries.groupBy("key", "dimension").agg(*aggregates)


def _compute_centred_sketches(texts: DataFrame) -> DataFrame:
    """Compute sketches, subtract the per-language mean, renormalize and materialize the result."""
    sketches = materialize(_compute_sketches(texts))
    mean = expr(
        "sort_array(collect_list(struct(dimension, total DIV n AS mean))).mean AS mean"
    )
    means = materialize(_sums(sketches, col("lang")).groupBy("key").agg(mean))
    df = sketches.join(means, col("lang").eqNullSafe(col("key")), "left")
    df = _with_normalized_sketch(df, zip_with("sketch", "mean", lambda x, avg: x - avg))
    centred = materialize(df.select(sketches.columns))
    release(sketches, means)
    return centred


def _init_centroids(df: DataFrame, n_topics: int, seed: int) -> list[Vector]:
    """Choose initial centroids by farthest-first traversal of a sample drawn by `doc_id` hash."""
    randomized = df.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").select("sketch")
    candidates = [
        row.sketch for row in randomized.take(CANDIDATES_PER_TOPIC * n_topics)
    ]
    centroids: list[Vector] = []

    def max_similarity(sketch: Vector) -> int:
        return max(
            (math.sumprod(sketch, centroid) for centroid in centroids), default=0
        )

    while candidates and len(centroids) < n_topics:
        centroids.append(min(candidates, key=max_similarity))
        candidates = [sketch for sketch in candidates if sketch != centroids[-1]]
    return centroids


def _nearest_centroid(centroids: Sequence[Vector]) -> Column:
    """Return the index of the centroid most similar to `sketch`. Ties go to the lowest index."""
    return expr(f"""if(sketch IS NULL, NULL, array_min(transform(
            from_json('{json.dumps(centroids)}', 'array<array<int>>'),
            (centre, topic) -> named_struct(
                'distance',
                aggregate(zip_with(sketch, centre, (x, y) -> x * y), 0, (s, x) -> s - x),
                'topic', topic))).topic)""")


def _update_centroids(
    df: DataFrame, centroids: Sequence[Vector]
) -> tuple[list[Vector], float]:
    """Return the updated centroids in descending weight order, and the total weight.

    A cluster's weight is the L2 norm of the sum of its sketches.
    """
    totals: dict[int, Vector] = defaultdict(list)
    for row in sorted(_sums(df, _nearest_centroid(centroids)).collect()):
        totals[row.key].append(row.total)
    by_weight = sorted((math.hypot(*total) or 1.0, total) for total in totals.values())[
        ::-1
    ]
    updated = [
        [round(x * SKETCH_NORM / weight) for x in total] for weight, total in by_weight
    ]
    return updated, sum(weight for weight, _ in by_weight)


def with_topics(
    texts: DataFrame,
    n_topics: int = 8,
    max_iter: int = 5,
    min_gain: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Replace `text` in (doc_id, text, lang, carried) rows with a `topic` in [0, `n_topics`).

    Runs up to `max_iter` iterations over all documents, stopping early once the relative
    improvement in cohesion is at most `min_gain`. Texts with no terms, or whose sketch equals their
    language's mean, are assigned to topic 0, which has the largest weight.
    """
    df = _compute_centred_sketches(texts.select("doc_id", "text", "lang", "carried"))
    valid_sketches = df.filter("sketch IS NOT NULL")
    centroids = _init_centroids(valid_sketches, n_topics, seed)
    cohesion = 0.0
    for _ in range(max_iter):
        prev_cohesion = cohesion
        centroids, cohesion = _update_centroids(valid_sketches, centroids)
        if cohesion <= prev_cohesion * (1 + min_gain):
            break
    topic = coalesce(_nearest_centroid(centroids), lit(0))
    return df.select("doc_id", "lang", "carried", topic.alias("topic"))
