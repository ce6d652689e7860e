"""Resample a corpus to target shares of several attributes using iterative proportional fitting.

Token counts are aggregated into one cell per combination of attribute values. The cells' sampling
rates are then raked (Deming and Stephan, 1940): scaled to each attribute's targets in turn until
they converge. Each marginal total is compared with its target, and misses are reported. Everything
runs as aggregations and joins, regardless of the number of sources.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
)

from taglens.functions.draws import HASH_RANGE, ticket
from taglens.llm.corpus import WORD_PATTERN, document_texts, deduplicate_by_key
from taglens.llm.topics import with_topics
from taglens.sources.scratch import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)

# Estimated UTF-8 bytes per token, used when no token counts are available.
BYTES_PER_TOKEN = 4

# A value misses its target if its relative error exceeds this threshold.
MISS_TOLERANCE = 0.01
MAX_MISSES_PER_WARNING = 10


@dataclass(frozen=True)
class PowerScaled:
    """Target shares proportional to a power of the current shares: 1 is unchanged, 0 is uniform."""

    exponent: float


Target = PowerScaled | Mapping[object, float]


def get_mixing_attributes(
    docs: DataFrame,
    topics: DataFrame | None = None,
    token_counts: DataFrame | None = None,
    n_topics: int = 8,
) -> DataFrame:
    """Return the mixing attributes (doc_id, source, lang, topic, n_tokens) of each document.

    `topics` has (doc_id, topic) and `token_counts` has (doc_id, n_tokens), as in token files. Each
    defaults to the corresponding column of `docs`. Unmatched documents and non-numeric counts get
    null. If neither the argument nor the column is available, `n_topics` topics are inferred from
    the texts, and token counts are estimated from byte length, with 0 for a null or blank text.
    Rows with the same id are treated as one document.
    """
    if topics is None and "topic" in docs.columns:
        topics = docs
    if token_counts is None and "n_tokens" in docs.columns:
        token_counts = docs
    n_bytes = when(col("text").rlike(WORD_PATTERN), octet_length("text")).otherwise(0)
    carried = struct(
        "carried.source", ceil(n_bytes / BYTES_PER_TOKEN).alias("n_tokens")
    )
    df = document_texts(docs, ["source", "lang"]).select(
        "doc_id", "text", "carried.lang", carried.alias("carried")
    )
    if topics is None:
        df = with_topics(df, n_topics)
    else:
        df = df.join(deduplicate_by_key(topics, "doc_id", "topic"), "doc_id", "left")
    df = df.select("doc_id", "carried.source", "lang", "topic", "carried.n_tokens")
    if token_counts is None:
        return df
    counts = deduplicate_by_key(
        token_counts, "doc_id", col("n_tokens").try_cast("long")
    )
    return df.drop("n_tokens").join(counts, "doc_id", "left")


def _compute_target_tokens(
    cells: DataFrame, attribute: str, target: Target, budget: float
) -> DataFrame:
    """Return (value, wanted) for one attribute, redistributing the shares of absent values."""
    marginals = cells.groupBy(col("cell")[attribute].alias("value")).agg(
        F.sum("n_tokens").alias("n")
    )
    if isinstance(target, PowerScaled):
        weight = F.pow("n", lit(target.exponent))
    elif min(target.values(), default=0) < 0:
        raise ValueError(f"the target weights of {attribute} must not be negative")
    else:
        weight_cases = (
            when(col("value").eqNullSafe(key), float(target[key])) for key in target
        )
        weight = coalesce(*weight_cases, lit(0.0))
    weights, total = materialize_with_metrics(
        marginals.select("value", weight.alias("weight")), "sum(weight)"
    )
    return weights.select(
        "value", (col("weight") * (budget / (total or 1))).alias("wanted")
    )


def _scale_rates(
    cells: DataFrame, attribute: str, target_tokens: DataFrame, max_epochs: float
) -> DataFrame:
    """Scale the sampling rates so that one attribute's marginal totals match their targets."""
    value = col("cell")[attribute]
    expected_tokens = cells.select(
        value.alias("value"), expr("rate * n_tokens AS drawn")
    )
    factors = (
        expected_tokens.unionByName(target_tokens, allowMissingColumns=True)
        .groupBy("value")
        .agg(expr("coalesce(try_divide(sum(wanted), sum(drawn)), 0) AS factor"))
    )
    scaled = cells.join(factors, value.eqNullSafe(col("value")))
    rate = least(expr("rate * factor"), lit(float(max_epochs)))
    return scaled.withColumn("rate", rate).select(cells.columns)


def _build_share_report(
    cells: DataFrame, target_tokens: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the `share_report` rows from cells and their sampling rates."""

    def compare_to_target(attribute: str) -> DataFrame:
        expected_tokens = cells.select(
            col("cell")[attribute].alias("value"), expr("rate * n_tokens AS drawn")
        )
        return (
            expected_tokens.unionByName(
                target_tokens[attribute], allowMissingColumns=True
            )
            .groupBy("value")
            .agg(F.sum("wanted").alias("wanted"), F.sum("drawn").alias("drawn"))
            .withColumns(
                {"attribute": lit(attribute), "value": col("value").cast("string")}
            )
        )

    marginals = reduce(DataFrame.unionByName, map(compare_to_target, target_tokens))
    sums = F.sum("wanted").alias("all_wanted"), F.sum("drawn").alias("all_drawn")
    return marginals.join(
        broadcast(marginals.groupBy("attribute").agg(*sums)), "attribute"
    ).selectExpr(
        "attribute",
        "value",
        "wanted AS wanted_tokens",
        "drawn AS achieved_tokens",
        "coalesce(try_divide(wanted, all_wanted), 0) AS wanted_share",
        "coalesce(try_divide(drawn, all_drawn), 0) AS achieved_share",
        f"abs(drawn - wanted) > {MISS_TOLERANCE} * wanted AS missed",
    )


def _warn_on_missed_targets(report: DataFrame) -> None:
    missed, n_missed = materialize_with_metrics(report.filter("missed"), "count(*)")
    if n_missed:
        abs_error = expr("abs(achieved_tokens - wanted_tokens)")
        largest_misses = missed.orderBy(abs_error.desc(), "attribute", "value").take(
            MAX_MISSES_PER_WARNING
        )
        messages = (
            f"{row.attribute}={row.value} gets {row.achieved_tokens:.0f} of {row.wanted_tokens:.0f}"
            f" tokens, a share of {row.achieved_share:.3g} instead of {row.wanted_share:.3g}"
            for row in largest_misses
        )
        log.warning(
            "The mix misses %d of its targets: %s. `share_report` lists all. Unless the targets "
            "conflict, lower `token_share` or raise `max_epochs`.",
            n_missed,
            "; ".join(messages),
        )
    release(missed)


def _rake_sampling_rates(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    max_epochs: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Add each cell's document sampling `rate` to the (cell, n_tokens) rows."""
    cells, n_tokens = materialize_with_metrics(
        cells.withColumn("rate", lit(float(token_share))), "sum(n_tokens)"
    )
    budget = token_share * n_tokens
    target_tokens = {
        name: _compute_target_tokens(cells, name, targets[name], budget)
        for name in targets
    }
    for _ in range(max_iterations):
        updated = cells.withColumn("earlier_rate", col("rate"))
        for name in targets:
            updated = _scale_rates(updated, name, target_tokens[name], max_epochs)
        updated, token_delta = materialize_with_metrics(
            updated, "sum(abs(rate - earlier_rate) * n_tokens)"
        )
        release(cells)
        cells = updated
        if token_delta <= tolerance * budget:
            break
    else:
        log.warning(
            "Raking had not settled after %d sweeps; the targets may conflict.",
            max_iterations,
        )
    if target_tokens:
        _warn_on_missed_targets(_build_share_report(cells, target_tokens))
    return cells


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    max_epochs: float = 1.0,
    tolerance: float = 0.002,
    max_iterations: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Sample `token_share` of all tokens so that each column in `targets` has its target shares.

    `docs` has `doc_id`, `n_tokens` and those columns. A target is either `PowerScaled` or a weight
    per value, where unlisted values get weight 0. No document is sampled more than `max_epochs`
    times, so a value with too few tokens falls short of its target. Raking stops once an iteration
    changes at most `tolerance` of the token budget; if targets conflict, the last takes precedence.
    If any value misses its target by over 1%, a warning lists achieved and target shares; see
    `share_report`.

    Returns one row per document: its input columns, `rate` (the expected number of copies, which
    is the inclusion probability if at most 1), `n_copies` (sampled by hashing its id) and `kept`.
    Null is treated as a regular attribute value. A document with null or non-positive `n_tokens`
    has rate 0. Documents with identical attributes share a rate but are sampled independently.
    Rows with the same id are treated as one document.
    """
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    materialized = materialize(
        docs.select("doc_id", struct(*targets).alias("cell"), n_tokens)
    )
    unique_docs = deduplicate_by_key(materialized, "doc_id", "cell", "n_tokens")
    cells = (
        unique_docs.filter("n_tokens > 0")
        .groupBy("cell")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    cells = _rake_sampling_rates(
        cells, targets, token_share, max_epochs, tolerance, max_iterations
    )
    # Round so that floating-point summation order does not affect the sample.
    rate = expr("if(n_tokens > 0, round(rate, 9), 0)")
    n_copies = floor(rate + ticket("doc_id", seed=seed) / HASH_RANGE)
    return unique_docs.join(cells.select("cell", "rate"), "cell", "left").select(
        "doc_id",
        "cell.*",
        "n_tokens",
        rate.alias("rate"),
        n_copies.alias("n_copies"),
        (n_copies > 0).alias("kept"),
    )


def share_report(
    mixed: DataFrame, targets: Mapping[str, Target], token_share: float = 0.5
) -> DataFrame:
    """Compare a `mix_to_targets` result with the `targets` and `token_share` used to produce it.

    Returns one row per `attribute` and `value` (cast to string) that has tokens: `wanted_tokens`,
    `achieved_tokens` (expected from the sampling rates), their fractions of the respective totals
    as `wanted_share` and `achieved_share`, and `missed` (the token count is over 1% off target).
    """
    grouped = mixed.filter("n_tokens > 0").groupBy(
        struct(*targets).alias("cell"), "rate"
    )
    cells, n_tokens = materialize_with_metrics(
        grouped.agg(F.sum("n_tokens").alias("n_tokens")), "sum(n_tokens)"
    )
    budget = token_share * n_tokens
    target_tokens = {
        name: _compute_target_tokens(cells, name, targets[name], budget)
        for name in targets
    }
    return _build_share_report(cells, target_tokens)
