"""Streaming jobs that monitor predictions and model quality."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    percentile_approx,
)

from taglens.defaults import MIN_CONFIDENT_SCORE, MIN_ENTRIES, MIN_SUPPORT, VOCAB_SIZE
from taglens.functions import metrics
from taglens.functions.dates import utc_day, utc_month
from taglens.operators.archive import load_or_build_vocabulary, filter_by_score
from taglens.operators.evaluation import confusion_counts
from taglens.operators.ranking import cluster_by
from taglens.operators.vocabulary import with_tag_ids, with_tags
from taglens.sources.scratch import materialize, materialize_with_metrics, release
from taglens.sources.store import Store
from taglens.sources.versioned import VersionedTable, make_aggregate_merge
from taglens.streaming.feed import (
    AVAILABLE_NOW,
    StreamHandle,
    Trigger,
    start_foreach_batch,
    start_incremental_aggregation,
)

# Each batch is broadcast in photo ID ranges of about this many predictions, at 24 bytes per row.
PREDICTIONS_PER_RANGE = 1_000_000


def _build_photo_range_filters(
    batch: DataFrame, n_rows: int, min_id: int, max_id: int
) -> Iterator[Column]:
    """Yield filters that split a batch into photo ID ranges with roughly equal row counts."""
    n_ranges = math.ceil(n_rows / PREDICTIONS_PER_RANGE)
    boundaries = []
    if n_ranges > 1:
        quantiles = [i / n_ranges for i in range(1, n_ranges)]
        (boundaries,) = batch.agg(
            percentile_approx("photo_id", quantiles, 100 * n_ranges)
        ).first()
    for start, stop in pairwise(sorted({min_id, *boundaries, max_id + 1})):
        yield col("photo_id").between(start, stop - 1)


def _deduplicate_predictions(scores: DataFrame) -> DataFrame:
    """Deduplicate predictions by photo and class, within and across micro-batches."""
    return scores.dropDuplicates(["photo_id", "class_id"])


def stream_class_support(
    scores: DataFrame,
    out_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    min_support: int = MIN_SUPPORT,
) -> StreamHandle:
    """Count predictions by class and UTC day, flagging when a class has enough to train on."""
    store = Store(scores.sparkSession, out_dir)
    daily_counts = VersionedTable(
        store.child("daily_counts"),
        "class_id bigint, day date, n bigint, total double",
        make_aggregate_merge(["class_id", "day"], {"n": F.sum, "total": F.sum}),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("class_id", utc_day("scored_at").alias("day")).agg(
            count("*").alias("n"), F.sum("score").alias("total")
        )

    def read_result() -> DataFrame:
        return (
            daily_counts.read()
            .selectExpr(
                "class_id",
                "day",
                "n",
                "total / n AS mean_score",
                "sum(n) OVER (PARTITION BY class_id ORDER BY day) AS n_so_far",
            )
            .withColumn("is_frequent", col("n_so_far") > min_support)
        )

    deduplicated = _deduplicate_predictions(
        scores.filter("score IS NOT NULL AND scored_at IS NOT NULL")
    )
    return StreamHandle(
        start_incremental_aggregation(
            deduplicated, aggregate_batch, daily_counts, store, trigger
        ),
        read_result,
    )


def stream_tags_by_class(
    scores: DataFrame,
    tags: DataFrame,
    out_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    vocab_size: int = VOCAB_SIZE,
    min_score: float = MIN_CONFIDENT_SCORE,
    min_entries: int = MIN_ENTRIES,
) -> StreamHandle:
    """Count the vocabulary tags of each confidently predicted class, as predictions arrive.

    `tags` is a static table. It is encoded once, so tag IDs are stable across restarts. It is
    stored sorted by photo ID and never reshuffled: each batch is broadcast-joined to the matching
    photo ID ranges.
    """
    store = Store(scores.sparkSession, out_dir)
    store.claim({"vocab_size": vocab_size, "min_score": min_score})
    vocabulary = store.resume(
        "vocabulary", lambda: load_or_build_vocabulary(tags, vocab_size)
    )

    def build_photo_tag_counts() -> DataFrame:
        # Aggregating by tag caps even a heavily tagged photo's row count at the vocabulary size.
        by_photo_and_tag = with_tag_ids(tags, vocabulary).groupBy("photo_id", "tag_id")
        return cluster_by(
            by_photo_and_tag.agg(count_distinct("pos").alias("n")), "photo_id"
        )

    photo_tag_counts = store.resume("tag_uses", build_photo_tag_counts)
    pair_counts = VersionedTable(
        store.child("pair_counts"),
        "class_id bigint, tag_id int, n_pairs bigint, total double",
        make_aggregate_merge(
            ["class_id", "tag_id"], {"n_pairs": F.sum, "total": F.sum}
        ),
    )

    def aggregate_range(batch: DataFrame, range_filter: Column) -> DataFrame:
        joined = photo_tag_counts.filter(range_filter).join(
            broadcast(batch.filter(range_filter)), "photo_id"
        )
        agg_exprs = F.sum("n").alias("n_pairs"), expr("sum(n * score) AS total")
        return materialize(joined.groupBy("class_id", "tag_id").agg(*agg_exprs))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch, *batch_stats = materialize_with_metrics(
            batch, "count(*)", "min(photo_id)", "max(photo_id)"
        )
        partial_aggs = [
            aggregate_range(batch, range_filter)
            for range_filter in _build_photo_range_filters(batch, *batch_stats)
        ]
        pair_counts.update(reduce(pair_counts.merge, partial_aggs), batch_id)
        release(batch, *partial_aggs)

    def read_result() -> DataFrame:
        return (
            with_tags(pair_counts.read(), vocabulary)
            .selectExpr(
                "class_id",
                "tag_id",
                "tag",
                "n_pairs",
                "total / n_pairs AS mean_score",
                "sum(n_pairs) OVER (PARTITION BY class_id) AS n_class_pairs",
            )
            .filter(col("n_class_pairs") > min_entries)
        )

    deduplicated = _deduplicate_predictions(
        filter_by_score(scores, min_score).drop("scored_at")
    )
    return StreamHandle(
        start_foreach_batch(
            deduplicated, store, trigger, pair_counts.has_version, write_batch
        ),
        read_result,
    )


def stream_model_quality(
    scored_labels: DataFrame, out_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamHandle:
    """Maintain each model's confusion matrix by UTC month. The result includes ROC AUC."""
    store = Store(scored_labels.sparkSession, out_dir)
    monthly_counts = VersionedTable(
        store.child("monthly_counts"),
        "class_id bigint, month date, tp bigint, fp bigint, fn bigint, tn bigint",
        make_aggregate_merge(
            ["class_id", "month"], dict.fromkeys(metrics.OUTCOMES, F.sum)
        ),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return confusion_counts(
            batch, "class_id", utc_month("tested_at").alias("month")
        )

    query = start_incremental_aggregation(
        scored_labels.filter("tested_at IS NOT NULL"),
        aggregate_batch,
        monthly_counts,
        store,
        trigger,
    )
    return StreamHandle(
        query,
        lambda: monthly_counts.read().withColumn(
            "area_under_roc", metrics.area_under_roc()
        ),
    )
