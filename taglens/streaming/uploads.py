"""Streaming jobs for raw file uploads and file change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, md5, size

from taglens.defaults import TOP_K, VOCAB_SIZE
from taglens.functions.text import decode_latin1, raw_bytes, decode_utf8, split_lines
from taglens.operators.changes import invalid_changes, valid_changes
from taglens.operators.class_names import with_class_names
from taglens.operators.classification import (
    Classifier,
    broken_images,
    classify,
    explode_predictions,
)
from taglens.operators.uploads import keyed_images, keyed_tag_files
from taglens.operators.vocabulary import build_vocabulary
from taglens.sources.keyed_log import KeyedLog
from taglens.sources.part_log import PartLog
from taglens.sources.scratch import broadcast_if_small, cached
from taglens.sources.store import Store
from taglens.sources.versioned import VersionedTable, make_aggregate_merge
from taglens.streaming.feed import (
    AVAILABLE_NOW,
    StreamHandle,
    Trigger,
    start_foreach_batch,
    start_incremental_aggregation,
)

PREDICTION_SCHEMA = (
    "path string, rank int, item_id string, class_id bigint, score double, name string"
)
PAIR_SCHEMA = """image_path string, tag_path string, item_id string, ready_at timestamp,
    lag_seconds bigint, n_tags bigint"""


def stream_vocabulary(
    tag_files: DataFrame,
    out_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    vocab_size: int = VOCAB_SIZE,
) -> StreamHandle:
    """Maintain counts for all tags as tag files arrive. The result is the vocabulary."""
    store = Store(tag_files.sparkSession, out_dir)
    tag_counts = VersionedTable(
        store.child("tag_counts"),
        "tag binary, n bigint, n_files bigint, first_seen timestamp, last_seen timestamp",
        make_aggregate_merge(
            ["tag"],
            {"n": F.sum, "n_files": F.sum, "first_seen": F.min, "last_seen": F.max},
        ),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        # Append each file's distinct lines so one aggregation counts both occurrences and files.
        return (
            keyed_tag_files(batch)
            .select("modified_at", split_lines(decode_latin1("content")).alias("lines"))
            .selectExpr(
                "modified_at",
                "size(lines) AS n_lines",
                "posexplode(concat(lines, array_distinct(lines))) AS (place, line)",
            )
            .groupBy(raw_bytes("line").alias("tag"))
            .agg(
                expr("count_if(place < n_lines) AS n"),
                expr("count_if(place >= n_lines) AS n_files"),
                F.min("modified_at").alias("first_seen"),
                F.max("modified_at").alias("last_seen"),
            )
        )

    def read_result() -> DataFrame:
        return build_vocabulary(tag_counts.read(), vocab_size).withColumn(
            "tag", decode_utf8("tag")
        )

    return StreamHandle(
        start_incremental_aggregation(
            tag_files, aggregate_batch, tag_counts, store, trigger
        ),
        read_result,
    )


def stream_image_predictions(
    image_files: DataFrame,
    classifier: Classifier,
    labels: DataFrame,
    out_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    k: int = TOP_K,
) -> StreamHandle:
    """Append predictions with class names for each incoming image, and quarantine invalid images."""
    store = Store(image_files.sparkSession, out_dir)
    store.claim({"model": classifier.fingerprint(), "k": k})
    predictions = PartLog(store.child("predictions"), PREDICTION_SCHEMA)
    quarantine = PartLog(
        store.child("quarantine"), "path string, item_id string, problem string"
    )
    labels = broadcast_if_small(labels)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(classify(batch, classifier, k)) as classified:
            quarantine.append(broken_images(classified), batch_id)
            batch_predictions = explode_predictions(classified.drop("problem"))
            predictions.append(with_class_names(batch_predictions, labels), batch_id)

    images = keyed_images(image_files).select("path", "item_id", "content")
    return StreamHandle(
        start_foreach_batch(images, store, trigger, predictions.has, write_batch),
        predictions.read,
    )


def _join_images_to_tag_files(images: DataFrame, tag_files: DataFrame) -> DataFrame:
    """Join the image rows of `images` to the tag file rows of `tag_files` on `item_id`."""
    images = images.filter("is_image").selectExpr(
        "item_id", "path AS image_path", "modified_at AS image_at"
    )
    tags = tag_files.filter("NOT is_image").selectExpr(
        "item_id", "path AS tag_path", "modified_at AS tags_at", "n_tags"
    )
    return images.join(tags, "item_id").selectExpr(
        "image_path",
        "tag_path",
        "item_id",
        "greatest(image_at, tags_at) AS ready_at",
        "(unix_micros(tags_at) - unix_micros(image_at)) DIV 1000000 AS lag_seconds",
        "n_tags",
    )


def stream_upload_pairs(
    image_files: DataFrame,
    tag_files: DataFrame,
    out_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamHandle:
    """Append each (image, tag file) pair once both files have arrived.

    Join state is stored in a table with one row per file, excluding its content. Each batch scans
    only the data files whose item ID range contains one of the batch's IDs. This is a regular batch
    join, so Spark can broadcast small batches and split skewed item IDs.
    """
    store = Store(image_files.sparkSession, out_dir)
    metadata_columns = ("path", "item_id", "modified_at")
    n_tags = size(split_lines(decode_latin1("content"))).cast("bigint").alias("n_tags")
    images = keyed_images(image_files).select(
        *metadata_columns, lit(True).alias("is_image")
    )
    tags = keyed_tag_files(tag_files).select(
        *metadata_columns, lit(False).alias("is_image"), n_tags
    )
    files = tags.unionByName(images, allowMissingColumns=True)
    arrivals = KeyedLog(
        store.child("arrivals"), files.schema, "item_id", store.child("ranges")
    )
    pairs = PartLog(store.child("pairs"), PAIR_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrivals.append(batch, batch_id)
        new_files = arrivals.read(batch_id, batch_id)
        prior_files = arrivals.read_for(new_files, last=batch_id - 1)
        pairs.append(
            _join_images_to_tag_files(new_files, new_files.union(prior_files)).union(
                _join_images_to_tag_files(prior_files, new_files)
            ),
            batch_id,
        )

    return StreamHandle(
        start_foreach_batch(files, store, trigger, pairs.has, write_batch), pairs.read
    )


def stream_file_changes(
    changes: DataFrame, out_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamHandle:
    """Maintain the latest state and change count per path, and quarantine invalid changes."""
    store = Store(changes.sparkSession, out_dir)
    file_states = VersionedTable(
        store.child("file_states"),
        """path string, n_changes bigint, latest struct<
            modified_at: timestamp, change_id: bigint, is_deleted: boolean, content_md5: string>""",
        make_aggregate_merge(["path"], {"n_changes": F.sum, "latest": F.max}),
    )
    hashed_changes = changes.withColumn("content", md5("content"))
    quarantine = PartLog(
        store.child("quarantine"),
        hashed_changes.withColumnRenamed("content", "content_md5").schema,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_expr = "max(struct(modified_at, change_id, is_deleted, content AS content_md5)) AS latest"
        with cached(batch):
            invalid_df = invalid_changes(batch).withColumnRenamed(
                "content", "content_md5"
            )
            quarantine.append(invalid_df, batch_id)
            by_path = valid_changes(batch).groupBy("path")
            file_states.update(
                by_path.agg(count("*").alias("n_changes"), expr(latest_expr)), batch_id
            )

    # Only the content hash is shuffled, not the content itself.
    deduplicated = hashed_changes.dropDuplicates(["change_id"])
    query = start_foreach_batch(
        deduplicated, store, trigger, file_states.has_version, write_batch
    )
    state_columns = ("change_id", "modified_at", "is_deleted", "content_md5")
    return StreamHandle(
        query,
        lambda: file_states.read().select(
            "path", *(f"latest.{name}" for name in state_columns), "n_changes"
        ),
    )
