"""Jobs that build a table on the first run and update it incrementally on later runs."""

from pyspark.sql import DataFrame, SparkSession

from taglens.defaults import BYTES_PER_BATCH, TOP_K, VOCAB_SIZE
from taglens.functions.text import decode_utf8
from taglens.incremental.backlog import ClassificationBacklog
from taglens.incremental.file_table import FileTable
from taglens.incremental.predictions import PredictionTable
from taglens.incremental.tag_counts import TagCounts
from taglens.models.byte_model import ByteModel
from taglens.operators.uploads import keyed_images
from taglens.plans.study import CLASS_TOTALS, Study
from taglens.sources.file_sets import PackedFiles
from taglens.sources.folders import list_files
from taglens.sources.manifest import changes_since, with_content_md5
from taglens.sources.store import Store
from taglens.sources.tables import read_table


def ingest_files(
    spark: SparkSession, root: str, out_dir: str | None = None, pattern: str = "**"
) -> DataFrame:
    """Ingest a directory tree of small files into one table and return the file metadata.

    Returns one row per file, including empty and unrecognised files, with its `path` relative to
    `root`, `kind`, `item_id`, size and MD5. Reruns on the same `out_dir` read only new and
    modified files.
    """
    table = FileTable(Store(spark, out_dir))
    table.load_tree(root, pattern)
    return table.read().select("path", "kind", "item_id", "n_bytes", "content_md5")


def compact_file_table(spark: SparkSession, root: str) -> DataFrame:
    """Compact the file table at `root` and list the files referenced only by earlier versions.

    Returns one row per obsolete file with its `path` relative to `root`, modification time and
    size. No files are deleted.
    """
    versions = FileTable(Store(spark, root)).versions
    versions.compact()
    obsolete = versions.obsolete_files()
    return obsolete.selectExpr("'files/' || path AS path", "modified_at", "n_bytes")


def write_manifest(
    spark: SparkSession, root: str, out_dir: str | None = None, pattern: str = "**"
) -> DataFrame:
    """Write a directory tree's manifest as the baseline for `detect_file_changes`.

    Returns one row per file, including empty and unrecognised files, with its `path` relative to
    `root`, modification time, size and MD5.
    """
    store = Store(spark, out_dir)
    store.claim({"pattern": pattern})
    return store.write(
        "manifest", with_content_md5(list_files(spark, root, pattern), root)
    )


def detect_file_changes(
    spark: SparkSession,
    root: str,
    manifest_dir: str,
    out_dir: str | None = None,
    trust_stamps: bool = False,
) -> DataFrame:
    """Detect and save the changes to a directory tree, or a copy of it, since `write_manifest`.

    Returns one row per `path` that was 'added', 'removed' or 'rewritten' with different content,
    with its `old_md5` and `new_md5`. A move counts as a removal and an addition. With
    `trust_stamps`, files with the same size and modification time are assumed unchanged and are
    not read.
    """
    manifest_store = Store(spark, manifest_dir)
    pattern = manifest_store.settings()["pattern"]
    changes = changes_since(
        manifest_store.read("manifest"), root, pattern, trust_stamps
    )
    return Store(spark, out_dir).write("file_changes", changes)


def merge_file_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes from the change log into the file table.

    Returns one row per remaining path with the modification time, size and MD5 of its latest
    version and the `change_id` that wrote it, if any. Invalid changes are quarantined.
    """
    images = read_table(spark, data_dir, "image_files")
    table = FileTable(Store(spark, out_dir))
    table.load_once(images.unionByName(read_table(spark, data_dir, "tag_files")))
    table.merge(read_table(spark, data_dir, "file_changes"))
    return table.read().select(
        "path", "modified_at", "n_bytes", "content_md5", "change_id"
    )


def study_file_tree(
    spark: SparkSession, data_dir: str, root: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Ingest the files under `root`, merge the change log, and run the study on the file table.

    The change log, model and label files are read from `data_dir`. The file table and study outputs
    are written to `file_table` and `study` under `out_dir`. Returns one row per predicted class
    with the `CLASS_TOTALS`. Once the study has started, reruns leave the file table unchanged.
    """
    store = Store(spark, out_dir)
    if not store.child("study").is_claimed():
        table = FileTable(store.child("file_table"))
        table.load_tree(root)
        table.merge(read_table(spark, data_dir, "file_changes"))
    options["file_table"] = store.path("file_table")
    return (
        Study(spark, data_dir, store.path("study"), **options)
        .by_class()
        .select(*CLASS_TOTALS)
    )


def refresh_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocab_size: int = VOCAB_SIZE,
) -> DataFrame:
    """Update tag counts from changed tag files, and map new tag ids to those of the initial load.

    Returns one row per tag in the new vocabulary with its current `tag_id` and `n`, `old_tag_id`
    (null if it had none) and `old_n`.
    """
    counts = TagCounts(Store(spark, out_dir), vocab_size)
    counts.load_once(read_table(spark, data_dir, "tag_files"))
    counts.merge(read_table(spark, data_dir, "file_changes"))
    return counts.renumbering().withColumn("tag", decode_utf8("tag"))


def refresh_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Update the stored predictions from changed images, scoring only new content.

    Returns one row per valid image and `rank`. `rescored` is true if the image is new or its
    content differs from the initial load.
    """
    model = ByteModel.from_table(read_table(spark, data_dir, "model_weights"))
    table = PredictionTable(Store(spark, out_dir), model, k)
    table.load_once(read_table(spark, data_dir, "image_files"))
    table.merge(read_table(spark, data_dir, "file_changes"))
    return table.read()


def resume_classification(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_K,
    bytes_per_batch: int = BYTES_PER_BATCH,
    min_batches: int = 3,
    batches_per_iteration: int = 2,
) -> DataFrame:
    """Classify all images in checkpointed batches and write the predictions to a table.

    Each iteration resumes from persisted state alone and processes a few batches, so the job can
    be killed at any point and rerun on the same `out_dir`. At most one batch of work is lost:
    `bytes_per_batch` of images, or less if the batch size is reduced to reach `min_batches`.
    """
    model = ByteModel.from_table(read_table(spark, data_dir, "model_weights"))
    files = PackedFiles.of(read_table(spark, data_dir, "image_files"))
    images = keyed_images(files.listing())
    store = Store(spark, out_dir)
    (n_bytes,) = images.selectExpr("coalesce(sum(n_bytes), 0)").first()
    bytes_per_batch = min(bytes_per_batch, n_bytes // min_batches + 1)
    while True:
        backlog = ClassificationBacklog(store, model, k)
        n_remaining = backlog.work_off(
            files, images, bytes_per_batch, batches_per_iteration
        )
        backlog.quarantine_broken()
        if not n_remaining:
            return backlog.predictions()
