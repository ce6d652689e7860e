"""The study from raw files to models, as a chain of stored outputs."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from taglens import defaults
from taglens.functions.metrics import OUTCOMES
from taglens.functions.text import decode_utf8
from taglens.incremental.backlog import ClassificationBacklog
from taglens.incremental.file_table import FileTable
from taglens.models.byte_model import ByteModel
from taglens.models.forest.settings import ForestSettings
from taglens.models.forest.studies import train_per_class
from taglens.operators import class_names, classification, pairs, uploads
from taglens.operators.archive import filter_by_score
from taglens.operators.features import with_split_key
from taglens.operators.ranking import cluster_by
from taglens.operators.vocabulary import (
    build_vocabulary,
    count_tags,
    read_vocabulary,
    with_tags,
)
from taglens.session import run_concurrently
from taglens.sources.file_sets import FileSet, FolderFiles, PackedFiles
from taglens.sources.manifest import InputTracker
from taglens.sources.scratch import broadcast_if_small, materialize, release
from taglens.sources.store import Store
from taglens.sources.tables import read_label_file

log = logging.getLogger(__name__)

# What a study found for a class: its predictions, and its entries in each of the two groupings.
CLASS_TOTALS = (
    "class_id",
    "name",
    "n_predictions",
    "is_frequent",
    "n_class_entries",
    "n_tag_entries",
)

INDEX_SCHEMA = """image_path string, content binary, tag_path string, item_id string,
    tag_ids array<int>, positions array<int>"""


@dataclass(frozen=True)
class StudyOptions:
    """What a study reads and how it judges. An input left as None comes from its usual table."""

    # The table of the data folder that holds the images.
    image_table: str = "image_files"
    # The folder of a file table that `ingest_files` made, to read images and tag files from it.
    file_table: str | None = None
    # Globs relative to the data folder, to read real files: "*/im*.jpg", "**/tags*.txt".
    image_pattern: str | None = None
    tag_pattern: str | None = None
    # Paths of the model's label files in text form.
    synset_file: str | None = None
    class_map_file: str | None = None
    classifier: classification.Classifier | None = None
    # Stop if a class's uid has no name, where otherwise it is only reported.
    strict_names: bool = False
    # A stored vocabulary, to number the tags as another study or a stored model does.
    vocab_path: str | None = None
    bytes_per_batch: int = defaults.BYTES_PER_BATCH
    # On a restart, compare real files by their bytes and not by size and time. That reads them all.
    verify_bytes: bool = False
    # Jobs share an output folder only if they name the same purpose.
    purpose: str = "study"

    vocab_size: int = defaults.VOCAB_SIZE
    top_k: int = defaults.TOP_K
    min_support: int = defaults.MIN_SUPPORT
    min_score_by_class: float = defaults.MIN_CONFIDENT_SCORE
    min_score_by_tag: float = defaults.MIN_DISPLAY_SCORE
    min_entries: int = defaults.MIN_ENTRIES
    # The classes to train a forest for, or None for all frequent ones.
    targets: Sequence[int] | None = defaults.TARGETS
    train_fraction: float = defaults.TRAIN_FRACTION
    forest: ForestSettings = ForestSettings()


def output(build: Callable[["Study"], DataFrame]) -> cached_property[DataFrame]:
    """Make a method a stored output, which is built only if its table is not there yet."""

    @wraps(build)
    def resume(study: "Study") -> DataFrame:
        return study.store.resume(build.__name__, lambda: build(study))

    return cached_property(resume)


class Study:
    """The study's outputs, each built on first use from those before it and stored in `out_dir`.

    An output that an earlier run finished in the same folder is reused, so a stopped study goes
    on from its last finished outputs. It refuses to if any input has changed meanwhile. The keyword
    arguments are `StudyOptions`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.options = StudyOptions(**options)
        self.store = Store(spark, out_dir)
        given_model = self.options.classifier and self.options.classifier.fingerprint()
        # The size of a batch changes no result, so a restart may choose another.
        fixed = {
            "data_dir": data_dir,
            "classifier": given_model,
            "bytes_per_batch": None,
        }
        self.store.claim(vars(self.options) | fixed)
        self.inputs = InputTracker(self.store, self.options.verify_bytes)
        if self.options.file_table is not None:
            self._file_table = FileTable(Store(spark, self.options.file_table))
            if not self._file_table.is_loaded():
                raise FileNotFoundError(
                    f"{self.options.file_table} holds no file table"
                )
            self._version = self._file_table.versions.latest_version()
            self.store.claim({"version": self._version}, topic="files")

    def _files(self, table: str, pattern: str | None) -> FileSet:
        if pattern is not None:
            return FolderFiles(
                self.data_dir, self.inputs.tree(table, self.data_dir, pattern)
            )
        if self.options.file_table is None:
            return PackedFiles.of(self.inputs.table(self.data_dir, table))
        return self._file_table.file_set(self._version)

    def _lines(self, table: str, path: str | None) -> DataFrame:
        if path is None:
            return self.inputs.table(self.data_dir, table)
        return read_label_file(self.spark, self.inputs.path(table, path))

    def from_contents(
        self,
        name: str,
        schema: str,
        files: FileSet,
        choose: Callable[[DataFrame], DataFrame],
        work: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        key: Sequence[str] = ("path",),
    ) -> DataFrame:
        """Store what `work` makes of chosen files and their bytes, batch by batch.

        `choose` filters or joins the files' listing. `key` selects, from a stored row, the columns
        that identify its chosen row. After a stop, only the rows that are not yet stored are read.
        """

        def batches_after(stored: DataFrame | None) -> Iterator[DataFrame]:
            chosen = choose(files.listing())
            if stored is not None:
                done = stored.selectExpr(*key)
                chosen = chosen.join(done, done.columns, "left_anti")
            chosen = materialize(chosen)
            for read_batch in files.in_batches(chosen, self.options.bytes_per_batch):
                yield work(read_batch())
            release(chosen)

        return self.store.resume_by_batch(name, batches_after, schema)

    @cached_property
    def image_files(self) -> FileSet:
        """The files of the image folders, strays included."""
        return self._files(self.options.image_table, self.options.image_pattern)

    @cached_property
    def tag_files(self) -> DataFrame:
        """A table with the tag files. If they have none of their own, one pass packs them."""
        if self.options.tag_pattern is None and self.options.file_table is None:
            return self.inputs.table(self.data_dir, "tag_files")
        files = self._files("tag_files", self.options.tag_pattern)
        schema = "path string, content binary"
        return self.from_contents("tag_files", schema, files, uploads.keyed_tag_files)

    @cached_property
    def classifier(self) -> classification.Classifier:
        """The image model, which must be the one that any earlier run in this folder used."""
        model = self.options.classifier
        if model is None:
            model = ByteModel.from_table(
                self.inputs.table(self.data_dir, "model_weights")
            )
        self.store.claim({"fingerprint": model.fingerprint()}, topic="model")
        return model

    @cached_property
    def labels(self) -> DataFrame:
        """Every class of the label files with its uid and, if there is one, its name."""
        synsets = self._lines("synset_lines", self.options.synset_file)
        class_map = self._lines("class_map_lines", self.options.class_map_file)
        labels = broadcast_if_small(class_names.class_labels(synsets, class_map))
        if self.options.strict_names:
            class_names.validate_class_names(labels)
        return labels

    @output
    def unnamed_classes(self) -> DataFrame:
        """(class_id, uid, line_no) of the classes whose uid has no name."""
        return class_names.unnamed_classes(self.labels).coalesce(1)

    @output
    def class_names(self) -> DataFrame:
        """(class_id, uid, name) of all other classes."""
        if not self.unnamed_classes.isEmpty():
            log.warning(
                "Some classes have no name; see %s", self.store.path("unnamed_classes")
            )
        return class_names.named_classes(self.labels).coalesce(1)

    @output
    def vocabulary(self) -> DataFrame:
        """(tag_id, tag, n, tag_bytes), counted over all tag files, with or without an image."""
        size = self.options.vocab_size
        if self.options.vocab_path:
            path = self.inputs.path("vocabulary", self.options.vocab_path)
            stored = read_vocabulary(self.spark, path, size)
            spelling = "tag_bytes" if "tag_bytes" in stored.columns else "tag"
            vocabulary = stored.selectExpr("tag_id", f"binary({spelling}) AS tag", "n")
        else:
            lines = uploads.tag_lines(self.tag_files)
            vocabulary = build_vocabulary(count_tags(lines), size)
        return vocabulary.withColumns(
            {"tag": decode_utf8("tag"), "tag_bytes": col("tag")}
        )

    @output
    def encoded_tags(self) -> DataFrame:
        """Every tag file as vocabulary numbers."""
        by_bytes = self.vocabulary.selectExpr("tag_id", "tag_bytes AS tag")
        return uploads.encode_tag_files(self.tag_files, by_bytes)

    @cached_property
    def index(self) -> DataFrame:
        """Each pair of an image and a tag file, with the image's bytes and the encoded tags.

        Only paths are joined. The pairs then go to the bytes, which are copied where they are read.
        """

        def pair(files: DataFrame) -> DataFrame:
            return uploads.join_images_tags(
                uploads.keyed_images(files), self.encoded_tags
            )

        def rename(batch: DataFrame) -> DataFrame:
            return batch.withColumnRenamed("path", "image_path")

        key = "image_path AS path", "tag_path"
        return self.from_contents(
            "index", INDEX_SCHEMA, self.image_files, pair, rename, key
        )

    @cached_property
    def classified_images(self) -> DataFrame:
        """The best classes, or else the problem, of each image that has a vocabulary tag.

        The images are chosen by their paths alone, and stored batch by batch as they are scored.
        """
        self.build("classifier", "encoded_tags")
        store = self.store.child("images")
        files = self.image_files
        backlog = ClassificationBacklog(store, self.classifier, self.options.top_k)
        tagged = uploads.tagged_images(
            uploads.keyed_images(files.listing()), self.encoded_tags
        )
        backlog.work_off(files, tagged, self.options.bytes_per_batch)
        return backlog.read().withColumnRenamed("path", "image_path")

    @output
    def quarantine(self) -> DataFrame:
        """The tagged pairs that have no classes because their image is unreadable."""
        broken = classification.broken_images(self.classified_images)
        photos = uploads.with_tag_files(broken, self.encoded_tags)
        return photos.select("image_path", "tag_path", "item_id", "problem")

    @cached_property
    def _photo_predictions(self) -> DataFrame:
        self.build("quarantine")
        photos = uploads.with_tag_files(
            self.classified_images.drop("problem"), self.encoded_tags
        )
        return classification.explode_predictions(photos)

    def _checked_labels(self) -> DataFrame:
        """The labels, loaded beside the other inputs and before any image is scored."""
        self.build("labels", "classifier", "encoded_tags")
        return self.labels

    @output
    def predictions(self) -> DataFrame:
        """One row per photo and best class, with the class's name and without the bytes."""
        labels = self._checked_labels()
        columns = [
            "image_path",
            "tag_path",
            "rank",
            "item_id",
            "tag_ids",
            "class_id",
            "score",
        ]
        return class_names.with_class_names(
            self._photo_predictions.select(columns), labels
        )

    @output
    def target_list(self) -> DataFrame:
        """(class_id, place, name, n) of the frequent classes, placed by rising class id."""
        labels = self._checked_labels()
        # The window holds at most one row per class of the model.
        return class_names.with_class_names(
            self._frequent_classes(), labels
        ).selectExpr(
            "class_id",
            "row_number() OVER (ORDER BY class_id) - 1 AS place",
            "name",
            "n",
        )

    def _frequent_classes(self) -> DataFrame:
        return classification.frequent_classes(
            self._photo_predictions, self.options.min_support
        )

    @output
    def tags_by_class(self) -> DataFrame:
        """The tags of each confidently predicted class, one entry per row, sorted by class."""
        return self._groups("class_id", self.options.min_score_by_class)

    @output
    def classes_by_tag(self) -> DataFrame:
        """The classes seen with each tag, one entry per row, sorted by tag."""
        return self._groups("tag_id", self.options.min_score_by_tag)

    def _groups(self, key: str, min_score: float) -> DataFrame:
        entries = pairs.upload_pairs(
            filter_by_score(self._photo_predictions, min_score)
        )
        kept = pairs.filter_groups_by_size(
            entries.drop("rank", "item_id"), key, self.options.min_entries
        )
        return cluster_by(with_tags(kept, self.vocabulary), key, "image_path")

    @output
    def observations(self) -> DataFrame:
        """The forests' input: one row per photo and best class."""
        keys = ["image_path", "tag_path", "class_id"]
        rows = self._photo_predictions.selectExpr(
            *keys, "score", "sort_array(array_distinct(tag_ids)) AS tag_ids"
        )
        return with_split_key(rows, *keys, seed=self.options.forest.seed)

    @output
    def report(self) -> DataFrame:
        """Each target's forest as tested on its held-out rows. The models lie in `forests`."""
        labels = self._checked_labels()
        targets = self.options.targets
        if targets is None:
            targets = [row.class_id for row in self._frequent_classes().collect()]
        report = train_per_class(
            self.observations,
            targets,
            self.options.vocab_size,
            self.store.child("forests"),
            self.options.forest,
            self.options.train_fraction,
        )
        named = class_names.with_class_names(report, labels)
        return named.select("class_id", "name", *report.drop("class_id").columns)

    def build(self, *names: str) -> None:
        """Build outputs or load inputs side by side. They must share no unbuilt ingredient."""
        run_concurrently(self.spark, lambda name: getattr(self, name), names)

    def _build_results(self) -> None:
        # The model and the label files come first, so that a missing one stops the run early.
        self.build("classifier", "labels")
        self.build("class_names", "_photo_predictions")
        self.build(
            "predictions", "target_list", "tags_by_class", "classes_by_tag", "report"
        )

    def by_class(self) -> DataFrame:
        """Build every output but the index, and sum up what was stored for each predicted class.

        The columns are the `CLASS_TOTALS` and, for a target, its forest's outcomes and ROC area.
        """
        self._build_results()
        counted = {
            "n_predictions": self.predictions,
            "n_listings": self.target_list,
            "n_class_entries": self.tags_by_class,
            "n_tag_entries": self.classes_by_tag,
        }
        marked = (
            counted[name].selectExpr("class_id", f"'{name}' AS total")
            for name in counted
        )
        counts = (expr(f"count_if(total = '{name}') AS {name}") for name in counted)
        totals = reduce(DataFrame.union, marked).groupBy("class_id").agg(*counts)
        return (
            class_names.with_class_names(totals, self.labels)
            .withColumn("is_frequent", col("n_listings") > 0)
            .join(self.report.drop("name"), "class_id", "left")
            .select(*CLASS_TOTALS, *OUTCOMES, "area_under_roc")
        )

    def run(self) -> DataFrame:
        """Build every output and return (output, n), counted from what was stored."""
        self._build_results()
        outputs = {
            "vocabulary": self.vocabulary,
            "index": self.index,
            "tagged": uploads.drop_untagged(self.index),
            "quarantined": self.quarantine,
            "predictions": self.predictions,
            "frequent_classes": self.target_list,
            "class_groups": self.tags_by_class.select("class_id").distinct(),
            "tag_groups": self.classes_by_tag.select("tag_id").distinct(),
            "reports": self.report,
        }
        counts = (
            rows.selectExpr(f"'{name}' AS output", "count(*) AS n")
            for name, rows in outputs.items()
        )
        return reduce(DataFrame.union, counts)
