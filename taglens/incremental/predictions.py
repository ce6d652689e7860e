"""A prediction table that is updated incrementally as images change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2, struct

from taglens.defaults import TOP_K
from taglens.functions.files import IMAGE, is_kind
from taglens.incremental.quarantine import append_to_quarantine
from taglens.operators.changes import (
    as_initial_versions,
    invalid_changes,
    latest_changes,
    filter_newer_versions,
    recency,
)
from taglens.operators.classification import (
    TOP_TYPE,
    Classifier,
    broken_images,
    classify,
    explode_predictions,
)
from taglens.sources.path_table import PathTable
from taglens.sources.store import Store

SCHEMA = f"""
    path string, modified_at timestamp, change_id bigint, digest string, loaded_digest string,
    problem string, top {TOP_TYPE}"""


class PredictionTable:
    """Stores each image's top-k classes, with a digest in place of its content.

    An image is rescored only when its content changes. Broken and deleted images keep a row
    without predictions so that an older change cannot overwrite them.
    """

    def __init__(self, store: Store, classifier: Classifier, k: int = TOP_K):
        store.claim({"model": classifier.fingerprint(), "k": k})
        self.versions = PathTable(store.child("predictions"), SCHEMA, recency)
        self.broken_images = store.child("broken_images")
        self.invalid_changes = store.child("invalid_changes")
        self.classifier = classifier
        self.k = k

    def _quarantine_broken(self) -> None:
        n_processed = len(self.broken_images.finished())
        for version in range(n_processed, self.versions.latest_version() + 1):
            broken = broken_images(self.versions.written_in(version))
            self.broken_images.write_part(broken.drop("loaded_digest"))

    def load_once(self, image_files: DataFrame) -> None:
        """Score the initial load of images, unless the table is already loaded."""
        if not self.versions.has_version(0):
            images = as_initial_versions(image_files.filter(is_kind("path", IMAGE)))
            images = images.withColumn("digest", sha2("content", 256))
            scored = classify(images, self.classifier, self.k)
            self.versions.update(scored.withColumn("loaded_digest", col("digest")))
        self._quarantine_broken()

    def merge(self, changes: DataFrame) -> None:
        """Apply a change log batch, quarantining invalid changes and broken images."""
        changes = changes.filter(is_kind("path", IMAGE))
        append_to_quarantine(
            self.invalid_changes, invalid_changes(changes), "change_id"
        )
        old = struct("digest", "problem", "top").alias("old")
        updates = (
            filter_newer_versions(
                latest_changes(changes), self.versions.read(), "loaded_digest", old
            )
            .withColumn("digest", sha2("content", 256))
            .withColumn("content", expr("if(digest = old.digest, NULL, content)"))
        )
        reused_results = {
            name: expr(f"if(digest = old.digest, old.{name}, {name})")
            for name in ("problem", "top")
        }
        self.versions.update(
            classify(updates, self.classifier, self.k).withColumns(reused_results)
        )
        self._quarantine_broken()

    def read(self) -> DataFrame:
        """Return the predictions as (path, rank, class_id, score, rescored).

        `rescored` is true if the image's content differs from the initial load.
        """
        return explode_predictions(self.versions.read()).selectExpr(
            "path",
            "rank",
            "class_id",
            "score",
            "digest IS DISTINCT FROM loaded_digest AS rescored",
        )
