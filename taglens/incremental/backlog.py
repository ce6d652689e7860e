"""Resumable batch classification of an image collection. Interruptions lose at most one batch."""

from pyspark.sql import DataFrame

from taglens.defaults import BYTES_PER_BATCH, TOP_K
from taglens.operators.classification import (
    TOP_TYPE,
    Classifier,
    broken_images,
    classify,
    explode_predictions,
)
from taglens.operators.uploads import keyed_images
from taglens.sources.file_sets import FileSet
from taglens.sources.scratch import materialize, release
from taglens.sources.store import Store

SCHEMA = f"path string, item_id string, problem string, top {TOP_TYPE}"


class ClassificationBacklog:
    """Tracks classified images and processes the pending ones.

    Pending images are determined from the stored paths alone, so the input can grow or change
    layout between runs.
    """

    def __init__(self, store: Store, classifier: Classifier, k: int = TOP_K):
        store.claim({"model": classifier.fingerprint(), "k": k})
        self.classified = store.child("classified")
        self.quarantine = store.child("quarantine")
        self.classifier = classifier
        self.k = k

    def work_off(
        self,
        files: FileSet,
        images: DataFrame,
        bytes_per_batch: int = BYTES_PER_BATCH,
        max_batches: int | None = None,
    ) -> int:
        """Classify and store up to `max_batches` batches, and return the number remaining.

        `images` is the subset of the file listing to classify. No other files are scored.
        """
        if self.classified.finished():
            images = images.join(self.read(), "path", "left_anti")
        pending = materialize(images)
        batches = files.in_batches(pending, bytes_per_batch)
        selected_batches = batches[:max_batches]
        for read_batch in selected_batches:
            batch = keyed_images(read_batch()).select("path", "item_id", "content")
            self.classified.write_part(classify(batch, self.classifier, self.k))
        release(pending)
        return len(batches) - len(selected_batches)

    def quarantine_broken(self) -> None:
        """Quarantine the broken images in each stored batch, skipping batches already processed."""
        for part in sorted(
            self.classified.finished().keys() - self.quarantine.finished().keys()
        ):
            self.quarantine.write(part, broken_images(self.classified.read(part)))

    def read(self) -> DataFrame:
        """Return every processed image with its top-k classes or its error."""
        return self.classified.read_all(SCHEMA)

    def predictions(self) -> DataFrame:
        """Return the stored predictions as (path, rank, item_id, class_id, score)."""
        exploded = explode_predictions(self.read())
        return exploded.select("path", "rank", "item_id", "class_id", "score")
